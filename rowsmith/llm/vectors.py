"""Helpers that the operators on embedding vectors share.

Vectors become integers, so that their products and distances are exact and
don't depend on the order of summation or on the machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer components stay within this bound, which keeps sums over thousands of products exact.
LARGEST = 1 << 20


def complete(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def longest(vectors: DataFrame, vector: str) -> int:
    """The number of components of the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 1)


def integers(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, as one row of ``width`` integers for each vector.

    Shorter vectors are filled up with zeros, which change neither products nor distances.
    """
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    out = np.zeros((len(lists), width))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * scale), -LARGEST, LARGEST).astype(np.int64)
