"""Imputation of missing values from group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Into how many shares the rows of a group are dealt.
SHARES = 64


def impute_group_mean(df: DataFrame, col: str, keys: Sequence[str], out: str,
                      out_type: str | None = None) -> DataFrame:
    """Add ``out`` = ``col``, or the mean of ``col`` in its group when NULL.

    The group means are aggregated first (partial aggregation, one small row
    per group) and joined back on null-safe keys, so a NULL key is a group of
    its own.  Each mean is there ``SHARES`` times, and the rows of a group are
    dealt to them by hash: otherwise a dominant group (half of all rows) would
    go to one task whenever the means are not broadcast.
    """
    keys = list(keys)
    means = df.groupBy(*keys).agg(F.avg(col).alias("__group_mean"))
    m = means.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__group_mean",
                     F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__k_share"))
    cond = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.lit(SHARES)).cast("int") == F.col("__k_share")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    joined = df.join(m, cond, "left")
    filled = F.coalesce(F.col(col).cast("double"), F.col("__group_mean"))
    if out_type:
        filled = filled.cast(out_type)
    return joined.withColumn(out, filled).drop("__group_mean", "__k_share", *[f"__k_{k}" for k in keys])
