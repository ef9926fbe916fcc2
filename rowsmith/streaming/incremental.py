"""Exactly-once incremental maintenance of derived tables from a file stream.

Rows may arrive arbitrarily late, so no watermark can close the state.  Each
micro-batch instead:

1. stores its rows in a *history* table, one folder per batch id, with rows
   range-partitioned and sorted by a routing key (a hash bucket of the
   entity, a day, an hour); only that batch's folder is overwritten, so a
   replayed batch rewrites the same files and restarts neither lose nor
   duplicate rows, and the history grows by one folder per batch;
2. recomputes the derived rows of the touched routing keys from the history
   (the key filter is pushed to the parquet scan, and the sorted files let
   it skip row groups of other keys) with the same function the batch job
   uses;
3. overwrites exactly those key partitions of the target (dynamic partition
   overwrite), which also removes rows a late arrival made stale.

The driver only ever sees the list of touched keys, which is bounded by the
number of buckets or calendar units in a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COL = "stream_batch"


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def recompute_touched(
    batch: DataFrame,
    batch_id: int,
    history_path: str,
    target_path: str,
    key_col: str,
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Process one micro-batch as described in the module docstring.

    ``batch`` must carry ``key_col``; ``compute`` maps history rows of some
    keys to target rows that also carry ``key_col``.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        touched = [r[0] for r in batch.select(key_col).distinct().collect()]
        if not touched:
            return
        rows = (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
                .repartitionByRange(key_col).sortWithinPartitions(key_col))
        _dynamic_overwrite(rows, history_path, [BATCH_COL])
    finally:
        batch.unpersist()
    history = spark.read.parquet(history_path).where(F.col(key_col).isin(touched)).drop(BATCH_COL)
    _dynamic_overwrite(compute(history), target_path, [key_col])


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
