"""Stratified sampling with exact per-stratum sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      ranges: int = 1024) -> DataFrame:
    """Take ``max(1, round(fraction * n))`` rows of every stratum of size ``n``.

    Rows are ordered by a hash of the seed and their values, and the first ones of
    each stratum are taken, so the same seed gives the same rows however they are
    stored.  A NULL stratum is a stratum.

    Rows are first only counted, per stratum and range of hashes.  The counts tell
    which ranges the sample can come from; only their rows are shuffled, with equal
    rows as one row and its count.
    """
    key = F.xxhash64(F.lit(seed), *(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in df.columns))
    hashed = df.withColumn("__hash", key).withColumn("__range", F.pmod("__hash", F.lit(ranges)))
    counts = hashed.groupBy(F.col(stratum).alias("__stratum"), F.col("__range").alias("__in")).count()
    of_stratum = Window.partitionBy("__stratum")
    size = F.greatest(F.lit(1), F.round(F.sum("count").over(of_stratum) * F.lit(fraction))).cast("long")
    quotas = counts.select(
        "__stratum", "__in",
        (size - F.sum("count").over(of_stratum.orderBy("__in")) + F.col("count")).alias("__quota")
    ).where(F.col("__quota") > 0)
    possible = hashed.join(quotas, F.col(stratum).eqNullSafe(F.col("__stratum"))
                           & (F.col("__range") == F.col("__in")))
    distinct = possible.groupBy(*df.columns, "__range", "__hash", "__quota").agg(F.count(F.lit(1)).alias("__copies"))
    in_order = Window.partitionBy(stratum, "__range").orderBy("__hash", *df.columns)
    earlier = F.sum("__copies").over(in_order) - F.col("__copies")
    taken = distinct.withColumn("__take", F.least("__copies", F.col("__quota") - earlier)).where("__take > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__take")))).select(*df.columns)
