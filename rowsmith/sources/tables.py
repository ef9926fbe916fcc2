"""Parquet table sinks and scans with explicit overwrite / append / merge rules.

Targets are folder paths (local, HDFS or object store).  Every writer here is
a single Spark write; none collects rows on the driver.

* ``overwrite_table``     - replace schema and rows.
* ``append_table``        - add rows (a rerun adds them again).
* ``recreate_and_load``   - drop, recreate with declared column types, load.
* ``append_conformed``    - create if missing, then append rows conformed to
  the target's own columns (reordered, cast, missing columns NULL).
* ``overwrite_partitions`` - replace only the partitions present in the input.
* ``write_routed``        - one partition folder per band label.
* ``merge_by_key``        - keep-existing upsert of rows by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.session import cut_lineage
from rowsmith.sources.versions import append_rows, latest, read_parts


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def overwrite_table(df: DataFrame, path: str, read_back: bool = True,
                    partition_by: Sequence[str] = ()) -> DataFrame | None:
    """Replace the whole table at ``path``, partitions that ``df`` lacks included; return it read back (lazily)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path) if read_back else None


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to the table; running twice adds them twice."""
    df.write.mode("append").parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, cast and complete ``df`` to ``schema`` (missing columns NULL).

    String to number casts go through ``try_cast`` so bad text becomes NULL
    instead of failing the load.
    """
    cols = []
    present = {c.lower(): c for c in df.columns}
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def recreate_and_load(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Drop the target, recreate it with the declared column types, load rows."""
    return overwrite_table(conform(df, schema), path)


def append_conformed(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Create the target if it is missing, then append rows shaped like it.

    The target's own schema wins when it exists; ``schema`` is used to
    create it otherwise.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        target_schema = spark.read.parquet(path).schema
    elif schema is not None:
        target_schema = schema
    else:
        target_schema = df.schema
    append_table(conform(df, target_schema), path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def create_table_like(spark: SparkSession, source_schema: StructType, path: str) -> None:
    """Create an empty table with another table's schema (if not present)."""
    if not table_exists(spark, path):
        spark.createDataFrame([], source_schema).write.mode("overwrite").parquet(path)


def write_routed(df: DataFrame, path: str, band_col: str, keep_unrouted: bool = False,
                 within: Sequence[str] = ()) -> None:
    """Write each row to the folder of its band (under the ``within`` folders,
    e.g. one per routing scheme); rows without a band go nowhere unless
    ``keep_unrouted`` is set.  The store then holds these rows only: bands that
    none of them belongs to are emptied."""
    rows = df if keep_unrouted else df.where(F.col(band_col).isNotNull())
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*within, band_col).parquet(path))


def scan_table(spark: SparkSession, path: str, band_col: str | None = None,
               band: str | None = None) -> DataFrame:
    """Read a table, or only one band partition of it (partition pruning)."""
    df = spark.read.parquet(path)
    if band_col is not None:
        df = df.where(F.col(band_col) == F.lit(band))
    return df


def merge_by_key(updates: DataFrame, path: str, key: Sequence[str],
                 bucket_col: str = "key_bucket", buckets: int = 64) -> DataFrame:
    """Insert rows whose key is not yet stored; existing keys keep their row.

    Of several incoming rows with one key, one is kept.

    Each hash bucket of the key is a part of the table.  Only the buckets of incoming
    keys are read, and only new rows are written, so a merge costs little more than
    what it brings.  Running the same merge twice changes nothing.
    """
    spark = updates.sparkSession
    key = list(key)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")
    # Kept, so that the row chosen for a key is the same wherever it is read.
    new = cut_lineage(updates.dropDuplicates(key).withColumn(bucket_col, bucket))
    if latest(spark, path) is not None:
        touched = [r[0] for r in new.select(bucket_col).distinct().collect()]
        new = new.join(read_parts(spark, path, touched).select(*key), key, "left_anti").select(*new.columns)
        if new.isEmpty():
            return read_parts(spark, path).drop(bucket_col)
    append_rows(new, path, bucket_col)
    return read_parts(spark, path).drop(bucket_col)
