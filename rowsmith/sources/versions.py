"""Tables in parts that change all at once.

A table is a folder.  Its rows lie under ``rows/load=<id>/<column>=<part>`` and never
change once written.  ``versions`` has one small file for each version of the table;
it names the loads that make up each part.  A writer first writes rows to a new
folder and then adds the file of the next version, which Spark renames into place.

So a reader sees the table before a load or after it, never in between, and goes on
reading the rows it began with.  A load that stops midway leaves rows that no version
names; running it again gives the same table.  Nothing is deleted: rows that no
version in use names can go by the storage's own rules.  One writer works at a time.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "version long, part_column string, columns string, parts map<string, array<string>>"
# The folder name that Spark gives to rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PLAIN = re.compile(r"[\w.-]+")


@dataclass(frozen=True)
class Version:
    """What a table consists of: for each part the loads that hold its rows."""

    number: int
    part_column: str
    schema: StructType
    parts: dict[str, list[str]]


def _name(part) -> str:
    return NO_VALUE if part is None else str(part)


def _part_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


def latest(spark: SparkSession, table: str) -> Version | None:
    """The newest version of a table, None if it has none yet."""
    try:
        stored = spark.read.schema(_VERSION).parquet(f"{table}/versions")
    except AnalysisException:
        return None
    row = stored.agg(F.max_by(F.struct("*"), "version").alias("newest")).first().newest
    if row is None:
        return None
    return Version(row.version, row.part_column, StructType.fromJson(json.loads(row.columns)), dict(row.parts))


def read_parts(spark: SparkSession, table: str, parts: Collection | None = None) -> DataFrame:
    """The rows of a table, or of some of its parts only; files of other parts are not looked at."""
    version = latest(spark, table)
    if version is None:
        raise FileNotFoundError(f"no version of {table} has been written")
    return _rows(spark, table, version, parts)


def _rows(spark: SparkSession, table: str, version: Version, parts: Collection | None = None) -> DataFrame:
    wanted = version.parts if parts is None else {_name(p) for p in parts} & version.parts.keys()
    folders = [f"{table}/rows/load={load}/{version.part_column}={part}" for part in sorted(wanted) for load in version.parts[part]]
    if not folders:
        return spark.createDataFrame([], version.schema)
    return spark.read.schema(version.schema).option("basePath", f"{table}/rows").parquet(*folders).select(
        *version.schema.fieldNames())


def _write_rows(rows: DataFrame, table: str, part_column: str) -> tuple[str, set[str]]:
    """Write rows to a new load; its id and the parts that it holds."""
    load = uuid.uuid4().hex
    folder = f"{table}/rows/load={load}"
    rows.write.partitionBy(part_column).parquet(folder)
    field = StructType([rows.schema[part_column]])
    try:
        held = rows.sparkSession.read.schema(field).parquet(folder).select(_part_of(part_column)).distinct().collect()
    except AnalysisException:
        held = []
    names = {r[0] for r in held}
    if odd := [n for n in names if not _PLAIN.fullmatch(n)]:
        raise ValueError(f"names of parts are letters, digits, dots and dashes, not {odd[0]!r}")
    return load, names


def _switch(spark: SparkSession, table: str, version: Version) -> None:
    """Make a version the newest one.  A single file is renamed into place, so it is there whole or not at all."""
    row = (version.number, version.part_column, version.schema.json(), version.parts)
    spark.createDataFrame([row], _VERSION).coalesce(1).write.mode("append").parquet(f"{table}/versions")


def _next(rows: DataFrame, table: str, part_column: str) -> Version:
    current = latest(rows.sparkSession, table)
    if current and (current.part_column, set(current.schema.fieldNames())) != (part_column, set(rows.columns)):
        raise ValueError(f"{table} has the columns {current.schema.fieldNames()}, in parts by {current.part_column}")
    return Version(current.number + 1 if current else 1, part_column, current.schema if current else rows.schema,
                   dict(current.parts) if current else {})


def replace_parts(rows: DataFrame, table: str, part_column: str, parts: Iterable = ()) -> None:
    """Replace the parts that ``rows`` belong to and those named, all at once; other parts stay."""
    load, held = _write_rows(rows, table, part_column)
    version = _next(rows, table, part_column)
    for part in {_name(p) for p in parts} | held:
        version.parts.pop(part, None)
    version.parts.update({part: [load] for part in held})
    _switch(rows.sparkSession, table, version)


def append_rows(rows: DataFrame, table: str, part_column: str) -> None:
    """Add rows to their parts, all at once."""
    load, held = _write_rows(rows, table, part_column)
    version = _next(rows, table, part_column)
    version.parts.update({part: [*version.parts.get(part, []), load] for part in held})
    _switch(rows.sparkSession, table, version)


def part_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows ``(<part column>, n_rows, n_files)`` of the newest version."""
    version = latest(spark, table)
    rows = _rows(spark, table, version)
    if not version.parts:
        return rows.select(version.part_column, F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_files"))
    return rows.select(version.part_column, F.col("_metadata.file_path").alias("file")).groupBy(
        version.part_column, "file").agg(F.count(F.lit(1)).alias("n")).groupBy(version.part_column).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))


def compact(spark: SparkSession, table: str, rows_per_file: int = 1_000_000) -> None:
    """Merge small files: each part then has at most one file for each started ``rows_per_file`` rows.

    Parts that have no more files than that are left alone, so a second run changes
    nothing.  Rows are dealt to the files by their hash, evenly however large a part is.
    """
    version = latest(spark, table)
    files = {_name(r[0]): math.ceil(r.n_rows / rows_per_file) for r in part_files(spark, table).collect()
             if r.n_files > math.ceil(r.n_rows / rows_per_file)}
    if not files:
        return
    rows = _rows(spark, table, version, files)
    first, numbers = 0, []
    for part, n in files.items():
        numbers.append(F.when(_part_of(version.part_column) == part, first + F.pmod(
            F.xxhash64(*rows.columns), F.lit(n)).cast("int")))
        first += n
    replace_parts(rows.repartitionById(first, F.coalesce(*numbers)), table, version.part_column, files)
