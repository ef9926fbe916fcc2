"""The history of the guest dimension over repeated full loads.

The table has a part ``open`` with the current version of each guest and a part for
each load with the versions that it ended.  A load replaces these two parts at once
and reads no others.  The guests as they were before it can be told from them: those
open since earlier, and those that it ended.  So repeating the latest load, also one
that was stopped halfway, gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.versions import latest, read_parts, replace_parts

VALUES = ("age", "name", "type")
VERSION = "client_id long, age double, name string, type string, valid_from date, valid_to date"
OPEN = "open"


def apply_load(spark: SparkSession, guests: DataFrame, loaded_on: dt.date, table: str) -> None:
    """Bring the history up to date with a full load; loads come in the order of their days.

    Rows with an equal ``client_id`` are copies.  NULL equals NULL and NaN equals
    NaN, so only true changes begin a new version.
    """
    day, ended_by = F.lit(loaded_on), f"until-{loaded_on}"
    stored = spark.createDataFrame([], VERSION) if latest(spark, table) is None else read_parts(spark, table, [OPEN, ended_by])
    held = stored.where(F.col("valid_from") < day).select("client_id", *VALUES, "valid_from").alias("held")
    load = guests.dropDuplicates(["client_id"]).select("client_id", *VALUES).alias("load")
    same = F.col("held.client_id") == F.col("load.client_id")
    for value in VALUES:
        same = same & F.col(f"held.{value}").eqNullSafe(F.col(f"load.{value}"))
    ended = held.join(load, same, "left_anti").select("*", day.alias("valid_to"), F.lit(ended_by).alias("part"))
    current = load.join(held, same, "left").select(
        "load.*", F.coalesce("held.valid_from", day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(OPEN).alias("part"))
    replace_parts(current.unionByName(ended), table, "part", [OPEN, ended_by])


def guest_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every guest; ``valid_to`` is NULL for those of the latest load."""
    return read_parts(spark, table).drop("part")
