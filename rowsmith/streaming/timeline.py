"""The ticket timeline and the time in each status, kept current batch by batch.

Two tables are kept.  ``timeline`` has the finished rows, in parts by ticket bucket and
period.  ``days`` has a summary for each ticket and day with changes: how the day
begins and ends, what it takes over from earlier days (status and group), when the
next change follows, and the seconds spent in each status.

A batch adds to the summaries of the days that it has rows for; what the other days of
its tickets take over follows from the summaries alone.  Only parts of the timeline with
a day for which something changed are read and written again.  So a late row costs no
more than a punctual one, and a batch for one ticket doesn't touch the files of other
buckets.

Rows are dealt out by ticket and day, once for each table, so a ticket with a large share
of the log is worked on by many tasks.  Log rows are merged per instant by maximum, so
rows that come twice change nothing.  The timeline is switched before the summaries: a
batch that stops in between is applied again from the same summaries and gives the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.plans.tickets import DAY_SECONDS, finish_timeline, ticket_instants, tracked_rows
from rowsmith.sources.versions import latest, read_parts, replace_parts

BUCKETS = 8
PERIOD_DAYS = 30
VALUES = ["status_value", "group_value", "assigned"]
TIMELINE = ("ticket_id long, restime long, next_restime long, status string, group_name string, status_value string, "
            "group_value string, assigned int, day long, part string")
DAYS = ("ticket_id long, day long, begin struct<restime: long, unassigned: boolean>, "
        "last_status struct<restime: long, value: string>, last_group struct<restime: long, value: string>, "
        "taken_over struct<status: string, group_name: string, next_restime: long>, "
        "seconds array<struct<status: string, seconds: long>>, bucket int")
TICKET_DAY = ["ticket_id", "day"]


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("ticket_id"), F.lit(buckets)).cast("int")


def _part(buckets: int) -> F.Column:
    return F.concat_ws("-", _bucket(buckets), F.floor(F.col("day") / PERIOD_DAYS))


def _stored(spark: SparkSession, table: str, parts: list, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema) if latest(spark, table) is None else read_parts(spark, table, parts)


def _values(frame: DataFrame, column: str) -> list:
    return [r[0] for r in frame.select(column).distinct().collect()]


def _instants(log: DataFrame) -> DataFrame:
    rows = tracked_rows(log).withColumn("day", F.floor(F.col("restime") / DAY_SECONDS))
    return ticket_instants(rows.repartition("objectid", "day"), "day").select(
        F.col("objectid").alias("ticket_id"), "day", "restime", *VALUES)


def _days_with(days: DataFrame, new: DataFrame) -> DataFrame:
    """The summaries with more instants added.  ``changed`` marks days whose timeline rows are to be made again.

    A ticket whose first change names no group starts in group ``''``.
    """
    last = lambda v: F.max(F.when(F.col(v).isNotNull(), F.struct("restime", F.col(v).alias("value"))))
    added = new.groupBy(*TICKET_DAY).agg(
        F.min(F.struct("restime", F.col("assigned").isNull().alias("unassigned"))).alias("begin"),
        last("status_value").alias("last_status"), last("group_value").alias("last_group"), F.lit(True).alias("changed"))
    days = days.drop("bucket").unionByName(added, allowMissingColumns=True).repartition("ticket_id").groupBy(*TICKET_DAY).agg(
        F.min("begin").alias("begin"), *(F.max(c).alias(c) for c in ("last_status", "last_group", "taken_over", "seconds", "changed")))
    order = Window.partitionBy("ticket_id").orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.first("begin.unassigned").over(order), "")
    return days.withColumn("now", F.struct(
        F.last("last_status.value", True).over(earlier).alias("status"),
        F.coalesce(F.last("last_group.value", True).over(earlier), start).alias("group_name"),
        F.lead("begin.restime").over(order).alias("next_restime"))).select(
            *TICKET_DAY, "begin", "last_status", "last_group", F.col("now").alias("taken_over"), "seconds",
            (F.col("changed").isNotNull() | ~F.col("now").eqNullSafe(F.col("taken_over"))).alias("changed"))


def _filled(instants: DataFrame, days: DataFrame) -> DataFrame:
    """The timeline rows of whole days; instants may repeat."""
    merged = instants.repartition(*TICKET_DAY).groupBy(*TICKET_DAY, "restime").agg(*(F.max(v).alias(v) for v in VALUES))
    order = Window.partitionBy(*TICKET_DAY).orderBy("restime")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.join(days.select(*TICKET_DAY, "taken_over"), TICKET_DAY).select(
        "ticket_id", "restime", F.coalesce(F.lead("restime").over(order), "taken_over.next_restime").alias("next_restime"),
        F.coalesce(F.last("status_value", True).over(so_far), "taken_over.status").alias("status"),
        F.coalesce(F.last("group_value", True).over(so_far), "taken_over.group_name").alias("group_name"), *VALUES, "day")


def _spent(timeline: DataFrame) -> DataFrame:
    """Seconds in each status by ticket and day."""
    rows = timeline.select(*TICKET_DAY, "status", (F.col("next_restime") - F.col("restime")).alias("seconds"))
    return rows.repartition(*TICKET_DAY).groupBy(*TICKET_DAY, "status").agg(F.sum("seconds").alias("seconds")).groupBy(
        *TICKET_DAY).agg(F.collect_list(F.struct("status", "seconds")).alias("seconds"))


def apply_changes(log: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Bring both tables up to date with more log rows, in any order.  ``buckets`` stays the same for good."""
    new = _instants(log).persist()
    try:
        ticket_buckets = _values(new.select(_bucket(buckets).alias("b")), "b")
        if ticket_buckets:
            days = _days_with(_stored(log.sparkSession, f"{folder}/days", ticket_buckets, DAYS), new).persist()
            try:
                _replace(new, days, folder, buckets, ticket_buckets)
            finally:
                days.unpersist()
    finally:
        new.unpersist()


def _replace(new: DataFrame, days: DataFrame, folder: str, buckets: int, ticket_buckets: list) -> None:
    spark, timeline = new.sparkSession, f"{folder}/timeline"
    parts = _values(days.where("changed").select(_part(buckets).alias("p")), "p")
    held = _stored(spark, timeline, parts, TIMELINE).select(*new.columns)
    rows = _filled(held.unionByName(new), days.where(_part(buckets).isin(parts)))
    replace_parts(rows.withColumn("part", _part(buckets)).hint("rebalance", "part"), timeline, "part", parts)
    again = days.where("changed").drop("seconds").join(_spent(read_parts(spark, timeline, parts)), TICKET_DAY)
    replace_parts(days.where("not changed").unionByName(again).drop("changed").withColumn("bucket", _bucket(buckets)).hint(
        "rebalance", "bucket"), f"{folder}/days", "bucket", ticket_buckets)


def current_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket state timeline of all log rows so far."""
    return finish_timeline(read_parts(spark, f"{folder}/timeline"))


def current_time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per ticket and status of all log rows so far, from the summaries alone."""
    spent = read_parts(spark, f"{folder}/days").select("ticket_id", F.inline("seconds"))
    return spent.groupBy("ticket_id", "status").agg((F.sum("seconds") / F.lit(3600.0)).alias("total_hours"))
