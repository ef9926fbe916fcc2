"""Ticket history: from the raw change log to state timelines and reports.

The log is entity-attribute-value: ``(objectid, restime, fieldname,
fieldvalue)`` with epoch-second times.  Only the ``status`` and ``GNAME2``
(support group) fields are tracked; their names match ignoring case only.

Timeline rule, per ticket in time order:

* one row per instant that has a tracked row; the instant's status / group
  is the greatest non-NULL value written at that instant;
* ``assigned`` is 1 when the instant has a group row;
* a ticket whose first instant carries no group row starts in group ``''``;
* status and group are carried forward (last non-NULL value so far);
* ``duration_hours`` runs to the ticket's next instant (NULL on the last).

Scale: the log is repartitioned once by ``(objectid, day)``; the pivot and
the bucketed ordered scan reuse that partitioning, so one automated ticket
holding a large share of the log is spread over as many tasks as it has
active days.  Reports aggregate with partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import epoch_month_start
from rowsmith.operators.changelog import field_matches, pivot_change_log
from rowsmith.operators.ordered import ordered_scan, slot
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table

STATUS_FIELD = "status"
GROUP_FIELD = "GNAME2"
TRACKED_FIELDS = (STATUS_FIELD, GROUP_FIELD)
DAY_SECONDS = 86400
LOG_COLUMNS = ("objectid", "restime", "fieldname", "fieldvalue")

TIMELINE_COLUMNS = ("ticket_id", "status_time", "duration_hours", "status", "group_name", "assigned")


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_log").select(*LOG_COLUMNS)


def tracked_rows(log: DataFrame) -> DataFrame:
    """Rows of the tracked fields (name equal ignoring case; spaces count)."""
    return log.where(field_matches(F.col("fieldname"), TRACKED_FIELDS))


def ticket_instants(log: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per ticket and instant with a tracked row: the values written then, and whether a group row is there."""
    return pivot_change_log(
        log, "objectid", "restime", "fieldname", "fieldvalue",
        values={"status_value": STATUS_FIELD, "group_value": GROUP_FIELD},
        flags={"assigned": GROUP_FIELD}, extra_keys=extra_keys)


def timeline_frame(log: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """The state timeline with exact integer times kept for later sums.

    Columns: ticket_id, restime, next_restime, status, group_name, assigned,
    status_before / group_before (the filled values of the previous instant),
    first_restime.
    """
    rows = tracked_rows(log).withColumn(
        "bucket", F.floor(F.col("restime") / F.lit(bucket_seconds)).cast("long")) \
        .withColumn("slot", slot(["objectid"], "bucket"))
    # One exchange on the slot: the pivot, every window and the join of the scan reuse it.
    instants = ticket_instants(rows.repartition("slot"), "bucket", "slot")
    scanned = ordered_scan(
        instants, ["objectid"], "restime", "bucket",
        carry=["status_value", "group_value"], carry_before=["status_value", "group_value"],
        next_order="next_restime", first_of=["assigned", "restime"], slot_col="slot")
    unassigned_start = F.col("assigned_first").isNull()
    return scanned.select(
        F.col("objectid").alias("ticket_id"),
        "restime",
        "next_restime",
        F.col("status_value_filled").alias("status"),
        F.coalesce(F.col("group_value_filled"), F.when(unassigned_start, F.lit(""))).alias("group_name"),
        F.col("assigned").cast("int").alias("assigned"),
        F.col("status_value_before").alias("status_before"),
        F.coalesce(F.col("group_value_before"),
                   F.when(unassigned_start & (F.col("restime") != F.col("restime_first")), F.lit("")))
        .alias("group_before"),
        F.col("restime_first").alias("first_restime"),
        "bucket",
    )


def finish_timeline(frame: DataFrame) -> DataFrame:
    return frame.select(
        "ticket_id",
        F.timestamp_seconds("restime").alias("status_time"),
        ((F.col("next_restime") - F.col("restime")) / F.lit(3600.0)).alias("duration_hours"),
        "status", "group_name", "assigned")


def status_timeline(log: DataFrame) -> DataFrame:
    """The ticket state timeline (see module docstring)."""
    return finish_timeline(timeline_frame(log))


def time_in_status(frame: DataFrame) -> DataFrame:
    """Hours per (ticket, status); seconds are summed exactly before dividing."""
    seconds = F.col("next_restime") - F.col("restime")
    return (frame.groupBy("ticket_id", "status")
            .agg((F.sum(seconds) / F.lit(3600.0)).alias("total_hours"))
            .orderBy(F.col("ticket_id").asc(), F.col("status").asc_nulls_first()))


def timeline_with_status_totals(frame: DataFrame) -> DataFrame:
    """Every timeline row with its (ticket, status) total.

    The totals are aggregated first and joined back on the null-safe key
    instead of a window over (ticket, status), which would put a hot
    ticket's rows for one status into a single task.
    """
    totals = time_in_status(frame).withColumnRenamed("total_hours", "status_total_hours")
    t = finish_timeline(frame).alias("t")
    s = totals.alias("s")
    joined = t.join(s, (F.col("t.ticket_id") == F.col("s.ticket_id"))
                    & F.col("t.status").eqNullSafe(F.col("s.status")), "left")
    return joined.select("t.ticket_id", "t.status_time", "t.status", "t.duration_hours",
                         "s.status_total_hours")


def time_in_group(frame: DataFrame) -> DataFrame:
    seconds = F.col("next_restime") - F.col("restime")
    return frame.groupBy("ticket_id", "group_name").agg(
        (F.sum(seconds) / F.lit(3600.0)).alias("total_hours"),
        F.count(F.lit(1)).alias("changes"))


def _latest_state(frame: DataFrame) -> DataFrame:
    latest = F.max(F.struct(F.col("restime"), F.col("status"), F.col("group_name")))
    return frame.groupBy("ticket_id").agg(
        latest.alias("last"), F.min("restime").alias("first_restime"),
        F.count(F.lit(1)).alias("instants"))


def current_ticket_state(frame: DataFrame) -> DataFrame:
    """Latest status and group per ticket (ordered by restime, not file position)."""
    s = _latest_state(frame)
    return s.select(
        "ticket_id", F.col("last.status").alias("status"), F.col("last.group_name").alias("group_name"),
        F.timestamp_seconds("first_restime").alias("first_seen"),
        F.timestamp_seconds("last.restime").alias("last_change"), "instants")


def ticket_state_as_of(log: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """State of every ticket that existed at ``as_of`` (a row at exactly as_of counts).

    Carried values at or before ``as_of`` never depend on later rows, so the
    log is cut at ``as_of`` first; the filter reaches the parquet scan.
    """
    cutoff = int(as_of.replace(tzinfo=as_of.tzinfo or _dt.timezone.utc).timestamp())
    frame = timeline_frame(log.where(F.col("restime") <= F.lit(cutoff)))
    s = _latest_state(frame)
    return s.select("ticket_id", F.col("last.status").alias("status"),
                    F.col("last.group_name").alias("group_name"),
                    F.timestamp_seconds("last.restime").alias("since"))


def status_transition_counts(frame: DataFrame) -> DataFrame:
    """Counts of consecutive-instant status changes (NULL differs from a value)."""
    moved = frame.where((F.col("restime") != F.col("first_restime"))
                        & ~F.col("status_before").eqNullSafe(F.col("status")))
    return moved.groupBy(F.col("status_before").alias("from_status"),
                         F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("ticket_id").alias("tickets"))


def group_transition_counts(frame: DataFrame) -> DataFrame:
    """Hand-offs between support groups: consecutive instants whose filled
    group differs (NULL differs from a value), counted per (from, to)."""
    moved = frame.where((F.col("restime") != F.col("first_restime"))
                        & ~F.col("group_before").eqNullSafe(F.col("group_name")))
    return moved.groupBy(F.col("group_before").alias("from_group"), F.col("group_name").alias("to_group")).agg(
        F.count(F.lit(1)).alias("handoffs"), F.countDistinct("ticket_id").alias("tickets"))


RESOLVED_STATUS = "resolved"
REOPENED_STATUS = "reopened"
DONE_STATUSES = (RESOLVED_STATUS, "closed")


def reopen_rates(frame: DataFrame) -> DataFrame:
    """Per UTC month and support group: tickets entering 'resolved', and how
    many of those resolutions were followed directly by 'reopened'.

    A resolution is an instant whose filled status becomes 'resolved'; it is
    reopened when the ticket's next status change goes to 'reopened'.  The
    month and group are those of the resolving instant.  The next change is
    found with the bucketed ordered scan and an equi-join on (ticket, time),
    never by pairing a ticket's resolutions with all its later rows.
    """
    changes = frame.where((F.col("restime") == F.col("first_restime"))
                          | ~F.col("status_before").eqNullSafe(F.col("status"))).select(
        "ticket_id", "restime", "bucket", "status", "group_name")
    with_next = ordered_scan(changes, ["ticket_id"], "restime", "bucket",
                             next_order="next_change")
    resolved = with_next.where(F.col("status") == F.lit(RESOLVED_STATUS))
    following = changes.select(F.col("ticket_id").alias("n_id"), F.col("restime").alias("n_time"),
                               F.col("status").alias("next_status"))
    joined = resolved.join(following, (F.col("ticket_id") == F.col("n_id"))
                           & (F.col("next_change") == F.col("n_time")), "left")
    month = F.trunc(F.to_date(F.timestamp_seconds("restime")), "month")
    return joined.groupBy(month.alias("month"), "group_name").agg(
        F.count(F.lit(1)).alias("resolutions"),
        F.count_if(F.col("next_status") == F.lit(REOPENED_STATUS)).alias("reopens")).withColumn(
        "reopen_rate", F.col("reopens") / F.col("resolutions"))


def open_tickets_daily(frame: DataFrame, last_restime: int | None = None) -> DataFrame:
    """Tickets per status at the end of every UTC day of the timeline's span.

    Each ticket contributes one segment per active day: it sits in that day's
    closing status until its next active day.  Segments become +1/-1 deltas
    per (day, status); a running sum per status gives the counts, and each
    count row is expanded over the days until the status's next delta, so no
    ticket x day product is ever built.  ``last_restime`` (the latest instant,
    which closes the span) is read from ``frame`` when not given.
    """
    day = F.to_date(F.timestamp_seconds("restime"))
    closing = (frame.groupBy("ticket_id", day.alias("day"))
               .agg(F.max(F.struct("restime", "status")).alias("last")))
    w = Window.partitionBy("ticket_id").orderBy("day")
    segments = closing.select("ticket_id", "day", F.col("last.status").alias("status"),
                              F.lead("day").over(w).alias("until"))
    deltas = segments.select("day", "status", F.lit(1).alias("d")).unionByName(
        segments.where(F.col("until").isNotNull()).select(
            F.col("until").alias("day"), "status", F.lit(-1).alias("d")))
    per_day = deltas.groupBy("day", "status").agg(F.sum("d").alias("d"))
    if last_restime is None:
        last_restime = frame.agg(F.max("restime")).first()[0]
    if last_restime is None:
        return per_day.select("day", "status", F.col("d").cast("long").alias("tickets")).limit(0)
    last_day = _dt.datetime.fromtimestamp(last_restime, _dt.timezone.utc).date()
    ws = Window.partitionBy("status").orderBy("day")
    counted = per_day.select(
        "day", "status",
        F.sum("d").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("tickets"),
        F.lead("day").over(ws).alias("next_day"))
    end = F.coalesce(F.date_sub("next_day", 1), F.lit(last_day))
    return (counted.where(F.col("tickets") > 0)
            .select(F.explode(F.sequence("day", end)).alias("day"), "status",
                    F.col("tickets").cast("long").alias("tickets")))


def activity_sessions(log: DataFrame, gap_seconds: int = 7200,
                      bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Work sessions per ticket: a gap over ``gap_seconds`` starts a new session.

    All fields count; identical log rows count once.  Session numbers come
    from one bucketed ordered scan, so a ticket that is active all the time is
    still split over many tasks.
    """
    # Exact de-duplication needs the full rows once; after it, each
    # (ticket, instant, field) keeps only its count of distinct rows, so the
    # session join and the final aggregate move a compact table.
    per_field = (log.dropDuplicates(list(LOG_COLUMNS))
                 .groupBy("objectid", "restime", "fieldname").agg(F.count(F.lit(1)).alias("n")))
    instants = (per_field.groupBy("objectid", "restime").agg(F.count(F.lit(1)).alias("fields_at"))
                .withColumn("bucket", F.floor(F.col("restime") / F.lit(bucket_seconds)).cast("long")))
    numbered = ordered_scan(instants, ["objectid"], "restime", "bucket", session_gap=gap_seconds,
                            session_col="session")
    sessions = numbered.select("objectid", "restime", "session")
    tagged = per_field.join(sessions, ["objectid", "restime"])
    return tagged.groupBy(F.col("objectid").alias("ticket_id"), "session").agg(
        F.timestamp_seconds(F.min("restime")).alias("session_start"),
        F.timestamp_seconds(F.max("restime")).alias("session_end"),
        F.sum("n").cast("long").alias("changes"),
        F.countDistinct("fieldname").alias("fields")).drop("session")


def status_entries_by_day(log: DataFrame) -> DataFrame:
    """Status rows with a value, tagged with their UTC day."""
    rows = log.where((F.lower("fieldname") == F.lit(STATUS_FIELD)) & F.col("fieldvalue").isNotNull())
    return rows.select(F.to_date(F.timestamp_seconds("restime")).alias("day"),
                       F.col("fieldvalue").alias("status"), "objectid")


def approx_distinct_tickets_per_status_day(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct tickets per (day, status) from mergeable HLL sketches."""
    rows = status_entries_by_day(log)
    return rows.groupBy("day", "status").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("objectid", lg_k)).cast("long").alias("approx_tickets"))


def approx_status_duration_quantiles(frame: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 of episode hours per status (rank error ~1/accuracy)."""
    d = finish_timeline(frame).where(F.col("duration_hours").isNotNull())
    q = F.percentile_approx("duration_hours", [0.5, 0.9], accuracy)
    return d.groupBy("status").agg(F.count(F.lit(1)).alias("episodes"), q.alias("q")).select(
        "status", "episodes", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def quarantine_log(log: DataFrame) -> DataFrame:
    """Every distinct log row with its reason and how many rows carry it.

    Copies beyond the first of an identical row are 'duplicate'; the first
    copy gets the first of: null_value, untracked, field_spelling, conflict,
    ok.  Returns (objectid, restime, fieldname, fieldvalue, reason, copies).
    """
    distinct = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lname = F.lower("fieldname")
    tracked_any_case = lname.isin([f.lower() for f in TRACKED_FIELDS])
    # Only tracked rows with a value reach the conflict check.  Their value
    # range per (ticket, instant, field) is aggregated map-side and joined
    # back, so a very busy instant is never gathered into one task; the
    # other rows (long comments among them) skip that join entirely.
    checked = distinct.where(tracked_any_case & F.col("fieldvalue").isNotNull())
    ranges = (checked.groupBy(F.col("objectid").alias("r_id"), F.col("restime").alias("r_time"),
                              lname.alias("r_name"))
              .agg(F.min("fieldvalue").alias("lo"), F.max("fieldvalue").alias("hi")))
    checked = checked.join(ranges, (F.col("objectid") == F.col("r_id")) & (F.col("restime") == F.col("r_time"))
                           & (lname == F.col("r_name")), "left")
    checked_reason = (F.when(~F.col("fieldname").isin(list(TRACKED_FIELDS)), "field_spelling")
                      .when(F.col("lo") != F.col("hi"), "conflict")
                      .otherwise("ok"))
    others = distinct.where(~(tracked_any_case & F.col("fieldvalue").isNotNull()))
    other_reason = F.when(F.col("fieldvalue").isNull(), "null_value").otherwise("untracked")
    first = (checked.select(*LOG_COLUMNS, checked_reason.alias("reason"), "copies")
             .unionByName(others.select(*LOG_COLUMNS, other_reason.alias("reason"), "copies")))
    firsts = first.select(*LOG_COLUMNS, "reason", F.lit(1).cast("long").alias("copies"))
    repeats = first.where(F.col("copies") > 1).select(
        *LOG_COLUMNS, F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("copies"))
    return firsts.unionByName(repeats)


def quarantine_summary(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("reason").agg(F.sum("copies").cast("long").alias("rows"),
                                        F.countDistinct("objectid").alias("tickets"))


def log_with_month(log: DataFrame) -> DataFrame:
    """Distinct log rows with the first day of their UTC month.

    The range exchange on (month, objectid, restime) serves both the
    de-duplication and the partitioned write, and splits a large month over
    several writer tasks.
    """
    month = F.trunc(F.to_date(F.timestamp_seconds("restime")), "month")
    ranged = log.withColumn("month", month).repartitionByRange("month", "objectid", "restime")
    return ranged.dropDuplicates(["month", *LOG_COLUMNS])


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables; targets go under the session workspace,
# in a space of their own per input folder.
# ---------------------------------------------------------------------------

def status_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the timeline table (replacing it) and return it read back."""
    target = target_dir(spark, tables_dir, "tickets", "status_timeline")
    return overwrite_table(status_timeline(read_log(spark, tables_dir)), target)


def time_in_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main report: hours per ticket and status, written ordered."""
    report = time_in_status(timeline_frame(read_log(spark, tables_dir)))
    target = target_dir(spark, tables_dir, "tickets", "time_in_status")
    return overwrite_table(report, target).orderBy(
        F.col("ticket_id").asc(), F.col("status").asc_nulls_first())


def timeline_with_status_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline_with_status_totals(timeline_frame(read_log(spark, tables_dir)))


def time_in_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_in_group(timeline_frame(read_log(spark, tables_dir)))


def group_transition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_transition_counts(timeline_frame(read_log(spark, tables_dir)))


def reopen_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reopen_rates(timeline_frame(read_log(spark, tables_dir)))


def current_ticket_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_ticket_state(timeline_frame(read_log(spark, tables_dir)))


def _holder(group: str, status: str) -> Column:
    """The support group that works on a ticket in this state, if any."""
    idle = F.coalesce(F.col(status).isin(*DONE_STATUSES), F.lit(False)) | (F.col(group) == "")
    return F.when(~idle, F.col(group))


def group_daily_load(frame: DataFrame) -> DataFrame:
    """Tickets that each group received, gave away and held, per UTC day with a change.

    Changes are summed per group and second.  Levels within a day then come from
    that day's seconds, and levels between days from one row per day, so no task
    sorts all changes of a busy group.
    """
    moves = frame.select("restime", _holder("group_name", "status").alias("to"),
                         _holder("group_before", "status_before").alias("from")).where(
        ~F.col("to").eqNullSafe(F.col("from")))
    ends = F.explode(F.array(F.struct(F.col("to").alias("group_name"), F.lit(1).alias("came")),
                             F.struct(F.col("from").alias("group_name"), F.lit(0).alias("came"))))
    day = F.to_date(F.timestamp_seconds("restime"))
    seconds = moves.select("restime", ends.alias("end")).where(F.col("end.group_name").isNotNull()).groupBy(
        F.col("end.group_name").alias("group_name"), day.alias("day"), "restime").agg(
        F.sum("end.came").alias("arrived"), F.sum(1 - F.col("end.came")).alias("departed"))
    change = F.col("arrived") - F.col("departed")
    within = seconds.withColumn("level", F.sum(change).over(
        Window.partitionBy("group_name", "day").orderBy("restime")))
    days = within.groupBy("group_name", "day").agg(
        F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"), F.max("level").alias("highest"),
        F.min(F.pmod("restime", F.lit(DAY_SECONDS))).alias("first_second"))
    held = days.withColumn("end_tickets", F.sum(change).over(Window.partitionBy("group_name").orderBy("day")))
    before = F.col("end_tickets") - change
    # What was held before counts towards the day unless it changed at its very first second.
    peak = F.greatest(before + F.col("highest"), F.when(F.col("first_second") > 0, before))
    return held.select("group_name", "day", "arrived", "departed", peak.alias("peak_tickets"), "end_tickets")


def resolution_times(frame: DataFrame) -> DataFrame:
    """Per month of opening: tickets, how many were ever resolved, and the hours that took."""
    tickets = frame.groupBy("ticket_id").agg(
        F.min("restime").alias("opened"),
        F.min(F.when(F.col("status") == RESOLVED_STATUS, F.col("restime"))).alias("resolved"))
    timed = tickets.select(epoch_month_start("opened").alias("month"),
                           (F.col("resolved") - F.col("opened")).alias("seconds"))
    least = "percentile_disc({}) WITHIN GROUP (ORDER BY seconds) / 3600.0D"
    return timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("seconds").alias("resolved"),
        (F.avg("seconds") / 3600.0).alias("mean_hours"),
        F.expr(least.format(0.5)).alias("median_hours"), F.expr(least.format(0.9)).alias("p90_hours"))


def group_daily_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_daily_load(timeline_frame(read_log(spark, tables_dir)))


def resolution_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolution_times(timeline_frame(read_log(spark, tables_dir)))


DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def ticket_state_as_of_job(spark: SparkSession, tables_dir: str,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ticket_state_as_of(read_log(spark, tables_dir), as_of)


def status_transition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_transition_counts(timeline_frame(read_log(spark, tables_dir)))


def open_tickets_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_log(spark, tables_dir)
    # The latest instant is the latest tracked row: one pruned scan, instead
    # of evaluating the whole timeline a second time on the driver's behalf.
    last = tracked_rows(log.select("restime", "fieldname")).agg(F.max("restime")).first()[0]
    return open_tickets_daily(timeline_frame(log), last)


def activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_sessions(read_log(spark, tables_dir))


def approx_distinct_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_tickets_per_status_day(read_log(spark, tables_dir))


def approx_duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_status_duration_quantiles(timeline_frame(read_log(spark, tables_dir)))


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted rows to a clean log and the rest to a quarantine table;
    return the per-reason summary."""
    tagged = quarantine_log(read_log(spark, tables_dir)).persist()
    try:
        overwrite_table(tagged.where(F.col("reason") == "ok").select(*LOG_COLUMNS),
                        target_dir(spark, tables_dir, "tickets", "clean_log"), read_back=False)
        overwrite_table(tagged.where(F.col("reason") != "ok"),
                        target_dir(spark, tables_dir, "tickets", "log_quarantine"), read_back=False)
        return overwrite_table(quarantine_summary(tagged), target_dir(spark, tables_dir, "tickets", "log_quarantine_summary"))
    finally:
        tagged.unpersist()


def partitioned_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the distinct log partitioned by month; only months in the input
    are replaced, so rerunning with the same log leaves the table unchanged."""
    from rowsmith.sources.tables import overwrite_partitions

    target = target_dir(spark, tables_dir, "tickets", "log_by_month")
    overwrite_partitions(log_with_month(read_log(spark, tables_dir)), target, ["month"])
    return spark.read.parquet(target).select(*LOG_COLUMNS, "month")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by
# the tests as an independent check.  Tables are views named as the inputs.
# ---------------------------------------------------------------------------

TIMELINE_CTE_SQL = """
WITH tracked AS (
  SELECT DISTINCT objectid, restime, fieldname, fieldvalue FROM ticket_log
  WHERE lower(fieldname) IN ('status', 'gname2')),
instants AS (
  SELECT objectid, restime,
         max(CASE WHEN lower(fieldname) = 'status' THEN fieldvalue END) AS sv,
         max(CASE WHEN lower(fieldname) = 'gname2' THEN fieldvalue END) AS gv,
         max(CASE WHEN lower(fieldname) = 'gname2' THEN 1 END) AS assigned
  FROM tracked GROUP BY objectid, restime),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY objectid ORDER BY restime) AS rn,
         lead(restime) OVER (PARTITION BY objectid ORDER BY restime) AS next_restime
  FROM instants),
defaulted AS (
  SELECT *, CASE WHEN rn = 1 AND assigned IS NULL THEN '' ELSE gv END AS g0 FROM ordered),
timeline AS (
  SELECT objectid AS ticket_id, restime, next_restime, rn,
         last_value(sv IGNORE NULLS) OVER w AS status,
         last_value(g0 IGNORE NULLS) OVER w AS group_name,
         CAST(assigned AS INTEGER) AS assigned
  FROM defaulted
  WINDOW w AS (PARTITION BY objectid ORDER BY restime
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

STATUS_TIMELINE_SQL = TIMELINE_CTE_SQL + """
SELECT ticket_id, to_timestamp(restime) AS status_time,
       (next_restime - restime) / 3600.0 AS duration_hours, status, group_name, assigned
FROM timeline
"""

TIME_IN_STATUS_SQL = TIMELINE_CTE_SQL + """
SELECT ticket_id, status, CAST(sum(next_restime - restime) AS DOUBLE) / 3600.0 AS total_hours
FROM timeline GROUP BY ticket_id, status
ORDER BY ticket_id, status NULLS FIRST
"""

TIMELINE_WITH_STATUS_TOTALS_SQL = TIMELINE_CTE_SQL + """
SELECT ticket_id, to_timestamp(restime) AS status_time, status,
       (next_restime - restime) / 3600.0 AS duration_hours,
       CAST(sum(next_restime - restime) OVER (PARTITION BY ticket_id, status) AS DOUBLE) / 3600.0
         AS status_total_hours
FROM timeline
"""

TIME_IN_GROUP_SQL = TIMELINE_CTE_SQL + """
SELECT ticket_id, group_name, CAST(sum(next_restime - restime) AS DOUBLE) / 3600.0 AS total_hours,
       count(*) AS changes
FROM timeline GROUP BY ticket_id, group_name
"""

CURRENT_TICKET_STATE_SQL = TIMELINE_CTE_SQL + """
SELECT ticket_id, arg_max_null(status, restime) AS status, arg_max_null(group_name, restime) AS group_name,
       to_timestamp(min(restime)) AS first_seen, to_timestamp(max(restime)) AS last_change,
       count(*) AS instants
FROM timeline GROUP BY ticket_id
"""

TICKET_STATE_AS_OF_SQL = TIMELINE_CTE_SQL + """
SELECT ticket_id, arg_max_null(status, restime) AS status, arg_max_null(group_name, restime) AS group_name,
       to_timestamp(max(restime)) AS since
FROM timeline WHERE restime <= 1735689600 GROUP BY ticket_id
"""

STATUS_TRANSITION_COUNTS_SQL = TIMELINE_CTE_SQL + """
, pairs AS (
  SELECT ticket_id, lag(status) OVER (PARTITION BY ticket_id ORDER BY restime) AS from_status,
         status AS to_status, rn FROM timeline)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets
FROM pairs WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""

OPEN_TICKETS_DAILY_SQL = TIMELINE_CTE_SQL + """
, days AS (
  SELECT CAST(unnest(generate_series(CAST(to_timestamp(min(restime)) AS DATE),
                                     CAST(to_timestamp(max(restime)) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM timeline),
state AS (
  SELECT d.day, t.ticket_id, arg_max_null(t.status, t.restime) AS status
  FROM days d JOIN timeline t ON CAST(to_timestamp(t.restime) AS DATE) <= d.day
  GROUP BY d.day, t.ticket_id)
SELECT day, status, count(*) AS tickets FROM state GROUP BY day, status
"""

ACTIVITY_SESSIONS_SQL = """
WITH rows AS (SELECT DISTINCT objectid, restime, fieldname, fieldvalue FROM ticket_log),
times AS (SELECT DISTINCT objectid, restime FROM rows),
flagged AS (
  SELECT objectid, restime,
         CASE WHEN lag(restime) OVER (PARTITION BY objectid ORDER BY restime) IS NULL
                OR restime - lag(restime) OVER (PARTITION BY objectid ORDER BY restime) > 7200
              THEN 1 ELSE 0 END AS start
  FROM times),
numbered AS (
  SELECT objectid, restime,
         sum(start) OVER (PARTITION BY objectid ORDER BY restime
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT r.objectid AS ticket_id, to_timestamp(min(r.restime)) AS session_start,
       to_timestamp(max(r.restime)) AS session_end, count(*) AS changes,
       count(DISTINCT r.fieldname) AS fields
FROM rows r JOIN numbered n USING (objectid, restime)
GROUP BY r.objectid, n.session
"""

LOG_QUARANTINE_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY objectid, restime, fieldname, fieldvalue) AS copy_no,
         lower(fieldname) IN ('status', 'gname2') AS tracked_any_case
  FROM ticket_log),
checked AS (
  SELECT *,
         min(CASE WHEN tracked_any_case THEN fieldvalue END)
           OVER (PARTITION BY objectid, restime, lower(fieldname)) AS lo,
         max(CASE WHEN tracked_any_case THEN fieldvalue END)
           OVER (PARTITION BY objectid, restime, lower(fieldname)) AS hi
  FROM numbered),
tagged AS (
  SELECT objectid,
         CASE WHEN copy_no > 1 THEN 'duplicate'
              WHEN fieldvalue IS NULL THEN 'null_value'
              WHEN NOT tracked_any_case THEN 'untracked'
              WHEN fieldname NOT IN ('status', 'GNAME2') THEN 'field_spelling'
              WHEN lo <> hi THEN 'conflict'
              ELSE 'ok' END AS reason
  FROM checked)
SELECT reason, count(*) AS rows, count(DISTINCT objectid) AS tickets FROM tagged GROUP BY reason
"""

LOG_BY_MONTH_SQL = """
SELECT DISTINCT objectid, restime, fieldname, fieldvalue,
       CAST(date_trunc('month', to_timestamp(restime) AT TIME ZONE 'UTC') AS DATE) AS month
FROM ticket_log
"""

GROUP_TRANSITION_COUNTS_SQL = TIMELINE_CTE_SQL + """
, pairs AS (
  SELECT ticket_id, lag(group_name) OVER (PARTITION BY ticket_id ORDER BY restime) AS from_group,
         group_name AS to_group, rn FROM timeline)
SELECT from_group, to_group, count(*) AS handoffs, count(DISTINCT ticket_id) AS tickets
FROM pairs WHERE rn > 1 AND from_group IS DISTINCT FROM to_group
GROUP BY from_group, to_group
"""

REOPEN_RATES_SQL = TIMELINE_CTE_SQL + """
, changes AS (
  SELECT ticket_id, restime, group_name, status,
         lag(status) OVER (PARTITION BY ticket_id ORDER BY restime) AS prev_status, rn
  FROM timeline),
moves AS (SELECT * FROM changes WHERE rn = 1 OR prev_status IS DISTINCT FROM status),
ordered_moves AS (
  SELECT *, lead(status) OVER (PARTITION BY ticket_id ORDER BY restime) AS next_status FROM moves)
SELECT CAST(date_trunc('month', to_timestamp(restime)) AS DATE) AS month, group_name,
       count(*) AS resolutions, count(*) FILTER (WHERE next_status = 'reopened') AS reopens,
       count(*) FILTER (WHERE next_status = 'reopened') / count(*) AS reopen_rate
FROM ordered_moves WHERE status = 'resolved'
GROUP BY ALL
"""

GROUP_DAILY_LOAD_SQL = TIMELINE_CTE_SQL + """
, holding AS (
  SELECT ticket_id, restime,
    CASE WHEN group_name <> '' AND (status IS NULL OR status NOT IN ('resolved', 'closed')) THEN group_name END AS holder
  FROM timeline),
moves AS (
  SELECT *, lag(holder) OVER (PARTITION BY ticket_id ORDER BY restime) AS earlier FROM holding),
ends AS (
  SELECT holder AS group_name, restime, 1 AS came, 0 AS went FROM moves WHERE holder IS DISTINCT FROM earlier
  UNION ALL SELECT earlier, restime, 0, 1 FROM moves WHERE holder IS DISTINCT FROM earlier),
seconds AS (
  SELECT group_name, restime, CAST(to_timestamp(restime) AS DATE) AS day, sum(came) AS came, sum(went) AS went
  FROM ends WHERE group_name IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT *, sum(came - went) OVER (PARTITION BY group_name ORDER BY restime) AS level FROM seconds)
SELECT group_name, day, CAST(sum(came) AS BIGINT) AS arrived, CAST(sum(went) AS BIGINT) AS departed,
  CAST(greatest(max(level), max(CASE WHEN restime % 86400 > 0 THEN level - came + went END)) AS BIGINT) AS peak_tickets,
  CAST(arg_max(level, restime) AS BIGINT) AS end_tickets
FROM levels GROUP BY ALL
"""

RESOLUTION_TIMES_SQL = TIMELINE_CTE_SQL + """
, times AS (
  SELECT min(restime) AS opened, min(restime) FILTER (WHERE status = 'resolved') - min(restime) AS seconds
  FROM timeline GROUP BY ticket_id)
SELECT CAST(date_trunc('month', to_timestamp(opened)) AS DATE) AS month, count(*) AS tickets, count(seconds) AS resolved,
  avg(seconds) / 3600.0 AS mean_hours, quantile_disc(seconds, 0.5) / 3600.0 AS median_hours,
  quantile_disc(seconds, 0.9) / 3600.0 AS p90_hours
FROM times GROUP BY 1
"""
