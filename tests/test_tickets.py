"""Ticket timeline and reports against the reference SQL, plus hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import tickets as T


@pytest.fixture(scope="module")
def log(spark, sf_dir):
    return T.read_log(spark, sf_dir)


@pytest.fixture(scope="module")
def frame(log):
    return T.timeline_frame(log).cache()


def test_status_timeline_matches_sql(frame, check):
    check(T.finish_timeline(frame), T.STATUS_TIMELINE_SQL)


def test_time_in_status_matches_sql_in_order(frame, check):
    check(T.time_in_status(frame), T.TIME_IN_STATUS_SQL, ordered=True)


def test_timeline_with_totals_matches_sql(frame, check):
    check(T.timeline_with_status_totals(frame), T.TIMELINE_WITH_STATUS_TOTALS_SQL)


def test_time_in_group_matches_sql(frame, check):
    check(T.time_in_group(frame), T.TIME_IN_GROUP_SQL)


def test_current_state_matches_sql(frame, check):
    check(T.current_ticket_state(frame), T.CURRENT_TICKET_STATE_SQL)


def test_state_as_of_matches_sql(log, check):
    check(T.ticket_state_as_of(log, T.DEFAULT_AS_OF), T.TICKET_STATE_AS_OF_SQL)


def test_transitions_match_sql(frame, check):
    check(T.status_transition_counts(frame), T.STATUS_TRANSITION_COUNTS_SQL)


def test_open_tickets_daily_matches_sql(frame, check):
    check(T.open_tickets_daily(frame), T.OPEN_TICKETS_DAILY_SQL)


def test_sessions_match_sql(log, check):
    check(T.activity_sessions(log), T.ACTIVITY_SESSIONS_SQL)


def test_quarantine_matches_sql(log, check):
    check(T.quarantine_summary(T.quarantine_log(log)), T.LOG_QUARANTINE_SQL)


def test_durations_add_up_per_ticket(frame):
    per_ticket = T.time_in_status(frame).groupBy("ticket_id").agg(F.sum("total_hours").alias("h"))
    span = frame.groupBy("ticket_id").agg(
        ((F.max("restime") - F.min("restime")) / 3600.0).alias("span"))
    bad = per_ticket.join(span, "ticket_id").where(F.abs(F.coalesce("h", F.lit(0.0)) - F.col("span")) > 1e-6)
    assert bad.count() == 0


def _log(spark, rows):
    return spark.createDataFrame(rows, "objectid bigint, restime bigint, fieldname string, fieldvalue string")


def test_hand_made_timeline(spark):
    # change-log rows made up for the test
    rows = [
        (1, 100, "GNAME2", "g1"),          # group first
        (1, 200, "status", "open"),
        (1, 200, "Status", "closed"),      # two statuses at one instant: greatest wins
        (1, 200, "status", "open"),        # repeated row
        (1, 300, "comment", "x"),          # untracked
        (1, 400, "status ", "bogus"),      # trailing space: untracked
        (1, 500, "gname2", None),          # group row without value: assigned, value kept
        (2, 50, "status", "new"),          # starts unassigned: group ''
        (2, 3650, "STATUS", "done"),
        (3, 10, "status", "solo"),         # one-event ticket
    ]
    got = {(r.ticket_id, r.status_time): r for r in T.status_timeline(_log(spark, rows)).collect()}
    ts = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    assert len(got) == 6
    r = got[(1, ts(100))]
    assert (r.status, r.group_name, r.assigned, r.duration_hours) == (None, "g1", 1, 100 / 3600)
    r = got[(1, ts(200))]
    assert (r.status, r.group_name, r.assigned) == ("open", "g1", None)
    r = got[(1, ts(500))]
    assert (r.status, r.group_name, r.assigned, r.duration_hours) == ("open", "g1", 1, None)
    r = got[(2, ts(50))]
    assert (r.status, r.group_name, r.duration_hours) == ("new", "", 1.0)
    r = got[(2, ts(3650))]
    assert (r.status, r.group_name) == ("done", "")
    assert got[(3, ts(10))].duration_hours is None


def test_bucket_width_does_not_change_the_timeline(spark, log):
    a = T.finish_timeline(T.timeline_frame(log, bucket_seconds=3600))
    b = T.finish_timeline(T.timeline_frame(log, bucket_seconds=10 ** 12))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_tickets_bounds(log):
    approx = T.approx_distinct_tickets_per_status_day(log)
    exact = T.status_entries_by_day(log).groupBy("day", "status").agg(
        F.countDistinct("objectid").alias("exact"))
    rows = approx.join(exact, ["day", "status"], "full").collect()
    assert rows and all(r.approx_tickets is not None and r.exact is not None for r in rows)
    errs = [abs(r.approx_tickets - r.exact) / r.exact for r in rows]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(r.approx_tickets == r.exact for r in rows if r.exact <= 100)


def test_approx_duration_quantiles_rank_bounds(frame):
    got = {r.status: r for r in T.approx_status_duration_quantiles(frame).collect()}
    values = {}
    for r in T.finish_timeline(frame).where("duration_hours is not null").select("status", "duration_hours").collect():
        values.setdefault(r.status, []).append(r.duration_hours)
    assert set(got) == set(values)
    for status, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[status].episodes == n
        for p, v in ((0.5, got[status].p50_hours), (0.9, got[status].p90_hours)):
            lo, hi = sum(x < v for x in xs), sum(x <= v for x in xs)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_ordered_scan_null_keys_and_bucket_edges(spark):
    from rowsmith.operators.ordered import ordered_scan

    rows = [(None, 1, 0, 5), (None, 2, 0, None), (None, 3, 1, None), ("a", 1, 0, None), ("a", 2, 2, 7),
            ("a", 3, 2, None), ("a", 4, 5, 1)]
    df = spark.createDataFrame(rows, "k string, t int, b int, v int")
    out = {(r.k, r.t): (r.v_filled, r.v_cum, r.prev_t, r.next_t, r.v_before)
           for r in ordered_scan(df, ["k"], "t", "b", carry=["v"], carry_before=["v"], running_sum=["v"],
                                 prev_order="prev_t", next_order="next_t").collect()}
    assert out[(None, 3)] == (5, 5, 2, None, 5)
    assert out[("a", 1)] == (None, None, None, 2, None)
    assert out[("a", 3)] == (7, 7, 2, 4, 7)
    assert out[("a", 4)] == (1, 8, 3, None, 7)


def test_group_transitions_match_sql(frame, check):
    check(T.group_transition_counts(frame), T.GROUP_TRANSITION_COUNTS_SQL)


def test_reopen_rates_match_sql(frame, check):
    check(T.reopen_rates(frame), T.REOPEN_RATES_SQL)


def test_session_numbers_do_not_depend_on_buckets(spark):
    from rowsmith.operators.ordered import ordered_scan

    # times made up for the test: gaps of exactly the limit, over it, and across buckets
    times = [0, 100, 7301, 7400, 14600, 20000, 27201, 27202, 40000, 40001]
    rows = [(k, t) for k in (1, 2) for t in times]
    df = spark.createDataFrame(rows, "k long, t long")
    expected = [1, 1, 2, 2, 2, 2, 3, 3, 4, 4]
    for width in (1, 50, 7200, 10 ** 9):
        b = df.withColumn("b", F.floor(F.col("t") / width))
        got = ordered_scan(b, ["k"], "t", "b", session_gap=7200).orderBy("k", "t").collect()
        assert [r.session_no for r in got] == expected * 2, width
