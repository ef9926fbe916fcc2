"""Stays, guest cohorts and history, group load, resolution times and the loan book."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.sampling import stratified_sample
from rowsmith.plans import bookings as B
from rowsmith.plans import guests as G
from rowsmith.plans import payments as PAY
from rowsmith.plans import players as P
from rowsmith.plans import stays as S
from rowsmith.plans import tickets as T

DAY = 86400


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("job, sql", [
    (S.reconciliation_job, S.RECONCILIATION_SQL), (P.contract_expiry_job, P.CONTRACT_EXPIRY_SQL),
    (S.lead_time_job, S.LEAD_TIMES_SQL), (S.occupancy_job, S.OCCUPANCY_SQL),
    (B.guest_cohorts_job, B.GUEST_COHORTS_SQL), (T.group_daily_load_job, T.GROUP_DAILY_LOAD_SQL),
    (T.resolution_times_job, T.RESOLUTION_TIMES_SQL), (PAY.portfolio_job, PAY.PORTFOLIO_SQL)])
def test_reports_equal_their_sql(spark, sf_dir, check, job, sql):
    assert check(job(spark, sf_dir), sql)


@pytest.fixture
def stays(spark):
    # bookings made up for the test: a copy, a reversed stay, no dates, arrival before booking
    rows = [(1, 7, "2024-01-30", "2024-01-30", "2024-02-02"), (1, 7, "2024-01-30", "2024-01-30", "2024-02-02"),
            (2, 7, "2024/01/21", "2024-01-31", "2024-02-01"), (3, 7, "2024-02-30", "2024-01-05", "2024-01-05"),
            (4, None, None, None, None), (5, 7, "2024-01-09", "2024-01-06", "2024-01-07")]
    return spark.createDataFrame([(n, 1, h, b, i and day(i), o and day(o)) for n, h, b, i, o in rows],
                                 "booking_no long, client_id long, hotel_id long, booking_date string, "
                                 "check_in date, check_out date")


def test_lead_times_by_hand(stays):
    got = {tuple(r) for r in S.lead_times(stays).collect()}
    assert got == {(7, day("2024-01-01"), 4, 2, 1, 5.0, 5.0, 10), (None, None, 1, 1, 0, None, None, None)}


def test_occupancy_by_hand(stays):
    got = {tuple(r) for r in S.occupancy_by_month(stays).collect()}
    assert got == {(7, day("2024-01-01"), 4, 3, 2, day("2024-01-31")), (7, day("2024-02-01"), 1, 0, 1, day("2024-02-01"))}


def test_group_load_and_resolution_by_hand(spark):
    # a log made up for the test: two tickets held by one group, one handed on at midnight
    log = [(1, 10, "GNAME2", "a"), (1, 10, "status", "open"), (2, 20, "GNAME2", "a"), (2, 30, "status", "resolved"),
           (1, DAY, "GNAME2", "b"), (1, 3 * DAY + 5, "status", "closed")]
    frame = T.timeline_frame(spark.createDataFrame(
        log, "objectid long, restime long, fieldname string, fieldvalue string"))
    first = day("1970-01-01")
    later = lambda n: first + dt.timedelta(n)
    assert {tuple(r) for r in T.group_daily_load(frame).collect()} == {
        ("a", first, 2, 1, 2, 1), ("a", later(1), 0, 1, 0, 0), ("b", later(1), 1, 0, 1, 1), ("b", later(3), 0, 1, 1, 0)}
    assert [tuple(r) for r in T.resolution_times(frame).collect()] == [(first, 2, 1, 10 / 3600, 10 / 3600, 10 / 3600)]


def test_loan_book_fills_missing_balances(spark):
    # schedules made up for the test; one row is repeated
    rows = [(1, 1, day("2024-01-01"), 10.0, 8.0, 2.0, 100.0), (1, 2, day("2024-02-01"), None, None, None, None),
            (1, 2, day("2024-02-01"), None, None, None, None), (2, 1, day("2024-02-01"), 5.0, 4.0, 1.0, None)]
    got = {tuple(r) for r in PAY.portfolio_by_month(spark.createDataFrame(
        rows, "loan_id long, payment_no int, month date, payment float, principal float, interest float, balance float"
    )).collect()}
    assert got == {(day("2024-01-01"), 1, 0, 2.0, 8.0, 100.0), (day("2024-02-01"), 2, 1, 1.0, 4.0, 100.0)}


def test_guest_history_survives_repeats_and_a_stopped_load(spark, scratch_dir):
    # guests made up for the test
    schema = "client_id long, age double, name string, type string"
    nan = float("nan")
    one = spark.createDataFrame([(1, nan, "A", None), (2, 30.0, "B", "vip"), (2, 30.0, "B", "vip")], schema)
    two = spark.createDataFrame([(1, nan, "A", None), (3, None, None, None)], schema)
    first, second = day("2025-01-01"), day("2025-02-01")
    G.apply_load(spark, one, first, scratch_dir)
    shown = lambda: sorted((r.client_id, r.valid_from, r.valid_to) for r in G.guest_history(spark, scratch_dir).collect())
    assert shown() == [(1, first, None), (2, first, None)]
    G.apply_load(spark, two, second, scratch_dir)
    expected = [(1, first, None), (2, first, second), (3, second, None)]
    assert shown() == expected
    G.apply_load(spark, two, second, scratch_dir)
    assert shown() == expected
    # A load without guests ends all versions; guests that come back begin new ones.
    third, fourth = day("2025-03-01"), day("2025-04-01")
    G.apply_load(spark, two.limit(0), third, scratch_dir)
    assert shown() == [(1, first, third), (2, first, second), (3, second, third)]
    G.apply_load(spark, one, fourth, scratch_dir)
    assert shown() == [(1, first, third), (1, fourth, None), (2, first, second), (2, fourth, None), (3, second, third)]


def test_sample_does_not_depend_on_the_files(spark):
    # half of one stratum are equal rows
    rows = spark.range(4000).select(
        F.when(F.col("id") % 4 == 0, None).otherwise("x").alias("kind"),
        F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).cast("string").alias("v"))
    samples = [sorted(map(str, stratified_sample(rows.repartition(n), "kind", 0.01, 5).collect())) for n in (1, 3, 7)]
    assert samples[0] == samples[1] == samples[2] and len(samples[0]) == 40
    assert sum("None" in r for r in samples[0]) == 10
    everything = stratified_sample(rows, "kind", 1.0, 5)
    assert everything.exceptAll(rows).count() == 0 and everything.count() == 4000


def test_bookings_and_stays_are_reconciled(spark):
    # bookings made up for the test: one without a stay, a repeated one, and a stay without a booking
    bookings = spark.createDataFrame([(1, 7, "a"), (1, 7, "a"), (None, 7, None), (2, 8, "b")], "client_id long, hotel_id long, booking_date string")
    stays = spark.createDataFrame([(1, 1, 7, "a"), (1, 1, 7, "a"), (2, None, 7, None), (3, 2, 9, "b")],
                                  "booking_no long, client_id long, hotel_id long, booking_date string")
    assert {tuple(r) for r in S.reconcile(bookings, stays).collect()} == {
        (1, 7, "a", 2, 1, 1), (2, 8, "b", 1, 0, 1), (2, 9, "b", 0, 1, -1)}


def test_a_player_counts_once_with_the_latest_contract(spark):
    # players made up for the test
    player = lambda i, club, value, until: (i, "N", "20", "X", club, "GK", "70", value, "Jul 1, 2019", until)
    rows = [player("1", "Ajax", "€1.5M", "2024"), player("1", "AJAX", "€1.5M", "Jun 30, 2025"), player("2", "ajax", "€300K", "2025"),
            player("3", None, "free", None), player("4", "ajax", "€0", "until 2025")]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in P.SHEET_COLUMNS))
    assert {(r.club, r.contract_year, r.players, r.value_eur and int(r.value_eur)) for r in P.contract_expiry(table).collect()} == {
        ("ajax", 2025, 2, 1_800_000), (None, None, 1, None), ("ajax", None, 1, 0)}
