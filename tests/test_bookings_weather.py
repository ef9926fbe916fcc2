"""Booking mart and weather reports against the reference SQL and by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import bookings as B
from rowsmith.plans import weather as W


@pytest.fixture(scope="module")
def inputs(spark, sf_dir):
    return B.read_inputs(spark, sf_dir)


def test_mart_rows_match_sql(spark, inputs, check):
    check(B.mart_rows(*inputs, B.rates_table(spark)), B.MART_ROWS_SQL)


def test_mart_ids_are_gap_free_and_continue(spark, inputs, scratch_dir):
    target = os.path.join(scratch_dir, "mart")
    rows = B.mart_rows(*inputs, B.rates_table(spark))
    n = rows.count()
    mart = B.load_mart(spark, rows, target)
    ids = sorted(r.id for r in mart.select("id").collect())
    assert ids == list(range(1, n + 1))
    assert mart.schema == B.MART_SCHEMA or [f.name for f in mart.schema] == list(B.MART_COLUMNS)
    again = B.load_mart(spark, rows, target)
    ids = sorted(r.id for r in again.select("id").collect())
    assert ids == list(range(1, 2 * n + 1))


def test_batches_replace_themselves(spark, inputs, scratch_dir):
    target = os.path.join(scratch_dir, "batches")
    rows = B.mart_rows(*inputs, B.rates_table(spark))
    n = rows.count()
    B.load_batch(spark, rows, target, "a")
    B.load_batch(spark, rows, target, "a")
    final = B.load_batch(spark, rows, target, "b")
    per = {r.batch_id: (r["count"], r.lo, r.hi) for r in
           final.groupBy("batch_id").agg(F.count("*").alias("count"), F.min("id").alias("lo"),
                                         F.max("id").alias("hi")).collect()}
    assert per["a"][0] == n and per["b"][0] == n and per["a"][2] < per["b"][1]
    assert final.select("id").distinct().count() == 2 * n


def test_rejects_match_sql(inputs, check):
    tagged = B.reject_reasons(*inputs)
    check(tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), B.REJECTS_SQL)


def test_revenue_matches_sql(spark, inputs, check):
    check(B.revenue_by_hotel_month(B.mart_rows(*inputs, B.rates_table(spark))), B.REVENUE_SQL)


def test_hotel_clusters_match_sql(inputs, check):
    check(B.hotel_clusters(inputs[2]), B.HOTEL_CLUSTERS_SQL)


def test_approx_guests_within_bounds(inputs):
    approx = B.approx_guests_per_hotel(inputs[0])
    exact = (inputs[0].where("hotel_id is not null and client_id is not null")
             .groupBy("hotel_id").agg(F.countDistinct("client_id").alias("exact"), F.count("*").alias("n")))
    rows = approx.join(exact, "hotel_id").collect()
    assert rows and all(r.bookings == r.n for r in rows)
    errs = [abs(r.approx_guests - r.exact) / r.exact for r in rows]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_booking_edge_cases(spark):
    # bookings, guest and hotel made up for the test
    bookings = spark.createDataFrame([
        (1, "2024-02-30", "A", 10, 10.0, "USD"),      # impossible date
        (1, "2024/03/07", "A", 10, 1.005, "EUR"),     # half-up rounding in decimals
        (1, "07.03.2024", "A", 10, None, None),      # no cost, no currency
        (1, "2024-01-02", "A", 10, float("nan"), "usd"),  # NaN cost, unknown spelling
        (None, "2024-01-02", "A", 10, 5.0, "GBP"),   # NULL key drops the row
        (2, "2024-01-02", "A", 10, 5.0, "GBP"),      # unknown guest drops the row
    ], B.BOOKING_SCHEMA)
    guests = spark.createDataFrame([(1, 30.0, "Ann", "x"), (1, 30.0, "Ann", "x")], B.GUEST_SCHEMA)
    hotels = spark.createDataFrame([(10, "H", "Street 1")], B.HOTEL_SCHEMA)
    got = sorted(B.mart_rows(bookings, guests, hotels, B.rates_table(spark)).collect(),
                 key=lambda r: str(r.booking_date))
    assert len(got) == 4
    by_cost = {str(r.booking_cost): r for r in got}
    assert by_cost["1070.00"].booking_date is None and by_cost["1070.00"].rate_found
    assert by_cost["111.56"].booking_date == dt.date(2024, 3, 7)
    zero = [r for r in got if str(r.booking_cost) == "0.00"]
    assert len(zero) == 2 and not any(r.rate_found for r in zero)
    assert all(r.currency == "RUB" for r in got)


@pytest.fixture(scope="module")
def payloads(spark, sf_dir):
    return W.read_payloads(spark, sf_dir)


def test_weather_classify_matches_sql(payloads, check):
    check(W.classify(payloads), W.CLASSIFY_SQL)


def test_weather_report_matches_sql(payloads, check):
    check(W.provider_temperature_report(payloads), W.REPORT_SQL)


def test_weather_disagreement_matches_sql(payloads, check):
    check(W.provider_disagreement(payloads), W.DISAGREEMENT_SQL)


def test_weather_dedupe_and_counts_match_sql(payloads, check):
    check(W.dedupe_deliveries(payloads), W.DEDUPE_SQL)
    check(W.warm_cold_daily(payloads), W.WARM_COLD_SQL)
    check(W.late_readings(payloads), W.LATE_SQL)


def test_weather_quarantine_matches_sql(payloads, check):
    check(W.payload_reasons(payloads).groupBy("provider", "reason").agg(F.count(F.lit(1)).alias("deliveries")),
          W.QUARANTINE_SQL)


def test_celsius_rules(spark):
    # payloads made up for the test, including broken and quoted values
    rows = [(1, "aurora", '{"main":{"temp":288.15}}'), (2, "aurora", '{"main":{"temp":"288.15"}}'),
            (3, "borealis", '{"fact":{"temp":15}}'), (4, "borealis", '{"fact":{"te'),
            (5, "aurora", '{"main":{"temp":275.825}}'), (6, "borealis", None), (7, "aurora", "[1]")]
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i, p, "C", ts, ts, j) for i, p, j in rows],
                               "reading_id bigint, provider string, city string, observed_at timestamp, "
                               "received_at timestamp, payload string")
    got = {r.reading_id: (r.celsius, r.label) for r in W.classify(df).collect()}
    assert got == {1: (15.0, "cold"), 2: (None, None), 3: (15.0, "cold"), 4: (None, None),
                   5: (2.68, "cold"), 6: (None, None), 7: (None, None)}
    reasons = {r.reading_id: r.reason for r in W.payload_reasons(df).collect()}
    assert reasons == {1: "ok", 2: "missing_temperature", 3: "ok", 4: "malformed_json", 5: "ok",
                       6: "null_payload", 7: "malformed_json"}


def test_city_quantiles_within_rank_bounds(payloads):
    q = {r.city: r for r in W.approx_city_quantiles(payloads).collect()}
    vals = {}
    for r in W.with_celsius(W.dedupe_deliveries(payloads)).where("celsius_dec is not null").select(
            "city", F.col("celsius_dec").cast("double").alias("c")).collect():
        vals.setdefault(r.city, []).append(r.c)
    for city, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert q[city].readings == n
        for p, got in ((0.1, q[city].p10_c), (0.5, q[city].p50_c), (0.9, q[city].p90_c)):
            lo = sum(x < got for x in xs)
            hi = sum(x <= got for x in xs)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_provider_coverage_matches_sql(payloads, check):
    check(W.provider_coverage(payloads), W.PROVIDER_COVERAGE_SQL)
