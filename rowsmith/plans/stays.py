"""Reports on hotel stays: how far ahead guests book and how full hotels are.

Rows with an equal booking number are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import month_start, parse_dates
from rowsmith.session import read_table


def read_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "booking_stays")


def lead_times(stays: DataFrame) -> DataFrame:
    """Days between booking and arrival, per hotel and month of arrival.

    A lead is unusable if a date is missing or unreadable, or if the guest came
    before booking.  The exact median keeps one count for each number of days,
    so a large hotel needs no more memory than a small one.
    """
    days = F.date_diff("check_in", parse_dates("booking_date"))
    rows = stays.dropDuplicates(["booking_no"]).select(
        "hotel_id", month_start("check_in").alias("month"), F.when(days >= 0, days).alias("lead"))
    return rows.groupBy("hotel_id", "month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("lead").isNull()).alias("unusable"),
        F.count_if(F.col("lead") == 0).alias("same_day"),
        F.avg("lead").alias("mean_days"),
        F.median("lead").alias("median_days"),
        F.max("lead").alias("max_days"))


def occupancy_by_month(stays: DataFrame) -> DataFrame:
    """Room nights, arrivals and the busiest night of every hotel and month.

    A booking holds one room from ``check_in`` up to the night before
    ``check_out``.  Nights are counted before they are shuffled, so what moves is
    one row per hotel and night.
    """
    held = stays.where(F.col("hotel_id").isNotNull() & (F.col("check_in") < F.col("check_out")))
    nights = held.dropDuplicates(["booking_no"]).select(
        "hotel_id", "check_in", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
    by_night = nights.groupBy("hotel_id", "night").agg(
        F.count(F.lit(1)).alias("rooms"), F.count_if(F.col("night") == F.col("check_in")).alias("arrivals"))
    peak = F.min(F.struct((-F.col("rooms")).alias("fewest"), "night"))
    return by_night.groupBy("hotel_id", month_start("night").alias("month")).agg(
        F.sum("rooms").alias("room_nights"), F.sum("arrivals").alias("arrivals"),
        F.max("rooms").alias("peak_rooms"), peak.getField("night").alias("peak_night"))


# Jobs ---------------------------------------------------------------------

def lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_times(read_stays(spark, tables_dir))


def occupancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy_by_month(read_stays(spark, tables_dir))


# Expected results as DuckDB SQL -----------------------------------------------


def reconcile(bookings: DataFrame, stays: DataFrame) -> DataFrame:
    """Bookings that one of the two exports lacks or holds more often, by guest, hotel and booking date.

    ``surplus`` is above 0 for bookings without a stay and below 0 for stays without a
    booking.  Both exports are counted in one aggregation, in which NULL equals NULL.
    """
    keys = ["client_id", "hotel_id", "booking_date"]
    booked = bookings.select(*keys, F.lit(1).alias("booked"), F.lit(0).alias("stays"))
    stayed = stays.dropDuplicates(["booking_no"]).select(*keys, F.lit(0).alias("booked"), F.lit(1).alias("stays"))
    counts = booked.unionByName(stayed).groupBy(*keys).agg(F.sum("booked").alias("booked"), F.sum("stays").alias("stays"))
    return counts.where(F.col("booked") != F.col("stays")).withColumn("surplus", F.col("booked") - F.col("stays"))


def reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(read_table(spark, tables_dir, "bookings"), read_stays(spark, tables_dir))


LEAD_TIMES_SQL = """
WITH b AS (
  SELECT DISTINCT booking_no, hotel_id, CAST(date_trunc('month', check_in) AS DATE) AS month,
    check_in - coalesce(
      CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(booking_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
           THEN CAST(try_strptime(booking_date, '%Y/%m/%d') AS DATE) END) AS lead
  FROM booking_stays)
SELECT hotel_id, month, count(*) AS bookings, count(*) FILTER (WHERE lead IS NULL OR lead < 0) AS unusable,
  count(*) FILTER (WHERE lead = 0) AS same_day, avg(lead) FILTER (WHERE lead >= 0) AS mean_days,
  median(lead) FILTER (WHERE lead >= 0) AS median_days,
  CAST(max(lead) FILTER (WHERE lead >= 0) AS INTEGER) AS max_days
FROM b GROUP BY ALL
"""

OCCUPANCY_SQL = """
WITH b AS (
  SELECT DISTINCT booking_no, hotel_id, check_in, check_out FROM booking_stays
  WHERE hotel_id IS NOT NULL AND check_in < check_out),
n AS (
  SELECT hotel_id, check_in, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM b),
d AS (
  SELECT hotel_id, night, count(*) AS rooms, count(*) FILTER (WHERE night = check_in) AS arrivals
  FROM n GROUP BY ALL)
SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS month, CAST(sum(rooms) AS BIGINT) AS room_nights,
  CAST(sum(arrivals) AS BIGINT) AS arrivals, max(rooms) AS peak_rooms, first(night ORDER BY rooms DESC, night) AS peak_night
FROM d GROUP BY ALL
"""

RECONCILIATION_SQL = """
WITH b AS (SELECT client_id, hotel_id, booking_date, count(*) AS booked FROM bookings GROUP BY ALL),
s AS (SELECT client_id, hotel_id, booking_date, count(DISTINCT booking_no) AS stays FROM booking_stays GROUP BY ALL),
j AS (SELECT coalesce(b.client_id, s.client_id) AS client_id, coalesce(b.hotel_id, s.hotel_id) AS hotel_id,
             coalesce(b.booking_date, s.booking_date) AS booking_date, coalesce(booked, 0) AS booked,
             coalesce(stays, 0) AS stays
      FROM b FULL JOIN s ON b.client_id IS NOT DISTINCT FROM s.client_id
           AND b.hotel_id IS NOT DISTINCT FROM s.hotel_id AND b.booking_date IS NOT DISTINCT FROM s.booking_date)
SELECT *, booked - stays AS surplus FROM j WHERE booked <> stays
"""
