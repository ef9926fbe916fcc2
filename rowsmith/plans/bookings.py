"""Booking mart: normalize dates, convert costs to roubles, join guests and hotels.

Rules:

* ``booking_date``: text read as ``yyyy-MM-dd`` or ``yyyy/MM/dd`` (each row
  tries each layout); anything else, impossible dates too, is NULL.
* cost: NULL or NaN becomes 0; multiplied by the rouble rate of its exact
  currency text when one matches (``rate_found``), otherwise kept; rounded
  half up to cents in exact decimal arithmetic; every row is labelled RUB.
* inner joins to guests (identical guest rows once) and hotels; NULL or
  unknown keys drop the row.  Hotels are a small dimension and adaptive
  execution broadcasts them at run time; a hotel taking a large share of
  bookings is handled by the skew-join split when they are not broadcast.
* ``id`` numbers the loaded rows without gaps, continuing after existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType,
)

from rowsmith.functions.dates import month_start, parse_dates
from rowsmith.operators.graph import bipartite_components
from rowsmith.operators.ordered import assign_surrogate_keys
from rowsmith.session import fresh_run_dir, read_table, target_dir
from rowsmith.sources.tables import append_conformed, overwrite_table, table_exists
from rowsmith.sources.versions import latest, read_parts, replace_parts

# Rouble exchange rates by exact currency code.
RATES_TO_RUB = (("USD", 107), ("EUR", 111), ("GBP", 150))
TARGET_CURRENCY = "RUB"
KNOWN_CURRENCIES = ("USD", "EUR", "GBP", "RUB")

BOOKING_SCHEMA = StructType([
    StructField("client_id", LongType()), StructField("booking_date", StringType()),
    StructField("room_type", StringType()), StructField("hotel_id", LongType()),
    StructField("booking_cost", DoubleType()), StructField("currency", StringType()),
])
GUEST_SCHEMA = StructType([
    StructField("client_id", LongType()), StructField("age", DoubleType()),
    StructField("name", StringType()), StructField("type", StringType()),
])
HOTEL_SCHEMA = StructType([
    StructField("hotel_id", LongType()), StructField("name", StringType()),
    StructField("address", StringType()),
])
MART_SCHEMA = StructType([
    StructField("id", LongType()), StructField("client_id", LongType()), StructField("hotel_id", LongType()),
    StructField("booking_date", DateType()), StructField("booking_cost", DecimalType(18, 2)),
    StructField("currency", StringType()), StructField("rate_found", BooleanType()),
    StructField("client_name", StringType()), StructField("hotel_name", StringType()),
    StructField("hotel_location", StringType()),
])
MART_COLUMNS = tuple(f.name for f in MART_SCHEMA.fields)


def rates_table(spark: SparkSession, rates=RATES_TO_RUB) -> DataFrame:
    return spark.createDataFrame([(c, int(r)) for c, r in rates], "rate_currency string, rate int")


def convert_currency(df: DataFrame, amount: str, currency: str, rates: DataFrame) -> DataFrame:
    """Add ``rate_found`` and replace ``amount`` by amount x rate (exact decimal,
    cents, half up).  The rate table is a short fixed list, so it is broadcast."""
    joined = df.join(F.broadcast(rates), F.col(currency) == F.col("rate_currency"), "left")
    exact = F.col(amount).cast("decimal(20,6)")
    converted = F.when(F.col("rate").isNotNull(), exact * F.col("rate").cast("decimal(10,0)")).otherwise(exact)
    return joined.withColumns({
        "rate_found": F.col("rate").isNotNull(),
        amount: F.round(converted, 2).cast("decimal(18,2)"),
    }).drop("rate_currency", "rate")


def mart_rows(bookings: DataFrame, guests: DataFrame, hotels: DataFrame, rates: DataFrame) -> DataFrame:
    """Mart rows without ids."""
    cost = F.col("booking_cost")
    b = bookings.select(
        "client_id", "hotel_id", parse_dates("booking_date").alias("booking_date"),
        F.when(cost.isNull() | F.isnan(cost), F.lit(0.0)).otherwise(cost).alias("booking_cost"),
        "currency")
    b = convert_currency(b, "booking_cost", "currency", rates)
    g = guests.select("client_id", F.col("name").alias("client_name")).dropDuplicates()
    h = hotels.select("hotel_id", F.col("name").alias("hotel_name"), F.col("address").alias("hotel_location"))
    joined = b.join(g, "client_id").join(h, "hotel_id")
    return joined.select("client_id", "hotel_id", "booking_date", "booking_cost",
                         F.lit(TARGET_CURRENCY).alias("currency"), "rate_found", "client_name",
                         "hotel_name", "hotel_location")


def _after(stored: DataFrame) -> int:
    """One more than the largest stored id, 1 if there is none."""
    return (stored.agg(F.max("id")).first()[0] or 0) + 1


def load_mart(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Create the mart if missing and append rows conformed to its columns."""
    start = _after(spark.read.parquet(target)) if table_exists(spark, target) else 1
    with_ids = assign_surrogate_keys(rows, "id", start)
    append_conformed(with_ids, target, MART_SCHEMA)
    return spark.read.parquet(target)


def load_batch(spark: SparkSession, rows: DataFrame, target: str, batch_id: str) -> DataFrame:
    """Load mart rows as a named batch; reloading a batch replaces it.

    Each batch is a part of the table.  A reader sees the old batch until the new one
    is there whole, also when a load stops midway.  Ids continue after the rows of
    the other batches.
    """
    stored = latest(spark, target)
    others = set(stored.parts) - {batch_id} if stored else ()
    start = _after(read_parts(spark, target, others)) if others else 1
    with_ids = assign_surrogate_keys(rows, "id", start).withColumn("batch_id", F.lit(batch_id))
    replace_parts(with_ids.select("id", *MART_COLUMNS[1:], "batch_id"), target, "batch_id", [batch_id])
    return read_parts(spark, target)


def reject_reasons(bookings: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every booking row with the first failing check."""
    known_guests = guests.select(F.col("client_id").alias("g_id")).distinct()
    known_hotels = hotels.select(F.col("hotel_id").alias("h_id")).distinct()
    b = (bookings.join(known_guests, F.col("client_id") == F.col("g_id"), "left")
         .join(known_hotels, F.col("hotel_id") == F.col("h_id"), "left"))
    cost = F.col("booking_cost")
    reason = (F.when(F.col("client_id").isNull(), "null_client")
              .when(F.col("g_id").isNull(), "unknown_client")
              .when(F.col("hotel_id").isNull(), "null_hotel")
              .when(F.col("h_id").isNull(), "unknown_hotel")
              .when(parse_dates("booking_date").isNull(), "bad_date")
              .when(cost.isNull() | F.isnan(cost), "missing_cost")
              .when(F.col("currency").isNull() | ~F.col("currency").isin(list(KNOWN_CURRENCIES)),
                    "unknown_currency")
              .otherwise("ok"))
    return b.withColumn("reason", reason).drop("g_id", "h_id")


def revenue_by_hotel_month(mart: DataFrame) -> DataFrame:
    month = F.trunc("booking_date", "month")
    return mart.groupBy("hotel_id", month.alias("month")).agg(
        F.max("hotel_name").alias("hotel_name"), F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(F.when(F.col("rate_found"), F.col("booking_cost"))),
                   F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue_rub"),
        F.count_if(~F.col("rate_found")).alias("unconverted"))


def approx_guests_per_hotel(bookings: DataFrame, lg_k: int = 16) -> DataFrame:
    rows = bookings.where(F.col("hotel_id").isNotNull() & F.col("client_id").isNotNull())
    return rows.groupBy("hotel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).cast("long").alias("approx_guests"),
        F.count(F.lit(1)).alias("bookings"))


def hotel_clusters(hotels: DataFrame) -> DataFrame:
    """Hotels linked by an equal name or an equal non-NULL address, transitively."""
    links = hotels.select("hotel_id", F.concat(F.lit("n:"), F.col("name")).alias("attr")).unionByName(
        hotels.where(F.col("address").isNotNull()).select(
            "hotel_id", F.concat(F.lit("a:"), F.col("address")).alias("attr")))
    comps = bipartite_components(links, "hotel_id", "attr", nodes=hotels.select("hotel_id"))
    return comps.select("hotel_id", F.col("component").alias("cluster_id"),
                        F.col("component_size").alias("cluster_size"))


def read_inputs(spark: SparkSession, tables_dir: str):
    """The three extracts; a missing input fails the read."""
    return (read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "guests"),
            read_table(spark, tables_dir, "hotels"))


def guest_cohorts(mart: DataFrame) -> DataFrame:
    """How many guests who first booked in one month book again in each later month.

    Bookings are first counted per guest and month, so a guest who holds a large
    share of them is a few rows in the windows.
    """
    month = month_start("booking_date")
    monthly = mart.where(F.col("booking_date").isNotNull()).groupBy(
        "client_id", month.alias("month")).agg(F.count(F.lit(1)).alias("bookings"))
    first = F.min("month").over(Window.partitionBy("client_id"))
    after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counted = monthly.withColumn("cohort_month", first).groupBy(
        "cohort_month", after.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("guests"), F.sum("bookings").alias("bookings"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("guests"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("guests") / F.col("cohort_size"))


def guest_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return guest_cohorts(mart_rows(*read_inputs(spark, tables_dir), rates_table(spark)))


def read_csv_extracts(spark: SparkSession, bookings_csv: str, guests_csv: str, hotels_csv: str):
    """The three CSV extracts with header and typed columns; a missing file fails."""
    from rowsmith.sources.csv import read_csv_typed

    return (read_csv_typed(spark, bookings_csv, BOOKING_SCHEMA),
            read_csv_typed(spark, guests_csv, GUEST_SCHEMA),
            read_csv_typed(spark, hotels_csv, HOTEL_SCHEMA))


def load_new_mart(spark: SparkSession, bookings: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Load a new mart table from the three extracts and return it."""
    return load_mart(spark, mart_rows(bookings, guests, hotels, rates_table(spark)), fresh_run_dir(spark, "booking_mart"))


def mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_new_mart(spark, *read_inputs(spark, tables_dir))


def rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected rows with their reason to a quarantine table; return counts."""
    tagged = reject_reasons(*read_inputs(spark, tables_dir))
    overwrite_table(tagged.where(F.col("reason") != "ok"), target_dir(spark, tables_dir, "bookings", "rejects"),
                    read_back=False)
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, g, h = read_inputs(spark, tables_dir)
    return revenue_by_hotel_month(mart_rows(b, g, h, rates_table(spark)))


def approx_guests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_guests_per_hotel(read_table(spark, tables_dir, "bookings"))


def hotel_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotel_clusters(read_table(spark, tables_dir, "hotels"))


# Expected results as DuckDB SQL -----------------------------------------------

MART_ROWS_SQL = """
WITH b AS (
  SELECT client_id, hotel_id,
    coalesce(CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(booking_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                  THEN CAST(try_strptime(booking_date, '%Y/%m/%d') AS DATE) END) AS booking_date,
    CASE WHEN booking_cost IS NULL OR isnan(booking_cost) THEN 0.0 ELSE booking_cost END AS cost,
    currency
  FROM bookings),
r AS (SELECT * FROM (VALUES ('USD', 107), ('EUR', 111), ('GBP', 150)) AS t(code, rate)),
g AS (SELECT DISTINCT client_id, name FROM guests)
SELECT b.client_id, b.hotel_id, b.booking_date,
  CAST(round(CASE WHEN r.rate IS NOT NULL THEN CAST(b.cost AS DECIMAL(20,6)) * r.rate
                  ELSE CAST(b.cost AS DECIMAL(20,6)) END, 2) AS DECIMAL(18,2)) AS booking_cost,
  'RUB' AS currency, r.rate IS NOT NULL AS rate_found, g.name AS client_name,
  h.name AS hotel_name, h.address AS hotel_location
FROM b LEFT JOIN r ON b.currency = r.code
JOIN g ON b.client_id = g.client_id JOIN hotels h ON b.hotel_id = h.hotel_id
"""

BOOKING_MART_SQL = f"""
SELECT row_number() OVER () AS id, * FROM ({MART_ROWS_SQL})
"""

REJECTS_SQL = """
SELECT CASE WHEN b.client_id IS NULL THEN 'null_client'
            WHEN NOT EXISTS (SELECT 1 FROM guests g WHERE g.client_id = b.client_id) THEN 'unknown_client'
            WHEN b.hotel_id IS NULL THEN 'null_hotel'
            WHEN NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotel_id = b.hotel_id) THEN 'unknown_hotel'
            WHEN coalesce(CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN try_strptime(booking_date, '%Y-%m-%d') END,
                          CASE WHEN regexp_full_match(booking_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                               THEN try_strptime(booking_date, '%Y/%m/%d') END) IS NULL THEN 'bad_date'
            WHEN booking_cost IS NULL OR isnan(booking_cost) THEN 'missing_cost'
            WHEN currency IS NULL OR currency NOT IN ('USD', 'EUR', 'GBP', 'RUB') THEN 'unknown_currency'
            ELSE 'ok' END AS reason,
       count(*) AS rows
FROM bookings b GROUP BY 1
"""

REVENUE_SQL = f"""
SELECT hotel_id, CAST(date_trunc('month', booking_date) AS DATE) AS month, max(hotel_name) AS hotel_name,
       count(*) AS bookings,
       CAST(coalesce(sum(CASE WHEN rate_found THEN booking_cost END), 0) AS DECIMAL(18,2)) AS revenue_rub,
       count(*) FILTER (WHERE NOT rate_found) AS unconverted
FROM ({MART_ROWS_SQL}) GROUP BY 1, 2
"""

HOTEL_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.hotel_id AS x, b.hotel_id AS y FROM hotels a JOIN hotels b
    ON a.name = b.name OR (a.address IS NOT NULL AND a.address = b.address)),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x),
comp AS (SELECT x AS hotel_id, min(y) AS cluster_id FROM reach GROUP BY x)
SELECT hotel_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

GUEST_COHORTS_SQL = f"""
WITH m AS (
  SELECT client_id, date_trunc('month', booking_date) AS month FROM ({MART_ROWS_SQL}) WHERE booking_date IS NOT NULL),
c AS (SELECT client_id, min(month) AS cohort FROM m GROUP BY client_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
  count(DISTINCT client_id) AS guests, count(*) AS bookings, any_value(cohort_size) AS cohort_size,
  count(DISTINCT client_id) / any_value(cohort_size) AS retention
FROM m JOIN c USING (client_id) JOIN s USING (cohort) GROUP BY 1, 2
"""
