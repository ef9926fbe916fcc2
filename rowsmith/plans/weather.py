"""Weather deliveries: temperatures from two providers' JSON payloads.

``aurora`` reports ``main.temp`` in Kelvin, ``borealis`` reports ``fact.temp``
in Celsius.  A reading's Celsius value is the provider's number (quoted
numbers do not count) converted and rounded half up to cents in exact
decimal arithmetic; a NULL, malformed or incomplete payload gives NULL.
Parsing uses Spark's VARIANT type, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.numbers import classify_threshold, kelvin_to_celsius
from rowsmith.functions.text import format_message
from rowsmith.functions.payloads import is_json_object, number_at, parse_payload
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table
from rowsmith.sources.versions import compact

# Provider -> (JSON path of the temperature, unit).
PROVIDERS = {"aurora": ("$.main.temp", "K"), "borealis": ("$.fact.temp", "C")}
WARM_ABOVE = 15
LATE_AFTER_SECONDS = 3600
DISAGREE_ABOVE = "2.00"
# Report text per city and hour; DECIMAL(…,2) values print with two decimals
# and missing ones as 'n/a'.
REPORT_TEMPLATE = "Weather in %s\naurora: %s degrees\nborealis: %s degrees"
PAYLOAD_COLUMNS = ("reading_id", "provider", "city", "observed_at", "received_at", "payload")


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_payloads").select(*PAYLOAD_COLUMNS)


def celsius_exact(provider: Column, payload: Column) -> Column:
    """Celsius as DECIMAL(…,2), NULL when the payload gives no temperature."""
    v = parse_payload(payload)
    expr = None
    for name, (path, unit) in PROVIDERS.items():
        value = number_at(v, path)
        c = kelvin_to_celsius(value) if unit == "K" else F.round(value, 2)
        expr = F.when(provider == F.lit(name), c) if expr is None else expr.when(provider == F.lit(name), c)
    return expr.cast("decimal(20,2)")


def with_celsius(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("celsius_dec", celsius_exact(F.col("provider"), F.col("payload")))


def classify(payloads: DataFrame) -> DataFrame:
    """One row per delivery with celsius and its warm / cold label."""
    c = with_celsius(payloads)
    return c.select("reading_id", "provider", "city", "observed_at",
                    F.col("celsius_dec").cast("double").alias("celsius"),
                    classify_threshold("celsius_dec", WARM_ABOVE, "warm", "cold").alias("label"))


def compact_readings(spark: SparkSession, store: str, rows_per_file: int = 1_000_000) -> None:
    """Merge the small files that many loads of classified readings leave in their store.

    Readers are not disturbed, and a run that stops midway leaves the store as it was.
    """
    compact(spark, store, rows_per_file)


def dedupe_deliveries(payloads: DataFrame) -> DataFrame:
    """One row per reading (equal provider, city, observed_at, payload), keeping
    the earliest delivery (ties: smallest reading_id) and counting copies."""
    first = F.min(F.struct("received_at", "reading_id"))
    return payloads.groupBy("provider", "city", "observed_at", "payload").agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "provider", "city", "observed_at", "payload", F.col("first.reading_id").alias("reading_id"),
        F.col("first.received_at").alias("received_at"), "copies")


def _pick(provider: str) -> Column:
    ok = (F.col("provider") == F.lit(provider)) & F.col("celsius_dec").isNotNull()
    return F.max(F.when(ok, F.struct("received_at", "reading_id", "celsius_dec"))).getField("celsius_dec")


def provider_report(payloads: DataFrame) -> DataFrame:
    """Both providers side by side per (city, observed_at), latest delivery wins."""
    per = with_celsius(payloads).groupBy("city", "observed_at").agg(
        _pick("aurora").alias("a"), _pick("borealis").alias("b"))
    per = per.where(F.col("a").isNotNull() | F.col("b").isNotNull())
    message = format_message(REPORT_TEMPLATE, "city", F.col("a").cast("string"), F.col("b").cast("string"))
    return per.select("city", "observed_at", F.col("a").cast("double").alias("aurora_c"),
                      F.col("b").cast("double").alias("borealis_c"), message.alias("message"),
                      "a", "b")


def provider_temperature_report(payloads: DataFrame) -> DataFrame:
    return provider_report(payloads).drop("a", "b")


def provider_disagreement(payloads: DataFrame) -> DataFrame:
    r = provider_report(payloads)
    diff = F.col("a") - F.col("b")
    return r.where(F.col("a").isNotNull() & F.col("b").isNotNull()
                   & (F.abs(diff) > F.lit(DISAGREE_ABOVE).cast("decimal(4,2)"))).select(
        "city", "observed_at", "aurora_c", "borealis_c", diff.cast("double").alias("diff_c"))


def provider_coverage(payloads: DataFrame) -> DataFrame:
    """Per city and UTC month: report hours covered by both providers, by
    aurora only and by borealis only (hours without any reading are absent)."""
    r = provider_report(payloads)
    a, b = F.col("a").isNotNull(), F.col("b").isNotNull()
    return r.groupBy("city", F.trunc(F.to_date("observed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(a & b).alias("both"),
        F.count_if(a & ~b).alias("aurora_only"), F.count_if(~a & b).alias("borealis_only"))


def warm_cold_daily(payloads: DataFrame) -> DataFrame:
    readings = dedupe_deliveries(payloads)
    labelled = with_celsius(readings).withColumn(
        "label", classify_threshold("celsius_dec", WARM_ABOVE, "warm", "cold"))
    return labelled.groupBy("city", F.to_date("observed_at").alias("day"), "provider").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("label") == "warm").alias("warm"),
        F.count_if(F.col("label") == "cold").alias("cold"),
        F.count_if(F.col("label").isNull()).alias("unknown"))


def late_readings(payloads: DataFrame) -> DataFrame:
    delay = F.unix_seconds("received_at") - F.unix_seconds("observed_at")
    return payloads.groupBy("provider", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(delay > F.lit(LATE_AFTER_SECONDS)).alias("late"),
        F.max(delay).alias("max_delay_s"))


def payload_reasons(payloads: DataFrame) -> DataFrame:
    v = parse_payload(F.col("payload"))
    has_temp = None
    for name, (path, _unit) in PROVIDERS.items():
        t = (F.col("provider") == F.lit(name)) & number_at(v, path).isNotNull()
        has_temp = t if has_temp is None else has_temp | t
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(v.isNull() | ~F.coalesce(is_json_object(v), F.lit(False)), "malformed_json")
              .when(~has_temp, "missing_temperature")
              .otherwise("ok"))
    return payloads.withColumn("reason", reason)


def approx_city_quantiles(payloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    c = with_celsius(dedupe_deliveries(payloads)).where(F.col("celsius_dec").isNotNull())
    q = F.percentile_approx(F.col("celsius_dec").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return c.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "city", "readings", F.col("q")[0].alias("p10_c"), F.col("q")[1].alias("p50_c"),
        F.col("q")[2].alias("p90_c"))


# Jobs ---------------------------------------------------------------------

def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_temperature_report(read_payloads(spark, tables_dir))


def classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(read_payloads(spark, tables_dir))


def dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_deliveries(read_payloads(spark, tables_dir))


def warm_cold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warm_cold_daily(read_payloads(spark, tables_dir))


def disagreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_disagreement(read_payloads(spark, tables_dir))


def late_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_readings(read_payloads(spark, tables_dir))


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected deliveries with their reason; return counts per provider and reason."""
    tagged = payload_reasons(read_payloads(spark, tables_dir))
    overwrite_table(tagged.where(F.col("reason") != "ok"), target_dir(spark, tables_dir, "weather", "payload_quarantine"),
                    read_back=False)
    return tagged.groupBy("provider", "reason").agg(F.count(F.lit(1)).alias("deliveries"))


def coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_coverage(read_payloads(spark, tables_dir))


def quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_city_quantiles(read_payloads(spark, tables_dir))


# Expected results as DuckDB SQL -----------------------------------------------

CELSIUS_SQL = """
SELECT *,
  CASE WHEN provider = 'aurora' AND json_type(pj, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN round(TRY_CAST(json_extract_string(pj, '$.main.temp') AS DECIMAL(38,12)) - 273.15, 2)
       WHEN provider = 'borealis' AND json_type(pj, '$.fact.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN round(TRY_CAST(json_extract_string(pj, '$.fact.temp') AS DECIMAL(38,12)), 2) END AS c
FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS pj
      FROM weather_payloads)
"""

CLASSIFY_SQL = f"""
SELECT reading_id, provider, city, observed_at, CAST(c AS DOUBLE) AS celsius,
       CASE WHEN c > 15 THEN 'warm' WHEN c <= 15 THEN 'cold' END AS label
FROM ({CELSIUS_SQL})
"""

REPORT_SQL = f"""
WITH r AS ({CELSIUS_SQL}),
p AS (
  SELECT city, observed_at,
    arg_max(c, (received_at, reading_id)) FILTER (WHERE provider = 'aurora' AND c IS NOT NULL) AS a,
    arg_max(c, (received_at, reading_id)) FILTER (WHERE provider = 'borealis' AND c IS NOT NULL) AS b
  FROM r GROUP BY city, observed_at)
SELECT city, observed_at, CAST(a AS DOUBLE) AS aurora_c, CAST(b AS DOUBLE) AS borealis_c,
  'Weather in ' || city || chr(10) || 'aurora: ' || coalesce(printf('%.2f', a), 'n/a') || ' degrees'
    || chr(10) || 'borealis: ' || coalesce(printf('%.2f', b), 'n/a') || ' degrees' AS message
FROM p WHERE a IS NOT NULL OR b IS NOT NULL
"""

DISAGREEMENT_SQL = f"""
SELECT city, observed_at, aurora_c, borealis_c, CAST(CAST(aurora_c AS DECIMAL(20,2)) - CAST(borealis_c AS DECIMAL(20,2)) AS DOUBLE) AS diff_c
FROM ({REPORT_SQL})
WHERE aurora_c IS NOT NULL AND borealis_c IS NOT NULL
  AND abs(CAST(aurora_c AS DECIMAL(20,2)) - CAST(borealis_c AS DECIMAL(20,2))) > 2.00
"""

DEDUPE_SQL = """
SELECT provider, city, observed_at, payload, arg_min(reading_id, (received_at, reading_id)) AS reading_id,
       min(received_at) AS received_at, count(*) AS copies
FROM weather_payloads GROUP BY provider, city, observed_at, payload
"""

WARM_COLD_SQL = f"""
WITH d AS ({DEDUPE_SQL}),
r AS ({CELSIUS_SQL.replace('FROM weather_payloads', 'FROM d')})
SELECT city, CAST(observed_at AS DATE) AS day, provider, count(*) AS readings,
       count(*) FILTER (WHERE c > 15) AS warm, count(*) FILTER (WHERE c <= 15) AS cold,
       count(*) FILTER (WHERE c IS NULL) AS unknown
FROM r GROUP BY ALL
"""

LATE_SQL = """
SELECT provider, CAST(observed_at AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch(received_at) - epoch(observed_at) > 3600) AS late,
       CAST(max(epoch(received_at) - epoch(observed_at)) AS BIGINT) AS max_delay_s
FROM weather_payloads GROUP BY ALL
"""

QUARANTINE_SQL = f"""
SELECT provider,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN pj IS NULL THEN 'malformed_json'
       WHEN c IS NULL THEN 'missing_temperature' ELSE 'ok' END AS reason,
  count(*) AS deliveries
FROM ({CELSIUS_SQL}) GROUP BY ALL
"""

PROVIDER_COVERAGE_SQL = f"""
SELECT city, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS hours,
       count(*) FILTER (WHERE aurora_c IS NOT NULL AND borealis_c IS NOT NULL) AS both,
       count(*) FILTER (WHERE aurora_c IS NOT NULL AND borealis_c IS NULL) AS aurora_only,
       count(*) FILTER (WHERE aurora_c IS NULL AND borealis_c IS NOT NULL) AS borealis_only
FROM ({REPORT_SQL}) GROUP BY ALL
"""
