"""Streaming jobs: the batch jobs' logic kept current as files land in a folder.

Every job reads a folder of parquet files as a stream (new files are picked
up on each trigger; ``max_files`` bounds a micro-batch), keeps its progress
in a checkpoint under the shared checkpoint folder, and can be stopped and
restarted at any point.  ``available_now=True`` processes what has landed and
stops, which is how a scheduler runs them; otherwise they keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans import bookings as B
from rowsmith.plans import movies as M
from rowsmith.plans import tickets as T
from rowsmith.plans import weather as W
from rowsmith.streaming.incremental import recompute_touched, run_until_caught_up
from rowsmith.streaming.timeline import BUCKETS, apply_changes

# Default routing buckets of the incremental targets; raise with the data
# volume so that one bucket rewrite stays a small share of the table.
ROUTE_BUCKETS = 64


def _source(spark: SparkSession, landing: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


# Weather ------------------------------------------------------------------

def classify_new_readings(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True):
    """Append each delivered reading once, with celsius and label, into a
    folder partitioned by label (file sink: exactly-once through its log)."""
    stream = W.classify(_source(spark, landing, _payload_schema(), max_files))
    writer = stream.writeStream.format("parquet").option("path", target).partitionBy("label").outputMode("append")
    return _start(writer, checkpoint, available_now)


def _payload_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    return StructType([
        StructField("reading_id", LongType()), StructField("provider", StringType()),
        StructField("city", StringType()), StructField("observed_at", TimestampType()),
        StructField("received_at", TimestampType()), StructField("payload", StringType()),
    ])


def daily_city_temperatures(history: DataFrame, buckets: int = ROUTE_BUCKETS) -> DataFrame:
    """Per (city, day): deduplicated readings with a temperature, both providers."""
    readings = W.with_celsius(W.dedupe_deliveries(history.drop("route"))).where(
        F.col("celsius_dec").isNotNull())
    c = F.col("celsius_dec").cast("double")
    return readings.groupBy("city", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(c).alias("min_c"), F.max(c).alias("max_c"),
        F.avg(c).alias("mean_c")).withColumn("route", _day_route(F.col("day"), buckets))


def _day_route(day, buckets: int):
    return F.pmod(F.datediff(day, F.lit("1970-01-01").cast("date")), F.lit(buckets)).cast("int")


def daily_city_temperature_stream(spark: SparkSession, landing: str, target: str, history: str,
                                  checkpoint: str, max_files: int | None = None,
                                  available_now: bool = True, buckets: int = ROUTE_BUCKETS):
    """Daily city summary kept exact under late and repeated deliveries."""
    stream = _source(spark, landing, _payload_schema(), max_files).withColumn(
        "route", _day_route(F.to_date("observed_at"), buckets))

    def batch(df: DataFrame, batch_id: int) -> None:
        recompute_touched(df, batch_id, history, target, "route",
                          lambda h: daily_city_temperatures(h, buckets))

    return _start(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


# Tickets ------------------------------------------------------------------

def _log_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    return StructType([StructField("objectid", LongType()), StructField("restime", LongType()),
                       StructField("fieldname", StringType()), StructField("fieldvalue", StringType())])


def ticket_timeline_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True, buckets: int = BUCKETS):
    """Keep the ticket timeline and the time in each status current, late rows included.

    ``timeline.current_timeline`` and ``timeline.current_time_in_status`` read them from
    ``target``.  Keep ``buckets`` fixed for the life of a target.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        apply_changes(df, target, buckets)

    return _start(_source(spark, landing, _log_schema(), max_files).writeStream.foreachBatch(batch),
                  checkpoint, available_now)


def hourly_status_changes(history: DataFrame, buckets: int = ROUTE_BUCKETS) -> DataFrame:
    """Per UTC hour and status: distinct status rows and distinct tickets."""
    rows = history.drop("route").dropDuplicates(list(T.LOG_COLUMNS))
    rows = rows.where((F.lower("fieldname") == F.lit(T.STATUS_FIELD)) & F.col("fieldvalue").isNotNull())
    hour_key = F.floor(F.col("restime") / F.lit(3600)).cast("long")
    return rows.groupBy(hour_key.alias("hour_key"), F.col("fieldvalue").alias("status")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("objectid").alias("tickets")).withColumns({
            "hour_start": F.timestamp_seconds(F.col("hour_key") * F.lit(3600)),
            "route": F.pmod(F.col("hour_key"), F.lit(buckets)).cast("int")})


def hourly_status_changes_stream(spark: SparkSession, landing: str, target: str, history: str,
                                 checkpoint: str, max_files: int | None = None,
                                 available_now: bool = True, buckets: int = ROUTE_BUCKETS):
    """Status changes per UTC hour and status; late rows update their hour.

    The target is partitioned by the hour number modulo ``buckets``."""
    stream = _source(spark, landing, _log_schema(), max_files)
    stream = stream.where((F.lower("fieldname") == F.lit(T.STATUS_FIELD)) & F.col("fieldvalue").isNotNull())
    hour_key = F.floor(F.col("restime") / F.lit(3600)).cast("long")
    stream = stream.withColumn("route", F.pmod(hour_key, F.lit(buckets)).cast("int"))

    def batch(df: DataFrame, batch_id: int) -> None:
        recompute_touched(df, batch_id, history, target, "route", lambda h: hourly_status_changes(h, buckets))

    return _start(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


# Movies and bookings ------------------------------------------------------

def _movie_schema():
    from pyspark.sql.types import (
        DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    )

    return StructType([
        StructField("movie_id", LongType()), StructField("movies_type", StringType()),
        StructField("director", StringType()), StructField("year_of_issue", IntegerType()),
        StructField("length_in_minutes", IntegerType()), StructField("rate", DecimalType(3, 1)),
    ])


def band_rows(catalog: DataFrame) -> DataFrame:
    """One row per film and scheme with a band (catalog columns kept)."""
    return M.band_rows(M.label_movies(catalog))


def route_new_movies_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True):
    """Append each new film to the store of each of its bands, once (file
    sink partitioned by scheme and band)."""
    stream = band_rows(_source(spark, landing, _movie_schema(), max_files))
    writer = (stream.writeStream.format("parquet").option("path", target)
              .partitionBy("scheme", "band").outputMode("append"))
    return _start(writer, checkpoint, available_now)


def booking_mart_stream(spark: SparkSession, landing: str, guests: DataFrame, hotels: DataFrame,
                        target: str, checkpoint: str, max_files: int | None = None,
                        available_now: bool = True):
    """Convert and join each new booking file into the mart, exactly once.

    Each micro-batch is loaded as its own batch partition (a replay replaces
    it), ids continuing after the earlier batches.
    """
    stream = _source(spark, landing, B.BOOKING_SCHEMA, max_files)
    rates = B.rates_table(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        B.load_batch(spark, B.mart_rows(df, guests, hotels, rates), target, f"{batch_id:012d}")

    return _start(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


# Expected final tables as DuckDB SQL over the whole input ---------------

HOURLY_STATUS_CHANGES_SQL = """
SELECT to_timestamp(floor(restime / 3600) * 3600) AS hour_start, fieldvalue AS status,
       count(*) AS changes, count(DISTINCT objectid) AS tickets
FROM (SELECT DISTINCT * FROM ticket_log WHERE lower(fieldname) = 'status' AND fieldvalue IS NOT NULL)
GROUP BY ALL
"""

DAILY_CITY_TEMPERATURES_SQL = f"""
WITH d AS ({W.DEDUPE_SQL}),
r AS ({W.CELSIUS_SQL.replace('FROM weather_payloads', 'FROM d')})
SELECT city, CAST(observed_at AS DATE) AS day, count(*) AS readings, CAST(min(c) AS DOUBLE) AS min_c,
       CAST(max(c) AS DOUBLE) AS max_c, avg(CAST(c AS DOUBLE)) AS mean_c
FROM r WHERE c IS NOT NULL GROUP BY ALL
"""

MOVIE_BAND_ROWS_SQL = f"""
WITH l AS ({M.LABELLED_MOVIES_SQL})
SELECT movie_id, 'year' AS scheme, year_band AS band FROM l
UNION ALL SELECT movie_id, 'length', length_band FROM l
UNION ALL SELECT movie_id, 'rating', rating_band FROM l WHERE rating_band IS NOT NULL
"""
