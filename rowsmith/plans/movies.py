"""Film catalog: three independent band routings, band counts, a rating gate.

Each film gets three labels, ranges tried in order with the first match
winning (edges fall into the earlier band).  Band stores are parquet tables
partitioned by band, so reading one band reads only its folder.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.bands import Band, assign_bands
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import create_table_like, overwrite_table, write_routed

CATALOG_COLUMNS = ("movie_id", "movies_type", "director", "year_of_issue", "length_in_minutes", "rate")

# Year bands, inclusive, first match wins; the rest (NULL too) is after_2020.
YEAR_BANDS = (
    Band("before_1990", upper=1990, strict_upper=True),
    Band("1990_2000", lower=1990, upper=2000),
    Band("2000_2010", lower=2000, upper=2010),
    Band("2010_2020", lower=2010, upper=2020),
)
YEAR_OTHERWISE = "after_2020"

# Length bands in minutes; the rest (NULL too) is extra_long.
LENGTH_BANDS = (
    Band("short", upper=40, strict_upper=True),
    Band("medium", lower=40, upper=90),
    Band("long", lower=90, upper=130),
)
LENGTH_OTHERWISE = "extra_long"

# Rating bands; ratings above 10 or NULL are not routed.
RATING_BANDS = (
    Band("low", upper=Decimal("3.3")),
    Band("mid", lower=Decimal("3.4"), upper=Decimal("6.6")),
    Band("high", lower=Decimal("6.7"), upper=Decimal("10.0")),
)

SCHEMES = (("year", "year_band"), ("length", "length_band"), ("rating", "rating_band"))
GATE_THRESHOLD = Decimal("8.0")


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies").select(*CATALOG_COLUMNS)


def label_movies(catalog: DataFrame) -> DataFrame:
    return catalog.withColumns({
        "year_band": assign_bands("year_of_issue", YEAR_BANDS, YEAR_OTHERWISE),
        "length_band": assign_bands("length_in_minutes", LENGTH_BANDS, LENGTH_OTHERWISE),
        "rating_band": assign_bands("rate", RATING_BANDS),
    })


def band_counts(labelled: DataFrame) -> DataFrame:
    parts = [labelled.select(F.lit(scheme).alias("scheme"), F.col(col).alias("band")) for scheme, col in SCHEMES]
    return reduce(DataFrame.unionByName, parts).groupBy("scheme", "band").agg(
        F.count(F.lit(1)).alias("movies"))


def band_rows(labelled: DataFrame) -> DataFrame:
    """One row per film and scheme with a band, catalog columns kept."""
    pairs = F.array(*[F.struct(F.lit(s).alias("scheme"), F.col(c).alias("band")) for s, c in SCHEMES])
    return labelled.select(*CATALOG_COLUMNS, F.inline(pairs)).where(F.col("band").isNotNull())


def route(labelled: DataFrame, target_dir: str) -> None:
    """Write the catalog, then the band stores.

    The stores are created with the catalog's schema first and then written
    in one pass, partitioned by scheme and band (``bands/scheme=year/
    band=1990_2000``...), keeping catalog ids; films without a band in a
    scheme go to no store of that scheme.
    """
    spark = labelled.sparkSession
    overwrite_table(labelled, target_dir + "/catalog", read_back=False)
    create_table_like(spark, labelled.select(*CATALOG_COLUMNS).schema, target_dir + "/bands")
    write_routed(band_rows(labelled), target_dir + "/bands", "band", within=["scheme"])


def movies_in_band(spark: SparkSession, target_dir: str, scheme: str, band: str) -> DataFrame:
    """Films of one band, reading only that band's partition folder."""
    stores = spark.read.parquet(target_dir + "/bands")
    return stores.where((F.col("scheme") == F.lit(scheme)) & (F.col("band") == F.lit(band))).select(
        *CATALOG_COLUMNS)


def rating_gate(catalog: DataFrame) -> DataFrame:
    best = F.max("rate")
    return catalog.groupBy("movies_type").agg(best.alias("best_rate"), F.count(F.lit(1)).alias("candidates")) \
        .withColumn("verdict", F.when(F.col("best_rate") > F.lit(GATE_THRESHOLD),
                                      "accurate").otherwise("inaccurate"))


def route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = label_movies(read_movies(spark, tables_dir))
    target = target_dir(spark, tables_dir, "movies")
    route(labelled, target)
    return spark.read.parquet(target + "/catalog")


def band_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_counts(label_movies(read_movies(spark, tables_dir)))


def rating_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_gate(read_movies(spark, tables_dir))


LABELLED_MOVIES_SQL = """
SELECT *,
  CASE WHEN year_of_issue < 1990 THEN 'before_1990' WHEN year_of_issue BETWEEN 1990 AND 2000 THEN '1990_2000'
       WHEN year_of_issue BETWEEN 2000 AND 2010 THEN '2000_2010'
       WHEN year_of_issue BETWEEN 2010 AND 2020 THEN '2010_2020' ELSE 'after_2020' END AS year_band,
  CASE WHEN length_in_minutes < 40 THEN 'short' WHEN length_in_minutes BETWEEN 40 AND 90 THEN 'medium'
       WHEN length_in_minutes BETWEEN 90 AND 130 THEN 'long' ELSE 'extra_long' END AS length_band,
  CASE WHEN rate <= 3.3 THEN 'low' WHEN rate BETWEEN 3.4 AND 6.6 THEN 'mid'
       WHEN rate BETWEEN 6.7 AND 10.0 THEN 'high' END AS rating_band
FROM movies
"""

BAND_COUNTS_SQL = f"""
WITH l AS ({LABELLED_MOVIES_SQL})
SELECT 'year' AS scheme, year_band AS band, count(*) AS movies FROM l GROUP BY 2
UNION ALL SELECT 'length', length_band, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'rating', rating_band, count(*) FROM l GROUP BY 2
"""

MOVIES_IN_YEAR_1990_2000_SQL = """
SELECT movie_id, movies_type, director, year_of_issue, length_in_minutes, rate FROM movies
WHERE year_of_issue BETWEEN 1990 AND 2000
"""

RATING_GATE_SQL = """
SELECT movies_type, max(rate) AS best_rate, count(*) AS candidates,
       CASE WHEN max(rate) > 8.0 THEN 'accurate' ELSE 'inaccurate' END AS verdict
FROM movies GROUP BY movies_type
"""
