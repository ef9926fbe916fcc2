"""Football player sheet: cleaning and the age band report.

Cleaning: drop ``joined`` and ``contract_valid_until``, drop rows with a NULL
in any remaining column, add ``club_lowercase``, keep identical rows once
(original club case still distinguishes rows).  Age bands, first match wins:
under 20; 20..30; 30..36 (so 30 stays in the second band); anything else,
including an age that is not an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.bands import Band, assign_bands
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table

SHEET_COLUMNS = ("player_id", "name", "age", "nationality", "club", "position", "overall", "value",
                 "joined", "contract_valid_until")
DROPPED = ("joined", "contract_valid_until")

# Age bands (label, lower, upper), inclusive, tried in order; the rest is OLDER.
AGE_BANDS = (
    Band("до 20", upper=20, strict_upper=True),
    Band("от 20 до 30", lower=20, upper=30),
    Band("от 30 до 36", lower=30, upper=36),
)
OLDER = "старше 36"


def read_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players").select(*SHEET_COLUMNS)


def read_players_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """The player sheet as delivered: a header CSV, every column text."""
    from rowsmith.sources.csv import read_csv_strings

    return read_csv_strings(spark, path, columns=SHEET_COLUMNS, sep=sep, encoding=encoding)


def age_as_int(c="age"):
    t = F.trim(F.col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def clean_players(raw: DataFrame) -> DataFrame:
    kept = raw.drop(*DROPPED).na.drop(how="any")
    deduped = kept.withColumn("club_lowercase", F.lower("club")).dropDuplicates()
    return deduped.withColumn("age_group", assign_bands(age_as_int(), AGE_BANDS, OLDER))


def age_band_report(clean: DataFrame) -> DataFrame:
    return clean.groupBy("age_group").agg(F.count(F.lit(1)).alias("players"))


def club_player_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("club_lowercase").agg(
        F.count(F.lit(1)).alias("players"), F.countDistinct("club").alias("spellings"),
        F.avg(age_as_int()).alias("mean_age"))


def load_players(spark: SparkSession, sheet: DataFrame, source: str) -> DataFrame:
    """Write the cleaned rows (not the raw sheet) and return the band counts.

    ``source`` is the folder of the sheet; each has its own target."""
    clean = overwrite_table(clean_players(sheet), target_dir(spark, source, "players", "players_clean"))
    return age_band_report(clean)


def age_band_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_players(spark, read_players(spark, tables_dir), tables_dir)


def clean_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_players(read_players(spark, tables_dir))


def club_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return club_player_counts(clean_players(read_players(spark, tables_dir)))


def contract_expiry(raw: DataFrame) -> DataFrame:
    """Players and market value that each club stands to lose, by the year in which contracts end.

    Rows that differ only in dates or in the case of the club are one player, whose latest
    contract counts.  Clubs and years that are missing are groups of their own.
    """
    year = F.regexp_extract("contract_valid_until", r"(?:^|, )([0-9]{4})\z", 1).try_cast("int")
    player = [c for c in SHEET_COLUMNS if c not in (*DROPPED, "club")]
    players = raw.withColumn("club", F.lower("club")).groupBy(*player, "club").agg(F.max(year).alias("contract_year"))
    parts = [F.regexp_extract("value", r"^€([0-9]+(?:\.[0-9]+)?)([MK]?)\z", k) for k in (1, 2)]
    unit = F.when(parts[1] == "M", 1_000_000).when(parts[1] == "K", 1_000).otherwise(1)
    worth = (parts[0].try_cast("decimal(18,4)") * unit.cast("decimal(7,0)")).cast("decimal(20,2)")
    return players.groupBy("club", "contract_year").agg(
        F.count(F.lit(1)).alias("players"), F.sum(worth).cast("decimal(20,2)").alias("value_eur"))


def contract_expiry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_expiry(read_players(spark, tables_dir))


CLEAN_PLAYERS_SQL = """
WITH kept AS (
  SELECT DISTINCT player_id, name, age, nationality, club, position, overall, value,
         lower(club) AS club_lowercase
  FROM players
  WHERE player_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND nationality IS NOT NULL
    AND club IS NOT NULL AND position IS NOT NULL AND overall IS NOT NULL AND value IS NOT NULL),
aged AS (
  SELECT *, CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS a
  FROM kept)
SELECT player_id, name, age, nationality, club, position, overall, value, club_lowercase,
  CASE WHEN a < 20 THEN 'до 20' WHEN a BETWEEN 20 AND 30 THEN 'от 20 до 30'
       WHEN a BETWEEN 30 AND 36 THEN 'от 30 до 36' ELSE 'старше 36' END AS age_group
FROM aged
"""

AGE_BAND_REPORT_SQL = f"""
SELECT age_group, count(*) AS players FROM ({CLEAN_PLAYERS_SQL}) GROUP BY age_group
"""

CLUB_PLAYER_COUNTS_SQL = f"""
SELECT club_lowercase, count(*) AS players, count(DISTINCT club) AS spellings,
       avg(CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END)
         AS mean_age
FROM ({CLEAN_PLAYERS_SQL}) GROUP BY club_lowercase
"""

CONTRACT_EXPIRY_SQL = """
WITH p AS (
  SELECT player_id, name, age, nationality, position, overall, value, lower(club) AS club,
         max(CASE WHEN regexp_full_match(contract_valid_until, '([0-9]{4}|(.|\\n)*, [0-9]{4})')
                  THEN CAST(right(contract_valid_until, 4) AS INTEGER) END) AS contract_year
  FROM players GROUP BY ALL),
v AS (
  SELECT *, CASE WHEN regexp_full_match(value, '€[0-9]+(\\.[0-9]+)?[MK]?')
                 THEN CAST(regexp_extract(value, '[0-9.]+') AS DECIMAL(18, 4))
                      * CASE right(value, 1) WHEN 'M' THEN 1000000 WHEN 'K' THEN 1000 ELSE 1 END END AS worth
  FROM p)
SELECT club, contract_year, count(*) AS players, CAST(sum(worth) AS DECIMAL(20, 2)) AS value_eur FROM v GROUP BY ALL
"""
