"""Credit applications: cleaning, null profile, purpose categories, checks.

The extract arrives as text.  Cleaning, in order: upper-case headers; cast
CHILDREN to INT (decimal text truncated toward zero) and DAYS_EMPLOYED /
TOTAL_INCOME to FLOAT, bad text becoming NULL; drop rows equal in every
column; categorize PURPOSE by ordered substring rules; impute a missing
TOTAL_INCOME with the mean of its INCOME_TYPE into TOTAL_INCOME2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.bands import Band, assign_bands
from rowsmith.functions.text import (
    DECIMAL_TEXT_PATTERN, categorize_by_keywords, decimal_text_to_float, decimal_text_to_int, is_blank,
)
from rowsmith.operators.impute import impute_group_mean
from rowsmith.operators.profile import null_profile
from rowsmith.operators.sampling import stratified_sample
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table

RAW_COLUMNS = ("children", "days_employed", "dob_years", "education", "family_status", "gender",
               "income_type", "debt", "total_income", "purpose")

# Purpose categories: (category, substrings), tried in this order; the
# first rule whose substring occurs in the purpose text wins (case-sensitive).
PURPOSE_RULES = (
    ("операции с автомобилем", ("авто",)),
    ("операции с недвижимостью", ("недвиж", "жиль")),
    ("образование", ("образ",)),
    ("свадьба", ("свад",)),
)

CLEAN_COLUMNS = ("CHILDREN", "DAYS_EMPLOYED", "DOB_YEARS", "EDUCATION", "FAMILY_STATUS", "GENDER",
                 "INCOME_TYPE", "DEBT", "TOTAL_INCOME", "PURPOSE", "PURPOSE_CATEGORY", "TOTAL_INCOME2")

NUMERIC_TEXT_COLUMNS = ("children", "days_employed", "total_income")


def read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications").select(*RAW_COLUMNS)


def read_applications_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """The extract as delivered: a header CSV file or folder, every column text."""
    from rowsmith.sources.csv import read_csv_strings

    return read_csv_strings(spark, path, columns=RAW_COLUMNS, sep=sep, encoding=encoding)


def uppercase_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def clean_applications(raw: DataFrame) -> DataFrame:
    """The cleaned application table (see module docstring)."""
    up = uppercase_headers(raw)
    typed = up.withColumns({
        "CHILDREN": decimal_text_to_int("CHILDREN"),
        "DAYS_EMPLOYED": decimal_text_to_float("DAYS_EMPLOYED"),
        "TOTAL_INCOME": decimal_text_to_float("TOTAL_INCOME"),
    })
    deduped = typed.dropDuplicates()
    labelled = deduped.withColumn("PURPOSE_CATEGORY", categorize_by_keywords("PURPOSE", PURPOSE_RULES))
    imputed = impute_group_mean(labelled, "TOTAL_INCOME", ["INCOME_TYPE"], "TOTAL_INCOME2", "float")
    return imputed.select(*CLEAN_COLUMNS)


def purpose_category_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("PURPOSE_CATEGORY").alias("purpose_category")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("DEBT") == F.lit("1")).alias("with_debt"),
        F.avg("TOTAL_INCOME2").alias("mean_income"))


# Income bands (roubles, inclusive lower edge), first match wins; the rest is
# "unknown" (no income, not even an imputed one).
INCOME_BANDS = (
    Band("under_100k", upper=100_000, strict_upper=True),
    Band("100k_200k", lower=100_000, upper=200_000, strict_upper=True),
    Band("200k_500k", lower=200_000, upper=500_000, strict_upper=True),
    Band("500k_plus", lower=500_000),
)


def debt_rate_by_income_band(clean: DataFrame) -> DataFrame:
    """Share of applicants with a debt ('1') per income band (on TOTAL_INCOME2)
    and purpose category, NULL category kept as its own group."""
    band = assign_bands(F.col("TOTAL_INCOME2").cast("double"), INCOME_BANDS, "unknown")
    return clean.groupBy(band.alias("income_band"), F.col("PURPOSE_CATEGORY").alias("purpose_category")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("DEBT") == F.lit("1")).alias("with_debt")).withColumn(
        "debt_rate", F.col("with_debt") / F.col("applications"))


def numeric_text_reasons(raw: DataFrame) -> DataFrame:
    """One row per raw row and numeric text column with the first failing check:
    null, empty, not_a_number, negative, else ok."""
    long = raw.select(F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(c).alias("text")) for c in NUMERIC_TEXT_COLUMNS
    ])).alias("pos", "cell"), *RAW_COLUMNS).select("cell.col_name", "cell.text", *RAW_COLUMNS)
    text = F.col("text")
    value = F.trim(text).try_cast("double")
    reason = (F.when(text.isNull(), "null")
              .when(is_blank(text), "empty")
              .when(~F.trim(text).rlike(DECIMAL_TEXT_PATTERN), "not_a_number")
              .when(value < 0, "negative")
              .otherwise("ok"))
    return long.withColumn("reason", reason)


def quarantine_counts(reasons: DataFrame) -> DataFrame:
    return reasons.groupBy("col_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def sample_by_income_type(raw: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return stratified_sample(raw, "income_type", fraction, seed)


# Jobs ---------------------------------------------------------------------

def load_applications(spark: SparkSession, extract: DataFrame, source: str) -> DataFrame:
    """Write the cleaned table (overwrite) and its null profile; return the table.

    ``source`` is the folder of the extract; each has its own target."""
    table = overwrite_table(clean_applications(extract), target_dir(spark, source, "loans", "applications_clean"))
    overwrite_table(null_profile(table), target_dir(spark, source, "loans", "applications_null_profile"),
                    read_back=False)
    return table


def clean_applications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_applications(spark, read_applications(spark, tables_dir), tables_dir)


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(clean_applications(read_applications(spark, tables_dir)))


def purpose_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purpose_category_counts(clean_applications(read_applications(spark, tables_dir)))


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw rows with a not_a_number value to a quarantine table; return counts."""
    reasons = numeric_text_reasons(read_applications(spark, tables_dir))
    bad = reasons.where(F.col("reason") == "not_a_number").select(*RAW_COLUMNS, "col_name", "reason")
    overwrite_table(bad, target_dir(spark, tables_dir, "loans", "applications_quarantine"), read_back=False)
    return quarantine_counts(reasons)


def debt_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return debt_rate_by_income_band(clean_applications(read_applications(spark, tables_dir)))


def sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_by_income_type(read_applications(spark, tables_dir))


# Expected results as DuckDB SQL -----------------------------------------------

_NUM = DECIMAL_TEXT_PATTERN
CLEAN_APPLICATIONS_SQL = f"""
WITH typed AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(children), '{_NUM}')
         AND abs(CAST(trim(children) AS DOUBLE)) < 2147483648
         THEN CAST(trunc(CAST(trim(children) AS DOUBLE)) AS INTEGER) END AS CHILDREN,
    CASE WHEN regexp_full_match(trim(days_employed), '{_NUM}')
         THEN TRY_CAST(trim(days_employed) AS FLOAT) END AS DAYS_EMPLOYED,
    dob_years AS DOB_YEARS, education AS EDUCATION, family_status AS FAMILY_STATUS,
    gender AS GENDER, income_type AS INCOME_TYPE, debt AS DEBT,
    CASE WHEN regexp_full_match(trim(total_income), '{_NUM}')
         THEN TRY_CAST(trim(total_income) AS FLOAT) END AS TOTAL_INCOME,
    purpose AS PURPOSE
  FROM loan_applications),
labelled AS (
  SELECT *,
    CASE WHEN PURPOSE LIKE '%авто%' THEN 'операции с автомобилем'
         WHEN PURPOSE LIKE '%недвиж%' OR PURPOSE LIKE '%жиль%' THEN 'операции с недвижимостью'
         WHEN PURPOSE LIKE '%образ%' THEN 'образование'
         WHEN PURPOSE LIKE '%свад%' THEN 'свадьба' END AS PURPOSE_CATEGORY
  FROM typed),
means AS (SELECT INCOME_TYPE, avg(TOTAL_INCOME) AS m FROM labelled GROUP BY INCOME_TYPE)
SELECT l.*, CAST(coalesce(CAST(l.TOTAL_INCOME AS DOUBLE), m.m) AS FLOAT) AS TOTAL_INCOME2
FROM labelled l LEFT JOIN means m ON l.INCOME_TYPE IS NOT DISTINCT FROM m.INCOME_TYPE
"""

LOAN_NULL_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL})
SELECT col_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT count(*) - count(CHILDREN) AS CHILDREN, count(*) - count(DAYS_EMPLOYED) AS DAYS_EMPLOYED,
     count(*) - count(DOB_YEARS) AS DOB_YEARS, count(*) - count(EDUCATION) AS EDUCATION,
     count(*) - count(FAMILY_STATUS) AS FAMILY_STATUS, count(*) - count(GENDER) AS GENDER,
     count(*) - count(INCOME_TYPE) AS INCOME_TYPE, count(*) - count(DEBT) AS DEBT,
     count(*) - count(TOTAL_INCOME) AS TOTAL_INCOME, count(*) - count(PURPOSE) AS PURPOSE,
     count(*) - count(PURPOSE_CATEGORY) AS PURPOSE_CATEGORY,
     count(*) - count(TOTAL_INCOME2) AS TOTAL_INCOME2 FROM clean)
  ON COLUMNS(*) INTO NAME col_name VALUE null_count)
"""

PURPOSE_CATEGORY_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL})
SELECT PURPOSE_CATEGORY AS purpose_category, count(*) AS applications,
       count(*) FILTER (WHERE DEBT = '1') AS with_debt, avg(TOTAL_INCOME2) AS mean_income
FROM clean GROUP BY PURPOSE_CATEGORY
"""

APPLICATIONS_QUARANTINE_SQL = f"""
WITH cells AS (
  SELECT 'children' AS col_name, children AS text FROM loan_applications
  UNION ALL SELECT 'days_employed', days_employed FROM loan_applications
  UNION ALL SELECT 'total_income', total_income FROM loan_applications)
SELECT col_name,
  CASE WHEN text IS NULL THEN 'null'
       WHEN regexp_full_match(text, '\\s*') THEN 'empty'
       WHEN NOT regexp_full_match(trim(text), '{_NUM}') THEN 'not_a_number'
       WHEN CAST(trim(text) AS DOUBLE) < 0 THEN 'negative'
       ELSE 'ok' END AS reason,
  count(*) AS rows
FROM cells GROUP BY ALL
"""

DEBT_RATE_BY_INCOME_BAND_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL})
SELECT CASE WHEN TOTAL_INCOME2 < 100000 THEN 'under_100k' WHEN TOTAL_INCOME2 < 200000 THEN '100k_200k'
            WHEN TOTAL_INCOME2 < 500000 THEN '200k_500k' WHEN TOTAL_INCOME2 >= 500000 THEN '500k_plus'
            ELSE 'unknown' END AS income_band,
       PURPOSE_CATEGORY AS purpose_category, count(*) AS applications,
       count(*) FILTER (WHERE DEBT = '1') AS with_debt,
       count(*) FILTER (WHERE DEBT = '1') / count(*) AS debt_rate
FROM clean GROUP BY ALL
"""
