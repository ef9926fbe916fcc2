"""Annuity payment schedules: integrity checks, running totals, loan summaries.

Identical repeated rows count once; after that ``(loan_id, payment_no)`` is
unique.  Running totals are summed in double precision from the stored
FLOAT amounts.  They use the bucketed ordered scan over ``payment_no``
ranges, so neither a very long schedule nor a scan without any key runs in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, FloatType, IntegerType, LongType, StructField, StructType,
)

from rowsmith.functions.dates import month_start
from rowsmith.operators.ordered import fill_down, running_totals
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table, recreate_and_load
from rowsmith.sources.workbooks import read_typed_workbooks

COLUMNS = ("loan_id", "payment_no", "month", "payment", "principal", "interest", "balance")
AMOUNTS = ("payment", "principal", "interest", "balance")

CUMULATIVE_SCHEMA = StructType([
    StructField("loan_id", LongType()), StructField("payment_no", IntegerType()),
    StructField("month", DateType()), StructField("payment", FloatType()),
    StructField("principal", FloatType()), StructField("interest", FloatType()),
    StructField("balance", FloatType()), StructField("cum_interest", DoubleType()),
    StructField("cum_principal", DoubleType()),
])


def read_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_schedules").select(*COLUMNS)


def load_schedule_workbooks(spark: SparkSession, folder: str, target: str, pattern: str = "*.xlsx") -> DataFrame:
    """Load the schedules in a folder of workbooks into a table with declared column types."""
    schema = StructType(CUMULATIVE_SCHEMA.fields[:len(COLUMNS)])
    return recreate_and_load(read_typed_workbooks(spark, folder, schema, pattern=pattern), target, schema)


def distinct_rows(schedules: DataFrame) -> DataFrame:
    return schedules.dropDuplicates()


def cumulative_payments(schedules: DataFrame, keep_gaps: bool = False) -> DataFrame:
    """Per-loan running totals ``cum_interest`` / ``cum_principal``."""
    rows = distinct_rows(schedules).withColumns({
        "__i": F.col("interest").cast("double"), "__p": F.col("principal").cast("double")})
    summed = running_totals(rows, ["__i", "__p"], "payment_no", keys=["loan_id"], keep_gaps=keep_gaps)
    return summed.select(*COLUMNS, F.col("__i_cum").alias("cum_interest"),
                         F.col("__p_cum").alias("cum_principal"))


def first_rows_cumulative(schedules: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in (loan_id, payment_no) order with one running
    total across loan boundaries.  The limit is the job's definition, so the
    window runs over at most ``n`` rows."""
    first = distinct_rows(schedules).orderBy("loan_id", "payment_no").limit(n)
    w = Window.orderBy("loan_id", "payment_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.select(*COLUMNS,
                        F.sum(F.col("interest").cast("double")).over(w).alias("cum_interest"),
                        F.sum(F.col("principal").cast("double")).over(w).alias("cum_principal"))


def loan_totals(schedules: DataFrame) -> DataFrame:
    rows = distinct_rows(schedules)
    last = F.max(F.struct("payment_no", "balance"))
    return rows.groupBy("loan_id").agg(
        F.countDistinct("payment_no").alias("payments"),
        F.count_if(F.col("payment").isNull()).alias("missing"),
        F.sum(F.col("interest").cast("double")).alias("total_interest"),
        F.sum(F.col("principal").cast("double")).alias("total_principal"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        last.getField("balance").alias("last_balance"))


def yearly_interest_share(schedules: DataFrame) -> DataFrame:
    """Per loan and calendar year: interest and principal paid (non-NULL
    amounts, double precision) and the interest share of the two."""
    rows = distinct_rows(schedules)
    i, p = F.col("interest").cast("double"), F.col("principal").cast("double")
    per = rows.groupBy("loan_id", F.year("month").alias("year")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(i).alias("interest_paid"), F.sum(p).alias("principal_paid"))
    total = F.coalesce(F.col("interest_paid"), F.lit(0.0)) + F.coalesce(F.col("principal_paid"), F.lit(0.0))
    return per.withColumn("interest_share", F.when(total != 0, F.coalesce(F.col("interest_paid"), F.lit(0.0)) / total))


def portfolio_by_month(schedules: DataFrame) -> DataFrame:
    """The whole loan book per calendar month: loans, amounts due and debt outstanding.

    A missing balance is the loan's last known one.  Of each loan the debt after
    its last payment of the month counts.
    """
    rows = fill_down(distinct_rows(schedules).withColumn("month", month_start("month")), ["balance"], "payment_no", keys=["loan_id"])
    of_loan = rows.groupBy("month", "loan_id").agg(
        F.count_if(F.col("payment").isNull()).alias("missing"),
        F.sum(F.col("interest").cast("double")).alias("interest_due"),
        F.sum(F.col("principal").cast("double")).alias("principal_due"),
        F.max(F.struct("payment_no", F.col("balance").cast("double").alias("debt"))).getField("debt").alias("debt"))
    return of_loan.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("missing").alias("missing"),
        F.sum("interest_due").alias("interest_due"), F.sum("principal_due").alias("principal_due"),
        F.sum("debt").alias("outstanding"))


def schedule_reasons(schedules: DataFrame) -> DataFrame:
    """Each distinct row with its reason: null_amounts, split_mismatch or ok."""
    rows = distinct_rows(schedules)
    any_null = F.lit(False)
    for a in AMOUNTS:
        any_null = any_null | F.col(a).isNull()
    gap = F.abs(F.col("payment").cast("double") - F.col("principal").cast("double")
                - F.col("interest").cast("double"))
    reason = F.when(any_null, "null_amounts").when(gap > F.lit(1.0), "split_mismatch").otherwise("ok")
    return rows.withColumn("reason", reason)


def gapped_loans(schedules: DataFrame) -> DataFrame:
    per = distinct_rows(schedules).groupBy("loan_id").agg(
        F.countDistinct("payment_no").alias("n"), F.min("payment_no").alias("lo"),
        F.max("payment_no").alias("hi"))
    return per.where((F.col("lo") != 1) | (F.col("n") != F.col("hi"))).select("loan_id")


def schedule_check_summary(reasons: DataFrame, gapped: DataFrame) -> DataFrame:
    per_reason = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"),
                                               F.countDistinct("loan_id").alias("loans"))
    gap_row = gapped.agg(F.lit("gapped_loan").alias("reason"), F.lit(0).cast("long").alias("rows"),
                         F.count(F.lit(1)).alias("loans"))
    return per_reason.unionByName(gap_row)


# Jobs ---------------------------------------------------------------------

def cumulative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and recreate the target with declared types, load, return it."""
    rows = cumulative_payments(read_schedules(spark, tables_dir))
    return recreate_and_load(rows, target_dir(spark, tables_dir, "payments", "cumulative_payments"), CUMULATIVE_SCHEMA)


def keep_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_payments(read_schedules(spark, tables_dir), keep_gaps=True)


def first_1000_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_rows_cumulative(read_schedules(spark, tables_dir), 1000)


def totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_totals(read_schedules(spark, tables_dir))


def yearly_interest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_interest_share(read_schedules(spark, tables_dir))


def checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing rows with their reason to a quarantine table; return the summary."""
    schedules = read_schedules(spark, tables_dir)
    reasons = schedule_reasons(schedules)
    overwrite_table(reasons.where(F.col("reason") != "ok"),
                    target_dir(spark, tables_dir, "payments", "schedule_quarantine"), read_back=False)
    return schedule_check_summary(reasons, gapped_loans(schedules))


def portfolio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_by_month(read_schedules(spark, tables_dir))


# Expected results as DuckDB SQL -----------------------------------------------

_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
CUMULATIVE_PAYMENTS_SQL = f"""
SELECT *, sum(CAST(interest AS DOUBLE)) OVER (PARTITION BY loan_id ORDER BY payment_no {_RUNNING})
            AS cum_interest,
          sum(CAST(principal AS DOUBLE)) OVER (PARTITION BY loan_id ORDER BY payment_no {_RUNNING})
            AS cum_principal
FROM (SELECT DISTINCT * FROM payment_schedules)
"""

KEEP_GAPS_SQL = f"""
SELECT loan_id, payment_no, month, payment, principal, interest, balance,
       CASE WHEN interest IS NOT NULL THEN cum_interest END AS cum_interest,
       CASE WHEN principal IS NOT NULL THEN cum_principal END AS cum_principal
FROM ({CUMULATIVE_PAYMENTS_SQL})
"""

FIRST_1000_SQL = f"""
SELECT *, sum(CAST(interest AS DOUBLE)) OVER (ORDER BY loan_id, payment_no {_RUNNING}) AS cum_interest,
          sum(CAST(principal AS DOUBLE)) OVER (ORDER BY loan_id, payment_no {_RUNNING}) AS cum_principal
FROM (SELECT DISTINCT * FROM payment_schedules ORDER BY loan_id, payment_no LIMIT 1000)
"""

LOAN_TOTALS_SQL = """
SELECT loan_id, count(DISTINCT payment_no) AS payments, count(*) FILTER (WHERE payment IS NULL) AS missing,
       sum(CAST(interest AS DOUBLE)) AS total_interest, sum(CAST(principal AS DOUBLE)) AS total_principal,
       min(month) AS first_month, max(month) AS last_month, arg_max_null(balance, payment_no) AS last_balance
FROM (SELECT DISTINCT * FROM payment_schedules) GROUP BY loan_id
"""

SCHEDULE_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM payment_schedules),
r AS (
  SELECT loan_id,
    CASE WHEN payment IS NULL OR principal IS NULL OR interest IS NULL OR balance IS NULL THEN 'null_amounts'
         WHEN abs(CAST(payment AS DOUBLE) - CAST(principal AS DOUBLE) - CAST(interest AS DOUBLE)) > 1.0
           THEN 'split_mismatch'
         ELSE 'ok' END AS reason
  FROM d),
g AS (
  SELECT loan_id FROM d GROUP BY loan_id
  HAVING min(payment_no) <> 1 OR count(DISTINCT payment_no) <> max(payment_no))
SELECT reason, count(*) AS rows, count(DISTINCT loan_id) AS loans FROM r GROUP BY reason
UNION ALL
SELECT 'gapped_loan', 0, count(*) FROM g
"""

YEARLY_INTEREST_SHARE_SQL = """
SELECT loan_id, year(month) AS year, count(*) AS payments,
       sum(CAST(interest AS DOUBLE)) AS interest_paid, sum(CAST(principal AS DOUBLE)) AS principal_paid,
       CASE WHEN coalesce(sum(CAST(interest AS DOUBLE)), 0) + coalesce(sum(CAST(principal AS DOUBLE)), 0) <> 0
            THEN coalesce(sum(CAST(interest AS DOUBLE)), 0)
                 / (coalesce(sum(CAST(interest AS DOUBLE)), 0) + coalesce(sum(CAST(principal AS DOUBLE)), 0))
       END AS interest_share
FROM (SELECT DISTINCT * FROM payment_schedules) GROUP BY ALL
"""

PORTFOLIO_SQL = """
WITH rows AS (SELECT DISTINCT * FROM payment_schedules),
filled AS (
  SELECT *, last_value(balance IGNORE NULLS) OVER (
    PARTITION BY loan_id ORDER BY payment_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS debt,
    row_number() OVER (PARTITION BY loan_id, date_trunc('month', month) ORDER BY payment_no DESC) AS from_last
  FROM rows)
SELECT CAST(date_trunc('month', month) AS DATE) AS month, count(DISTINCT loan_id) AS loans,
  count(*) FILTER (WHERE payment IS NULL) AS missing, sum(CAST(interest AS DOUBLE)) AS interest_due,
  sum(CAST(principal AS DOUBLE)) AS principal_due,
  sum(CAST(debt AS DOUBLE)) FILTER (WHERE from_last = 1) AS outstanding
FROM filled GROUP BY 1
"""
