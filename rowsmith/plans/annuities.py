"""Loan schedules with missing amounts, restored from the rest of the same annuity.

An annuity repeats one payment at one rate, so any complete row determines
every other row of its loan.  A missing amount is taken from the nearest
complete row before it, or from the loan's first complete row if none comes
before.  The number of payments in between enters by its power: no loop over
them, and absent payment numbers do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ordered import ordered_scan, with_bucket
from rowsmith.plans.payments import AMOUNTS, distinct_rows, read_schedules


def _finite(amount: str) -> Column:
    value = F.col(amount)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def _opening(source: Column, payment_no: Column) -> Column:
    """The debt before a payment, continued from a complete row forwards or backwards."""
    rate, distance = source["rate"], payment_no - source["payment_no"]
    start = F.when(distance > 0, source["balance"]).otherwise(source["opening"])
    periods = F.when(distance > 0, distance - 1).otherwise(distance).cast("double")
    growth = F.pow(rate + 1, periods)
    # What one unit paid in every period adds up to; expm1 keeps the digits of small rates.
    paid = (F.when(rate == 0, periods)
            .when(rate > -1, F.expm1(periods * F.log1p(rate)) / rate)
            .otherwise((growth - 1) / rate))
    return start * growth - source["payment"] * paid


def restore_missing_payments(schedules: DataFrame) -> DataFrame:
    """Schedules in double precision with NULL amounts filled, and whether any was (``restored``).

    Identical rows count once.  Amounts that are set stay, NaN too.  A loan
    without a complete row keeps its NULLs.
    """
    rows = distinct_rows(schedules).withColumns({a: F.col(a).cast("double") for a in AMOUNTS})
    opening = F.col("balance") + F.col("principal")
    complete = _finite("payment") & _finite("principal") & _finite("interest") & _finite("balance")
    rows = rows.withColumn("known", F.when(complete, F.struct(
        "payment_no", "payment", "balance", opening.alias("opening"),
        F.when(opening == 0, F.lit(0.0)).otherwise(F.col("interest") / opening).alias("rate"))))
    scanned = ordered_scan(with_bucket(rows, "payment_no", 1024, "bucket"), ["loan_id"], "payment_no", "bucket",
                           carry=["known"], first_set_of=["known"])
    source = F.coalesce("known_filled", "known_first_set")
    filled = scanned.withColumn("source", source).withColumn("opening", _opening(F.col("source"), F.col("payment_no")))
    interest = F.col("opening") * F.col("source.rate")
    principal = F.col("source.payment") - interest
    computed = {"payment": F.col("source.payment"), "principal": principal, "interest": interest,
                "balance": F.col("opening") - principal}
    any_missing = F.lit(False)
    for a in AMOUNTS:
        any_missing |= F.col(a).isNull()
    return filled.select("loan_id", "payment_no", "month", *[F.coalesce(F.col(a), computed[a]).alias(a) for a in AMOUNTS],
                         (any_missing & F.col("source").isNotNull()).alias("restored"))


def restore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_missing_payments(read_schedules(spark, tables_dir))
