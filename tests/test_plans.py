"""Plan checks: ordered work never gathers the full data in one partition,
filters reach the scan, and partition pruning reads one band."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.impute import impute_group_mean
from rowsmith.plans import journals as J
from rowsmith.plans import payments as PAY
from rowsmith.plans import tickets as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _big_side_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line]


@pytest.mark.parametrize("build", [
    lambda spark, d: J.filled_detail(J.read_sheet(spark, d)),
    lambda spark, d: PAY.cumulative_payments(PAY.read_schedules(spark, d)),
    lambda spark, d: PAY.cumulative_payments(PAY.read_schedules(spark, d), keep_gaps=True),
    lambda spark, d: T.finish_timeline(T.timeline_frame(T.read_log(spark, d))),
    lambda spark, d: T.activity_sessions(T.read_log(spark, d)),
])
def test_ordered_work_has_no_single_partition_exchange(spark, sf_dir, build):
    plan = _plan(build(spark, sf_dir))
    assert not [line for line in _big_side_lines(plan) if "SinglePartition" in line], plan


def test_global_running_total_gathers_only_bucket_summaries(spark):
    from rowsmith.operators.ordered import running_totals

    df = spark.range(0, 100000).selectExpr("id", "cast(id % 7 as double) as v")
    out = running_totals(df, ["v"], "id", keys=(), bucket_width=1000)
    plan = _plan(out)
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) == 1  # the window over one summary row per bucket
    rows = out.orderBy("id").select("v_cum").collect()
    assert rows[-1][0] == sum(i % 7 for i in range(100000))


def test_scan_exchanges_full_rows_once(spark):
    from rowsmith.operators.ordered import fill_down

    df = spark.range(0, 1000).selectExpr("id % 3 as k", "id", "if(id % 5 = 0, id, null) as v", "id as payload")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(fill_down(df, ["v"], "id", keys=["k"], bucket_width=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the side with the full rows computes the payload; the other one moves summaries.
    lines = plan.splitlines()
    payload = next(i for i, line in enumerate(lines) if "AS payload" in line)
    depth = len(lines[payload]) - len(lines[payload].lstrip(" :+-"))
    above = []
    for line in reversed(lines[:payload]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            above.append(line)
            depth = indent
    assert sum("Exchange" in line for line in above) == 1, plan


def test_time_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(T.ticket_state_as_of(T.read_log(spark, sf_dir), T.DEFAULT_AS_OF))
    assert "PushedFilters: [IsNotNull(restime), LessThanOrEqual(restime," in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(T.time_in_status(T.timeline_frame(T.read_log(spark, sf_dir))))
    assert "ReadSchema: struct<objectid:bigint,restime:bigint,fieldname:string,fieldvalue:string>" in plan
    plan = _plan(PAY.loan_totals(PAY.read_schedules(spark, sf_dir)))
    assert "ReadSchema: struct<loan_id:bigint,payment_no:int,month:date,payment:float," in plan


def test_rows_of_one_group_are_filled_by_many_tasks(spark):
    """Without a broadcast the rows meet their group's mean in a shuffle; a dominant group must not end in one task."""
    rows = spark.range(4000).select(
        (F.col("id") % 1).alias("kind"), F.col("id"), F.when(F.col("id") % 2 == 0, F.col("id").cast("double")).alias("amount"))
    held = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        filled = impute_group_mean(rows, "amount", ["kind"], "filled")
        parts = [r.n for r in filled.groupBy(F.spark_partition_id()).agg(F.count("filled").alias("n")).collect()]
        wrong = filled.where(F.col("filled") != F.coalesce("amount", F.lit(1999.0))).count()
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    assert sum(parts) == 4000 and max(parts) < 2000 and wrong == 0
