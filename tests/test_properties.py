"""Properties of the operators: bucketing never changes results, edges and
empty inputs behave, per-row totals reduce to the report."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsmith.operators.ordered import ordered_scan
from rowsmith.operators.profile import null_profile
from rowsmith.plans import movies as M
from rowsmith.plans import tickets as T


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from([1, 3, 10, 1000]), levels=st.integers(1, 3))
def test_bucketed_scan_equals_plain_window(spark, seed, width, levels):
    rng = random.Random(seed)
    # random keyed series made up for the test, with NULL keys and NULL values
    rows = []
    for k in [None, "a", "b"]:
        # around the edge of the first 1,024 buckets and far beyond it
        times = rng.sample([*range(-20, 60), *range(1000, 1060), *range(5_000_000, 5_000_060)], rng.randint(1, 50))
        for t in times:
            rows.append((k, t, rng.choice([None, rng.randint(-5, 5)])))
    df = spark.createDataFrame(rows, "k string, t long, v long").withColumn("b", F.floor(F.col("t") / width))
    got = ordered_scan(df, ["k"], "t", "b", carry=["v"], carry_before=["v"], running_sum=["v"],
                       running_count=["v"], prev_order="prev", next_order="next", first_of=["v"],
                       first_set_of=["v"], session_gap=5, levels=levels)
    w = Window.partitionBy("k").orderBy("t")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("t") - F.lag("t").over(w)
    plain = df.select(
        "k", "t", F.last("v", True).over(run).alias("v_filled"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("v_before"),
        F.sum("v").over(run).alias("v_cum"), F.count("v").over(run).alias("v_count"),
        F.lag("t").over(w).alias("prev"), F.lead("t").over(w).alias("next"),
        F.first("v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("v_first"),
        F.first("v", True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("v_first_set"),
        F.when(gap.isNull() | (gap > 5), 1).otherwise(0).alias("start"))
    plain = plain.withColumn("session_no", F.sum("start").over(run)).drop("start")
    cols = ["k", "t", "v_filled", "v_before", "v_cum", "v_count", "prev", "next", "v_first", "v_first_set", "session_no"]
    a, b = got.select(*cols), plain.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_movie_band_edges(spark):
    # films made up for the test, one per band edge
    rows = [(1, 1989, 39, Decimal("3.3")), (2, 1990, 40, Decimal("3.4")), (3, 2000, 90, Decimal("6.6")),
            (4, 2010, 91, Decimal("6.7")), (5, 2020, 130, Decimal("10.0")), (6, 2021, 131, Decimal("10.1")),
            (7, None, None, None)]
    df = spark.createDataFrame([(i, "g", "d", y, l, r) for i, y, l, r in rows],
                               "movie_id long, movies_type string, director string, year_of_issue int, "
                               "length_in_minutes int, rate decimal(3,1)")
    got = {r.movie_id: (r.year_band, r.length_band, r.rating_band) for r in M.label_movies(df).collect()}
    assert got == {
        1: ("before_1990", "short", "low"), 2: ("1990_2000", "medium", "mid"),
        3: ("1990_2000", "medium", "mid"), 4: ("2000_2010", "long", "high"),
        5: ("2010_2020", "long", "high"), 6: ("after_2020", "extra_long", None),
        7: ("after_2020", "extra_long", None)}


def test_null_profile_on_empty_input_and_odd_names(spark):
    df = spark.createDataFrame([], "`a b` string, `x.y` int, `имя` double")
    got = {r.col_name: r.null_count for r in null_profile(df).collect()}
    assert got == {"a b": 0, "x.y": 0, "имя": 0}
    df = spark.createDataFrame([(None, 1, float("nan")), ("", None, None)], "`a b` string, `x.y` int, `имя` double")
    got = {r.col_name: r.null_count for r in null_profile(df).collect()}
    assert got == {"a b": 1, "x.y": 1, "имя": 1}  # empty text and NaN are values


def test_distinct_row_totals_equal_the_report(spark, sf_dir):
    frame = T.timeline_frame(T.read_log(spark, sf_dir)).cache()
    per_row = T.timeline_with_status_totals(frame).select(
        "ticket_id", "status", F.col("status_total_hours").alias("total_hours")).distinct()
    report = T.time_in_status(frame)
    assert per_row.exceptAll(report).count() == 0 and report.exceptAll(per_row).count() == 0
