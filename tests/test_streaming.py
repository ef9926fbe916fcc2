"""Streaming jobs: the final table equals the batch job, across restarts."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.plans import bookings as B
from rowsmith.plans import movies as M
from rowsmith.plans import tickets as T
from rowsmith.plans import weather as W
from rowsmith.session import read_table
from rowsmith.sources.versions import latest, read_parts
from rowsmith.streaming import jobs as S
from rowsmith.streaming import timeline as K


def land(df: DataFrame, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def same(a: DataFrame, b: DataFrame) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _split(df: DataFrame, parts: int):
    """Split rows in file order; the last part holds the file's late rows."""
    pos = df.withColumn("__p", F.monotonically_increasing_id())
    cuts = pos.approxQuantile("__p", [i / parts for i in range(1, parts)], 0.0)
    chunk = sum((F.col("__p") >= F.lit(c)).cast("int") for c in cuts)
    tagged = pos.withColumn("__c", chunk)
    return [tagged.where(F.col("__c") == k).drop("__p", "__c") for k in range(parts)]


def test_timeline_stream_restart_equals_batch(spark, small_dir, scratch_dir):
    log = read_table(spark, small_dir, "ticket_log")
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    parts = _split(log, 3)
    land(parts[0], landing, "c0")
    S.ticket_timeline_stream(spark, landing, target, ckpt, max_files=1)
    for k in (1, 2):
        land(parts[k], landing, f"c{k}")
    S.ticket_timeline_stream(spark, landing, target, ckpt, max_files=1)
    S.ticket_timeline_stream(spark, landing, target, ckpt, max_files=1)  # nothing new
    same(K.current_timeline(spark, target), T.status_timeline(log))
    same(K.current_time_in_status(spark, target), T.time_in_status(T.timeline_frame(log)))


LOG_SCHEMA = "objectid bigint, restime bigint, fieldname string, fieldvalue string"


def test_changes_in_any_order_give_the_timeline_of_all(spark, scratch_dir):
    """Log rows made up for the test: few tickets and days, so that most rows are late for some day."""
    rng = random.Random(7)
    rows = [(rng.randint(1, 4), rng.randint(-3, 45) * 86_400 + rng.choice([0, 5, 70_000]),
             rng.choice(["status", "Status", "GNAME2", "note"]), rng.choice(["a", "b", "", None])) for _ in range(90)]
    frame = lambda r: spark.createDataFrame(r, LOG_SCHEMA)
    for start in range(0, 90, 18):
        K.apply_changes(frame(rows[start:start + 18]), scratch_dir, buckets=3)
        K.apply_changes(frame(rows[start:start + 18]), scratch_dir, buckets=3)
        log = frame(rows[:start + 18])
        same(K.current_timeline(spark, scratch_dir), T.status_timeline(log))
        same(K.current_time_in_status(spark, scratch_dir), T.time_in_status(T.timeline_frame(log)))


def test_a_batch_stopped_between_its_tables_is_made_good(spark, scratch_dir, monkeypatch):
    # log rows made up for the test; the second batch changes what later days take over
    first = [(1, 10, "status", "a"), (1, 200_000, "GNAME2", "g"), (1, 400_000, "status", "b")]
    late = [(1, 100_000, "status", "z")]
    K.apply_changes(spark.createDataFrame(first, LOG_SCHEMA), scratch_dir)
    replace = K.replace_parts

    def stops(rows, table, *rest):
        if table.endswith("/days"):
            raise RuntimeError("stopped")
        replace(rows, table, *rest)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(K, "replace_parts", stops)
        K.apply_changes(spark.createDataFrame(late, LOG_SCHEMA), scratch_dir)
    K.apply_changes(spark.createDataFrame(late, LOG_SCHEMA), scratch_dir)
    log = spark.createDataFrame(first + late, LOG_SCHEMA)
    same(K.current_timeline(spark, scratch_dir), T.status_timeline(log))
    same(K.current_time_in_status(spark, scratch_dir), T.time_in_status(T.timeline_frame(log)))


def test_a_batch_for_one_ticket_leaves_the_files_of_others(spark, small_dir, scratch_dir):
    log = read_table(spark, small_dir, "ticket_log")
    K.apply_changes(log, scratch_dir)
    ticket = log.agg(F.max("objectid")).first()[0]
    more = [(ticket, log.agg(F.max("restime")).first()[0] + 50, "status", "made up for the test")]
    before = {table: latest(spark, f"{scratch_dir}/{table}").parts for table in ("timeline", "days")}
    bucket = spark.createDataFrame([(ticket,)], "ticket_id long").select(K._bucket(K.BUCKETS)).first()[0]
    # Files of other buckets are made unreadable: the batch must not need them.
    for file in glob.glob(f"{scratch_dir}/timeline/rows/load=*/part=*/*.parquet"):
        if file.split("part=")[1].split("-")[0] != str(bucket):
            with open(file, "wb") as damaged:
                damaged.write(b"made unreadable for the test")
    K.apply_changes(spark.createDataFrame(more, LOG_SCHEMA), scratch_dir)
    for table, parts in before.items():
        now = latest(spark, f"{scratch_dir}/{table}").parts
        changed = {p for p in now if now[p] != parts.get(p)}
        assert changed and {p.split("-")[0] for p in changed} == {str(bucket)} and len(now) >= len(parts)


def test_a_batch_reads_what_is_held_once(spark, scratch_dir, monkeypatch):
    # log rows made up for the test; the second batch changes a day that is held and what the next one takes over
    first = [(1, 10, "status", "a"), (1, 200_000, "GNAME2", "g"), (2, 30, "status", "a")]
    late = [(1, 20, "status", "z")]
    K.apply_changes(spark.createDataFrame(first, LOG_SCHEMA), scratch_dir)
    read, stored = [], K._stored

    def noted(spark, table, *rest):
        read.append(os.path.basename(table))
        return stored(spark, table, *rest)

    monkeypatch.setattr(K, "_stored", noted)
    K.apply_changes(spark.createDataFrame(late, LOG_SCHEMA), scratch_dir)
    assert sorted(read) == ["days", "timeline"]
    same(K.current_timeline(spark, scratch_dir), T.status_timeline(spark.createDataFrame(first + late, LOG_SCHEMA)))


def test_hourly_changes_stream_counts_late_rows(spark, small_dir, scratch_dir):
    log = read_table(spark, small_dir, "ticket_log")
    landing, target, history, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "hist", "ckpt"))
    for k, part in enumerate(_split(log, 2)):
        land(part, landing, f"c{k}")
    S.hourly_status_changes_stream(spark, landing, target, history, ckpt, max_files=1)
    got = spark.read.parquet(target).select("hour_start", "status", "changes", "tickets")
    same(got, S.hourly_status_changes(log).select("hour_start", "status", "changes", "tickets"))


def test_classify_stream_adds_each_reading_once(spark, small_dir, scratch_dir):
    payloads = W.read_payloads(spark, small_dir)
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    parts = _split(payloads, 2)
    land(parts[0], landing, "c0")
    S.classify_new_readings(spark, landing, target, ckpt)
    S.classify_new_readings(spark, landing, target, ckpt)  # rerun adds nothing
    land(parts[1], landing, "c1")
    S.classify_new_readings(spark, landing, target, ckpt)
    got = spark.read.parquet(target).select("reading_id", "provider", "city", "observed_at", "celsius", "label")
    same(got, W.classify(payloads))
    assert {p for p in os.listdir(target) if p.startswith("label=")} >= {"label=warm", "label=cold"}


def test_daily_temperature_stream_equals_batch(spark, small_dir, scratch_dir):
    payloads = W.read_payloads(spark, small_dir)
    landing, target, history, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "hist", "ckpt"))
    for k, part in enumerate(_split(payloads, 2)):
        land(part, landing, f"c{k}")
    S.daily_city_temperature_stream(spark, landing, target, history, ckpt, max_files=1)
    cols = ["city", "day", "readings", "min_c", "max_c", "mean_c"]
    got = spark.read.parquet(target).select(*cols)
    expected = S.daily_city_temperatures(payloads).select(*cols)
    assert got.count() == expected.count()
    diff = got.alias("g").join(expected.alias("e"), ["city", "day"]).where(
        (F.col("g.readings") != F.col("e.readings")) | (F.abs(F.col("g.mean_c") - F.col("e.mean_c")) > 1e-9)
        | (F.col("g.min_c") != F.col("e.min_c")) | (F.col("g.max_c") != F.col("e.max_c")))
    assert diff.count() == 0


def test_movie_routing_stream(spark, small_dir, scratch_dir):
    catalog = M.read_movies(spark, small_dir)
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    parts = _split(catalog, 2)
    land(parts[0], landing, "c0")
    S.route_new_movies_stream(spark, landing, target, ckpt)
    land(parts[1], landing, "c1")
    S.route_new_movies_stream(spark, landing, target, ckpt)
    got = spark.read.parquet(target).select("movie_id", "scheme", "band")
    same(got, S.band_rows(catalog).select("movie_id", "scheme", "band"))


def test_booking_mart_stream(spark, small_dir, scratch_dir):
    bookings, guests, hotels = B.read_inputs(spark, small_dir)
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    parts = _split(bookings, 2)
    land(parts[0], landing, "c0")
    S.booking_mart_stream(spark, landing, guests, hotels, target, ckpt)
    land(parts[1], landing, "c1")
    S.booking_mart_stream(spark, landing, guests, hotels, target, ckpt)
    got = read_parts(spark, target)
    assert got.select("id").distinct().count() == got.count()
    same(got.select(*B.MART_COLUMNS[1:]), B.mart_rows(bookings, guests, hotels, B.rates_table(spark)))


def test_stream_results_match_sql_over_the_whole_input(spark, sf_dir, check):
    log = read_table(spark, sf_dir, "ticket_log")
    check(S.hourly_status_changes(log).select("hour_start", "status", "changes", "tickets"),
          S.HOURLY_STATUS_CHANGES_SQL)
    payloads = W.read_payloads(spark, sf_dir)
    check(S.daily_city_temperatures(payloads).select("city", "day", "readings", "min_c", "max_c", "mean_c"),
          S.DAILY_CITY_TEMPERATURES_SQL)
    check(S.band_rows(M.read_movies(spark, sf_dir)).select("movie_id", "scheme", "band"), S.MOVIE_BAND_ROWS_SQL)
