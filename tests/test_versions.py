"""Tables in parts: what readers see while loads run, stop and repeat."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import bookings as B
from rowsmith.sources import versions as V
from rowsmith.sources.tables import merge_by_key

SCHEMA = "k long, kind string, v double"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_parts_are_replaced_appended_and_emptied(spark, scratch_dir):
    first = [(1, "a", 1.0), (2, "b", None), (3, None, 3.0)]
    assert V.latest(spark, scratch_dir) is None
    V.replace_parts(spark.createDataFrame(first, SCHEMA), scratch_dir, "kind")
    assert rows(V.read_parts(spark, scratch_dir)) == rows(spark.createDataFrame(first, SCHEMA))
    V.append_rows(spark.createDataFrame([(4, "a", 4.0)], SCHEMA), scratch_dir, "kind")
    assert rows(V.read_parts(spark, scratch_dir, ["a"])) == [(1, "a", 1.0), (4, "a", 4.0)]
    V.replace_parts(spark.createDataFrame([(5, "c", 5.0)], SCHEMA), scratch_dir, "kind", ["a", None])
    assert rows(V.read_parts(spark, scratch_dir)) == [(2, "b", None), (5, "c", 5.0)]
    V.replace_parts(spark.createDataFrame([], SCHEMA), scratch_dir, "kind", ["b", "c"])
    assert rows(V.read_parts(spark, scratch_dir)) == [] and V.read_parts(spark, scratch_dir).columns == ["k", "kind", "v"]
    with pytest.raises(ValueError):
        V.append_rows(spark.createDataFrame([(1, "a")], "k long, kind string"), scratch_dir, "kind")


def test_a_reader_sees_the_old_batch_until_the_new_one_is_whole(spark, scratch_dir, monkeypatch):
    """The load is stopped between each two of its steps."""
    empty = spark.createDataFrame([], B.MART_SCHEMA).drop("id")
    batch = lambda n: empty.unionByName(spark.range(n).select(F.col("id").alias("client_id")), allowMissingColumns=True)
    counts = lambda df: {r.batch_id: r["count"] for r in df.groupBy("batch_id").count().collect()}
    B.load_batch(spark, batch(10), scratch_dir, "a")
    B.load_batch(spark, batch(5), scratch_dir, "b")
    reader = V.read_parts(spark, scratch_dir)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("_write_rows", "_next", "_switch"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(V, step, stopped)
            B.load_batch(spark, batch(7), scratch_dir, "a")
        assert counts(V.read_parts(spark, scratch_dir)) == {"a": 10, "b": 5}
    final = B.load_batch(spark, batch(7), scratch_dir, "a")
    assert counts(final) == {"a": 7, "b": 5} and final.select("id").distinct().count() == 12
    # Whoever began to read before still gets the rows of that time.
    assert counts(reader) == {"a": 10, "b": 5}


def test_compaction_keeps_rows_and_bounds_files(spark, scratch_dir):
    made = spark.range(900).select(F.col("id").alias("k"), F.when(F.col("id") % 3 > 0, "x").alias("kind"),
                                   (F.col("id") % 7).cast("double").alias("v"))
    for load in range(5):
        V.append_rows(made.where(F.col("k") % 5 == load).repartition(3), scratch_dir, "kind")
    files = lambda: {r.kind: (r.n_rows, r.n_files) for r in V.part_files(spark, scratch_dir).collect()}
    assert files() == {"x": (600, 15), None: (300, 15)}
    reader = V.read_parts(spark, scratch_dir)
    V.compact(spark, scratch_dir, rows_per_file=250)
    assert files() == {"x": (600, 3), None: (300, 2)}
    number = V.latest(spark, scratch_dir).number
    V.compact(spark, scratch_dir, rows_per_file=250)
    assert V.latest(spark, scratch_dir).number == number
    assert rows(V.read_parts(spark, scratch_dir)) == rows(made) == rows(reader)


def test_merge_reads_and_writes_only_the_buckets_it_touches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    merge_by_key(spark.range(300).select("id", F.lit("old").alias("v")), table, ["id"])
    # Damaged files show whether they are read.
    new = spark.createDataFrame([(7, "new"), (1000, "new")], "id long, v string")
    touched = {r[0] for r in new.select(F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")).collect()}
    for file in glob.glob(f"{table}/rows/load=*/key_bucket=*/*.parquet"):
        if int(file.split("key_bucket=")[1].split("/")[0]) not in touched:
            with open(file, "wb") as damaged:
                damaged.write(b"made unreadable for the test")
    before = set(glob.glob(f"{table}/rows/load=*/*/*.parquet"))
    merge_by_key(new, table, ["id"])
    merge_by_key(new, table, ["id"])
    kept = V.read_parts(spark, table, touched)
    assert {r.id: r.v for r in kept.where("id IN (7, 1000)").collect()} == {7: "old", 1000: "new"}
    assert len(set(glob.glob(f"{table}/rows/load=*/*/*.parquet")) - before) == 1
