"""Storage locations and surrogate keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowsmith.operators.ordered import assign_surrogate_keys
from rowsmith.session import checkpoint_root, source_tag, target_dir, workspace


def test_each_input_folder_gets_its_own_target_space(spark):
    a = target_dir(spark, "/data/a/tables", "tickets", "report")
    b = target_dir(spark, "/data/b/tables", "tickets", "report")
    assert a != b and a.startswith(workspace(spark)) and a.endswith("/tickets/report")
    assert source_tag("/data/a/tables") == source_tag("/data/a/tables/") and "tables-" in source_tag("/x/tables")


def test_checkpoint_root_is_the_sessions_setting(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and checkpoint_root(spark) == configured.rstrip("/")


def test_surrogate_keys_are_gap_free_over_many_partitions(spark):
    df = spark.range(0, 5000).repartition(7).withColumn("v", F.col("id") % 3)
    out = assign_surrogate_keys(df, "sk", F.lit(101))
    ids = sorted(r.sk for r in out.select("sk").collect())
    assert ids == list(range(101, 5101))
    assert out.select("id").distinct().count() == 5000
