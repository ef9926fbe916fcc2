"""The command-line entry point."""

from __future__ import annotations

import rowsmith.__main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(cli.JOBS) and "time_in_status" in names
    assert all(callable(f) for f in cli.JOBS.values())


def test_runs_a_job_and_writes_parquet(spark, data_root, scratch_dir):
    import os

    out = os.path.join(scratch_dir, "gate")
    assert cli.main(["best_rating_gate", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["movies_type", "best_rate", "candidates", "verdict"]
