"""The command-line runner lists every job and writes a result."""

from __future__ import annotations

from pixelsieve import cli
from tests.conftest import sf_dir


def test_jobs_are_listed():
    names = cli.jobs()
    for expected in ("holdout_quality_report", "train_evaluate_forest", "run_summary", "lost_rows",
                     "split_from_path", "extract_features", "verify_stages"):
        assert expected in names


def test_job_writes_result(spark, tmp_path):
    out = f"file://{tmp_path}/verdicts"
    assert cli.main(["accuracy_verdict", sf_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
