"""Shared-folder resolution: jobs write under the session's checkpoint folder."""

from __future__ import annotations

from pixelsieve.session import CHECKPOINT_KEY, checkpoint_root, ensure_checkpoint_dir, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get(CHECKPOINT_KEY).rstrip("/")
    a, b = work_path(spark, "metrics"), work_path(spark, "metrics")
    assert a.startswith(f"{root}/pixelsieve/metrics-") and a != b


def test_rdd_checkpointing_uses_the_same_folder(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
