"""The whole workflow on a made-up corpus whose classes differ in brightness."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pixelsieve.plans.verification import audit_run, reconcile_ingestion
from pixelsieve.plans.workflow import run_detection_workflow
from pixelsieve.sources.tables import SchemaMismatch, read_table
from tests.test_file_sources import png


def test_workflow_end_to_end(spark, tmp_path):
    # Made-up corpus for the test: generated (FAKE) images are bright, photographs (REAL) dark,
    # plus one undecodable file that must be accounted for.
    rng = random.Random(7)
    root = tmp_path / "corpus"
    for split, n in (("train", 40), ("test", 12)):
        for cls, lo, hi in (("FAKE", 140, 255), ("REAL", 0, 115)):
            folder = root / split / cls
            folder.mkdir(parents=True)
            for k in range(n):
                pixels = [rng.randint(lo, hi) for _ in range(8 * 8 * 3)]
                (folder / f"{k}.png").write_bytes(png(8, 8, 3, pixels))
    (root / "test" / "REAL" / "broken.png").write_bytes(b"no image here")
    out = run_detection_workflow(spark, str(root), f"file://{tmp_path}/run")
    m = out["metrics"].first()
    assert (m.train_samples, m.test_samples) == (80, 24)
    assert m.accuracy >= 0.9
    rec = {r.split: r for r in out["reconciliation"].collect()}
    assert rec["test"].n_scanned == 25 and rec["test"].lost == 1
    lost = out["lost_rows"].collect()
    assert len(lost) == 1 and lost[0].origin.endswith("broken.png") and lost[0].reason == "no_feature_row"
    assert {r.n_values: r.n_rows for r in out["dimensions"].collect()} == {1280: 104}

    files = [(str(f), f.stat().st_size) for f in root.rglob("*.png")]
    listing = spark.createDataFrame(files, "path string, length long")
    run = f"{tmp_path}/run"

    def audit(**options):
        return {r.output: (r.n_rows, r.expected, r.status) for r in audit_run(spark, run, listing, **options).collect()}

    assert audit() == {"ingested": (105, 105, "ok"), "features": (104, 104, "ok"), "predictions": (24, 24, "ok"),
                       "metrics": (1, 1, "ok"), "model": (None, None, "ok")}
    features = spark.read.parquet(f"{run}/features")
    features.limit(100).write.parquet(f"{run}/fewer")
    spark.read.parquet(f"{run}/fewer").write.mode("overwrite").parquet(f"{run}/features")
    spark.createDataFrame([("random_forest", 0.5)], "model string, accuracy double") \
        .write.mode("overwrite").parquet(f"{run}/random_forest/metrics")
    found = audit()
    assert found["features"] == (100, 104, "short") and found["metrics"][2] == "bad_schema"
    found = audit(model_name="logistic_regression")
    assert [found[o][2] for o in ("ingested", "predictions", "metrics", "model")] == ["ok", "missing", "missing", "missing"]


def test_reconciliation_names_lost_files(spark, tmp_path):
    # Made-up listing for the test: one file of each outcome, one of them listed twice.
    listing = spark.createDataFrame(
        [("/c/train/FAKE/a.png", 5), ("/c/train/FAKE/a.png", 5), ("/c/train/FAKE/b.png", 4), ("/c/train/REAL/_c.png", 3),
         ("/c/train/REAL/d.png", 0), ("/c/test/REAL/e.png", 7)], "path string, length long")
    rows = spark.createDataFrame([("/c/train/FAKE/a.png", 2), ("/c/train/FAKE/b.png", -1)], "origin string, height int")
    rows.withColumn("split", F.lit("train")).write.parquet(f"{tmp_path}/ingested")
    found = reconcile_ingestion(spark, listing, f"{tmp_path}/ingested", f"{tmp_path}/report").collect()
    assert {(r.split, r.outcome): (r.n_files, r.n_bytes, r.share) for r in found} == {
        ("train", "ingested"): (1, 5, 0.25), ("train", "undecodable"): (1, 4, 0.25), ("train", "hidden"): (1, 3, 0.25),
        ("train", "empty"): (1, 0, 0.25), ("test", "lost"): (1, 7, 1.0)}
    assert [r.path for r in spark.read.parquet(f"{tmp_path}/report/lost").collect()] == ["/c/test/REAL/e.png"]


def test_reading_a_table_checks_its_columns(spark, tmp_path):
    # Made-up feature table for the test: no embedding, and labels as text.
    spark.createDataFrame([("a", "1", "train")], "origin string, label string, split string") \
        .write.parquet(f"{tmp_path}/image_features.parquet")
    with pytest.raises(SchemaMismatch, match="embedding is missing.*label is string, not int"):
        read_table(spark, str(tmp_path), "image_features")
