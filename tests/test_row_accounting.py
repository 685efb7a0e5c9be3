"""No image or file is lost silently, and building a query runs nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pixelsieve.operators import validation
from pixelsieve.plans import feature_extraction as FE
from pixelsieve.plans import ingest
from pixelsieve.operators.models import stable_order
from pixelsieve.schemas import SCANNED_IMAGES


def _images(spark, origins):
    """Made-up 4x4 pictures; a None buffer stands for a broken one."""
    rows = [((o, 4, 4, 3, 16, bytearray([i % 250] * 48) if ok else None),) for i, (o, ok) in enumerate(origins)]
    return spark.createDataFrame(rows, SCANNED_IMAGES)


def test_images_without_origin_are_rejected(spark, tmp_path):
    images = _images(spark, [("/c/train/FAKE/1.png", True), (None, True), (None, False), ("/c/test/REAL/2.png", True),
                             ("/c/test/REAL/3.png", True)])
    kept = FE.extract_features(spark, images, f"file://{tmp_path}/f").count()
    rejects = spark.read.parquet(f"file://{tmp_path}/f_rejects").collect()
    assert kept == 3 and [r.reason for r in rejects] == ["missing_origin"] * 2


def test_resumed_run_writes_its_rejects(spark, tmp_path):
    path = f"file://{tmp_path}/f"
    FE.extract_features(spark, _images(spark, [("/c/train/FAKE/1.png", True)]), path)
    more = _images(spark, [("/c/train/FAKE/1.png", True), ("/c/train/FAKE/2.png", False), ("/c/train/FAKE/3.png", True)])
    assert [r.origin for r in FE.resume_feature_extraction(spark, more, path).collect()] == ["/c/train/FAKE/3.png"]
    assert [r.origin for r in spark.read.parquet(f"{path}_rejects").collect()] == ["/c/train/FAKE/2.png"]


def test_quarantine_takes_a_batch_without_valid_images(spark, tmp_path):
    images = _images(spark, [("/c/train/FAKE/1.png", False)])
    clean, quarantined, counts = validation.quarantine_invalid_images(
        spark, images, f"file://{tmp_path}/clean", f"file://{tmp_path}/bad")
    assert (clean.count(), quarantined.count(), counts.first().input_rows) == (0, 1, 1)


def test_later_upload_of_a_path_wins(spark, tmp_path):
    times = [dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc) for d in (2, 9)]
    rows = [("/landing/batch-1/train/FAKE/1.png", t, 1, bytearray([d])) for d, t in enumerate(times)]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary") \
        .write.parquet(f"{tmp_path}/image_files.parquet")
    stored = ingest.merge_new_uploads(spark, str(tmp_path), f"file://{tmp_path}/store").collect()
    assert [r.modification_time.day for r in stored] == [9]


def test_training_input_is_the_same_each_time(spark):
    rows = spark.range(300_000).select(F.concat(F.lit("/o/"), "id").alias("origin"))
    layout = lambda: stable_order(rows, 7).groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("origin")).collect()
    assert sorted(layout()) == sorted(layout())
