"""Audit statuses on made-up stage rows, including the documented 12% survival incident."""

from __future__ import annotations

from pyspark.sql import functions as F

from pixelsieve.operators import audit as A


def test_completeness_statuses(spark):
    # Made-up stage rows for the test: one pair exact, one short, one excess, one expected but empty.
    rows = [("train", 1)] * 3 + [("train", 0)] * 1 + [("test", 1)] * 5
    stage = spark.createDataFrame(rows, "split string, label int")
    expected = A.expected_table(spark, {("train", 1): 3, ("train", 0): 2, ("test", 1): 4, ("test", 0): 7})
    got = {(r.split, r.label): (r.actual, r.expected, r.status)
           for r in A.completeness_check(spark, {"features": stage}, expected).collect()}
    assert got == {("train", 1): (3, 3, "ok"), ("train", 0): (1, 2, "short"),
                   ("test", 1): (5, 4, "excess"), ("test", 0): (0, 7, "empty")}


def test_reconciliation_of_the_lossy_ingestion(spark):
    # Made-up corpus for the test: 110,610 scanned images of which 13,205 reach the feature table.
    n, kept = 110_610, 13_205
    ids = spark.range(n)
    origin = F.concat(F.lit("/c/train/FAKE/"), F.col("id").cast("string"), F.lit(".png"))
    images = ids.select(F.struct(origin.alias("origin"), F.lit(1).alias("height"), F.lit(1).alias("width"),
                                 F.lit(3).alias("nChannels"), F.lit(16).alias("mode"),
                                 F.lit(b"abc").alias("data")).alias("image"))
    vec = F.array_repeat(F.lit(0.5).cast("float"), 1280)
    features = ids.where(F.col("id") < kept).select(
        origin.alias("origin"), vec.alias("embedding"), F.lit(1).alias("label"), F.lit("train").alias("split"),
        F.lit("2026-02-01 00:00:00").cast("timestamp").alias("extracted_at"))
    row = A.stage_reconciliation(images, features).first()
    assert (row.split, row.n_scanned, row.n_usable, row.lost) == ("train", n, kept, n - kept)
    assert round(row.retention, 4) == 0.1194
    assert A.lost_rows(images, features).where("reason = 'no_feature_row'").count() == n - kept


def test_file_inventory_names_missing_folders(spark):
    # Made-up listing for the test: one batch lacks its test/REAL folder, another file is hidden.
    listing = spark.createDataFrame([
        ("/u/batch-1/train/FAKE/a.png", 10), ("/u/batch-1/train/REAL/b.png", 20),
        ("/u/batch-1/test/FAKE/c.png", 30), ("/u/batch-1/test/REAL/_d.png", 40),
        ("/u/batch-1/test/REAL/deeper/e.png", 50)], "path string, length long")
    got = {r.folder: (r.n_files, r.n_bytes, r.status) for r in A.file_inventory(listing).collect()}
    assert got == {"/u/batch-1/train/FAKE": (1, 10, "ok"), "/u/batch-1/train/REAL": (1, 20, "ok"),
                   "/u/batch-1/test/FAKE": (1, 30, "ok"), "/u/batch-1/test/REAL": (0, 0, "missing")}


def test_dimension_check_measures_every_row(spark):
    # Made-up feature rows: a short vector after a full one, an empty one and a NULL one.
    rows = [("/a", [0.0] * 1280), ("/b", [0.0] * 12), ("/c", []), ("/d", None)]
    df = spark.createDataFrame(rows, "origin string, embedding array<float>")
    got = {r.n_values: (r.n_rows, r.ok) for r in A.dimension_check(df).collect()}
    assert got == {1280: (1, True), 12: (1, False), 0: (1, False), None: (1, False)}
