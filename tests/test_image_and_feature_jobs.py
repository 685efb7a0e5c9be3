"""Image, feature and stage audits against their reference SQL."""

from __future__ import annotations

import math

import pytest

from pixelsieve.plans import feature_jobs as FJ
from pixelsieve.plans import image_audits as IA
from tests.conftest import assert_same_rows, duck, rows_of_duck, sf_dir

CASES = [
    (IA.split_from_path_job, IA.SPLIT_FROM_PATH_SQL),
    (IA.label_from_path_job, IA.LABEL_FROM_PATH_SQL),
    (IA.project_image_fields, IA.PROJECT_IMAGE_FIELDS_SQL),
    (IA.validate_images, IA.VALIDATE_IMAGES_SQL),
    (IA.quarantine_invalid_images, IA.QUARANTINE_INVALID_IMAGES_SQL),
    (IA.reject_summary, IA.REJECT_SUMMARY_SQL),
    (IA.image_shape_profile, IA.IMAGE_SHAPE_PROFILE_SQL),
    (IA.repeated_content_audit, IA.REPEATED_CONTENT_AUDIT_SQL),
    (IA.stage_reconciliation, IA.STAGE_RECONCILIATION_SQL),
    (IA.lost_rows, IA.LOST_ROWS_SQL),
    (IA.completeness_check, IA.COMPLETENESS_CHECK_SQL),
    (IA.file_inventory, IA.FILE_INVENTORY_SQL),
    (FJ.schema_audit, FJ.SCHEMA_AUDIT_SQL),
    (FJ.dimension_check, FJ.DIMENSION_CHECK_SQL),
    (FJ.sample_counts, FJ.SAMPLE_COUNTS_SQL),
    (FJ.class_balance, FJ.CLASS_BALANCE_SQL),
    (FJ.split_by_column, FJ.SPLIT_BY_COLUMN_SQL),
    (FJ.drop_failed_features, FJ.DROP_FAILED_FEATURES_SQL),
    (FJ.stage_sink_job, FJ.STAGE_SINK_SQL),
    (FJ.hash_split, FJ.HASH_SPLIT_SQL),
    (FJ.upsert_features, FJ.UPSERT_FEATURES_SQL),
    (FJ.label_consistency, FJ.LABEL_CONSISTENCY_SQL),
]

ORDERED = [
    (IA.ingest_distribution_report, IA.INGEST_DISTRIBUTION_REPORT_SQL),
    (FJ.split_label_distribution, FJ.SPLIT_LABEL_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_reports(spark, job, sql):
    base = sf_dir("odd")
    assert_same_rows(job(spark, base), duck(base), sql, ordered=True)


def test_hash_of_documented_key(spark):
    from pyspark.sql import functions as F
    from pixelsieve.operators.features import hash_unit
    got = spark.range(1).select((hash_unit(F.lit("7"), 42) * 2 ** 32).alias("h")).first().h
    assert int(got) == 1409445407


def test_random_split_covers_feature_set_once(spark):
    base = sf_dir("sf0.1")
    out = FJ.random_split(spark, base)
    _, fset = rows_of_duck(duck(base), f"SELECT origin FROM ({FJ.FEATURE_SET_SQL})")
    rows = out.collect()
    assert sorted(r.origin for r in rows) == sorted(r[0] for r in fset)
    n = len(rows)
    share = sum(r.split == "test" for r in rows) / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    again = {r.origin: r.split for r in FJ.random_split(spark, base).collect()}
    assert again == {r.origin: r.split for r in rows}


def test_approx_distinct_content_within_five_percent(spark):
    base = sf_dir("sf0.1")
    con = duck(base)
    exact = con.sql("SELECT count(*), count(DISTINCT CASE WHEN octet_length(image.data) > 0 "
                    "THEN image.data END), count(DISTINCT image.origin) FROM scanned_images").fetchall()[0]
    got = IA.approx_distinct_content(spark, base).first()
    assert got.n_rows == exact[0]
    assert abs(got.approx_distinct_data - exact[1]) <= 0.05 * exact[1]
    assert abs(got.approx_distinct_origins - exact[2]) <= 0.05 * exact[2]


def test_embedding_vectors_widen_values(spark):
    base = sf_dir("sf0.01")
    rows = FJ.embedding_to_vector(spark, base).collect()
    _, raw = rows_of_duck(duck(base), "SELECT origin, embedding FROM image_features WHERE embedding IS NOT NULL")
    assert len(rows) == len(raw)
    by_origin = {}
    for o, e in raw:
        by_origin.setdefault(o, []).append(e)
    for r in rows:
        assert any(len(e) == len(r.features) and all(abs(a - b) < 1e-6 for a, b in zip(e, r.features.toArray()))
                   for e in by_origin[r.origin])


def test_quarantine_reconciles(spark, tmp_path):
    from pixelsieve.operators import validation as V
    from pixelsieve.sources.tables import read_table
    images = read_table(spark, sf_dir("odd"), "scanned_images")
    _, _, counts = V.quarantine_invalid_images(spark, images, f"file://{tmp_path}/c", f"file://{tmp_path}/q")
    row = counts.first()
    assert row.input_rows == row.clean_rows + row.quarantined_rows and row.quarantined_rows > 0


def test_verify_stages_reports_missing_stage(spark, tmp_path):
    import os
    from pixelsieve.plans import verification
    for name in ("image_files", "scanned_images", "image_scores"):
        os.symlink(os.path.join(sf_dir("sf0.01"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    rows = {r.stage: r for r in verification.verify_stages(spark, str(tmp_path)).collect()}
    assert set(rows) == {"files", "images", "features", "scores"}
    assert rows["features"].readable is False and rows["features"].n_rows is None
    assert rows["features"].status == "empty"
    assert rows["images"].readable and rows["images"].n_rows > 0 and rows["images"].status == "short"


def test_verify_stages_matches_sql(spark):
    from pixelsieve.plans import verification
    base = sf_dir("odd")
    assert_same_rows(verification.verify_stages(spark, base), duck(base), verification.VERIFY_STAGES_SQL)
