"""Jobs over decoded images (``scanned_images``) and their path-derived labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators import audit as A
from pixelsieve.operators import validation as V
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_parquet
from pixelsieve.sources.tables import read_table


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scanned_images")


def split_from_path_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scanned image with its split derived from its path."""
    o = F.col("image")["origin"]
    return _images(spark, base_dir).select(o.alias("origin"), split_from_path(o).alias("split"))


def label_from_path_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scanned image with its class label derived from its path."""
    o = F.col("image")["origin"]
    return _images(spark, base_dir).select(o.alias("origin"), label_from_path(o).alias("label"))


def project_image_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The image struct flattened to plain columns plus the buffer length."""
    return V.flatten_image(_images(spark, base_dir))


def validate_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scanned image with the reason its pixels are unusable (NULL when usable)."""
    return V.validate_images(_images(spark, base_dir))


def quarantine_invalid_images(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined images; return both, read back, as one table."""
    root = out_dir or work_path(spark, "quarantine")
    clean, quarantined, counts = V.quarantine_invalid_images(
        spark, _images(spark, base_dir), f"{root}/clean", f"{root}/quarantine")
    write_parquet(counts, f"{root}/counts")
    return (clean.select("origin", "label", "split", F.lit(True).alias("accepted"),
                         F.lit(None).cast("string").alias("reason"))
            .unionByName(quarantined.select("origin", "label", "split", F.lit(False).alias("accepted"),
                                            "reason")))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected scanned images counted by reason, split and label."""
    return V.reject_summary(_images(spark, base_dir))


def image_shape_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scanned images counted by height, width, channels and mode, with NULL buffers and bytes."""
    return V.image_shape_profile(_images(spark, base_dir))


def ingest_distribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scanned images per path-derived split and label, sorted by split then label."""
    rows = V.with_path_fields(_images(spark, base_dir))
    return V.split_label_counts(rows, ordered=True)


def repeated_content_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel buffers stored under several origins, flagging ones in both splits."""
    return A.repeated_content_audit(_images(spark, base_dir))


def approx_distinct_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows with estimates of distinct pixel buffers and distinct origins."""
    return A.approx_distinct_content(_images(spark, base_dir))


def stage_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split: scanned images, those with a feature row, usable ones, lost and orphans."""
    return A.stage_reconciliation(_images(spark, base_dir), read_table(spark, base_dir, "image_features"))


def lost_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scanned images without a usable feature row, with the reason."""
    return A.lost_rows(_images(spark, base_dir), read_table(spark, base_dir, "image_features"))


def completeness_check(spark: SparkSession, base_dir: str, expected=None) -> DataFrame:
    """Images (labels from paths) and features (stored labels) against expected counts."""
    images = V.with_path_fields(_images(spark, base_dir)).select("split", "label")
    features = read_table(spark, base_dir, "image_features").select("split", "label")
    exp = A.expected_table(spark, expected or A.FULL_CORPUS_COUNTS)
    return A.completeness_check(spark, {"images": images, "features": features}, exp)


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible files and bytes directly inside each expected class folder of every upload batch."""
    return A.file_inventory(read_table(spark, base_dir, "image_files").select("path", "length"))


# Reference SQL (DuckDB) for the jobs above.

_SPLIT = "CASE WHEN contains(image.origin, '/train/') THEN 'train' ELSE 'test' END"
_LABEL = ("CASE WHEN contains(image.origin, '/FAKE/') THEN 1 "
          "WHEN contains(image.origin, '/REAL/') THEN 0 ELSE -1 END")
_PRODUCT = "(image.height::HUGEINT * image.width::HUGEINT * image.nChannels::HUGEINT)"
_REASON = f"""CASE
  WHEN image.data IS NULL THEN 'no_data'
  WHEN image.height IS NULL OR image.width IS NULL OR image.nChannels IS NULL OR {_PRODUCT} <= 0
    THEN 'bad_dimensions'
  WHEN octet_length(image.data) <> {_PRODUCT} THEN 'size_mismatch'
  WHEN image.nChannels = 2 OR image.nChannels > 4 THEN 'unsupported_channels'
END"""
_QREASON = f"coalesce({_REASON}, CASE WHEN {_LABEL} = -1 THEN 'unknown_label' END)"

SPLIT_FROM_PATH_SQL = f"SELECT image.origin AS origin, coalesce({_SPLIT}, 'test') AS split FROM scanned_images"
LABEL_FROM_PATH_SQL = f"SELECT image.origin AS origin, coalesce({_LABEL}, -1)::INTEGER AS label FROM scanned_images"
PROJECT_IMAGE_FIELDS_SQL = """
SELECT image.origin AS origin, image.height AS height, image.width AS width,
  image.nChannels AS n_channels, image.mode AS mode, octet_length(image.data)::BIGINT AS n_bytes
FROM scanned_images
"""
VALIDATE_IMAGES_SQL = f"SELECT image.origin AS origin, {_REASON} AS reject_reason FROM scanned_images"
QUARANTINE_INVALID_IMAGES_SQL = f"""
SELECT image.origin AS origin, {_LABEL}::INTEGER AS label, {_SPLIT} AS split,
  {_QREASON} IS NULL AS accepted, {_QREASON} AS reason
FROM scanned_images
"""
REJECT_SUMMARY_SQL = f"""
SELECT {_QREASON} AS reason, {_SPLIT} AS split, {_LABEL}::INTEGER AS label, count(*) AS n_rows
FROM scanned_images WHERE {_QREASON} IS NOT NULL GROUP BY ALL
"""
IMAGE_SHAPE_PROFILE_SQL = """
SELECT image.height AS height, image.width AS width, image.nChannels AS n_channels,
  image.mode AS mode, count(*) AS n_rows, count(*) FILTER (WHERE image.data IS NULL) AS n_null_data,
  coalesce(sum(octet_length(image.data)), 0)::BIGINT AS n_bytes
FROM scanned_images GROUP BY ALL
"""
INGEST_DISTRIBUTION_REPORT_SQL = f"""
SELECT {_SPLIT} AS split, {_LABEL}::INTEGER AS label, count(*) AS n_rows
FROM scanned_images GROUP BY ALL ORDER BY split, label
"""
REPEATED_CONTENT_AUDIT_SQL = """
WITH r AS (
  SELECT sha256(image.data) AS sha256, image.height AS height, image.width AS width,
    image.nChannels AS n_channels, image.origin AS origin
  FROM scanned_images WHERE image.data IS NOT NULL AND octet_length(image.data) > 0),
g AS (
  SELECT sha256, height, width, n_channels, count(*) AS n_rows,
    count(DISTINCT origin) AS n_origins,
    count(DISTINCT origin) FILTER (WHERE contains(origin, '/train/')) AS n_train,
    count(DISTINCT origin) FILTER (WHERE NOT contains(origin, '/train/')) AS n_test
  FROM r GROUP BY ALL)
SELECT sha256, height, width, n_channels, n_rows, n_origins, n_train, n_test,
  n_train > 0 AND n_test > 0 AS cross_split
FROM g WHERE n_origins >= 2
"""
_LATEST_STATUS = """
  SELECT origin, max(epoch_us(extracted_at) * 2
                     + CASE WHEN embedding IS NOT NULL AND len(embedding) = 1280 THEN 1 ELSE 0 END) % 2 = 1
    AS usable
  FROM image_features GROUP BY origin
"""
STAGE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT image.origin AS origin FROM scanned_images WHERE image.origin IS NOT NULL),
f AS ({_LATEST_STATUS}),
j AS (
  SELECT coalesce(s.origin, f.origin) AS origin, s.origin IS NOT NULL AS scanned,
    f.origin IS NOT NULL AS featured, coalesce(f.usable, false) AS usable
  FROM s FULL JOIN f ON s.origin = f.origin),
g AS (
  SELECT CASE WHEN contains(origin, '/train/') THEN 'train' ELSE 'test' END AS split,
    count(*) FILTER (WHERE scanned) AS n_scanned,
    count(*) FILTER (WHERE scanned AND featured) AS n_featured,
    count(*) FILTER (WHERE scanned AND usable) AS n_usable,
    count(*) FILTER (WHERE NOT scanned AND featured) AS n_orphans
  FROM j GROUP BY ALL)
SELECT split, n_scanned, n_featured, n_usable, n_scanned - n_usable AS lost,
  n_usable / n_scanned AS retention, n_orphans
FROM g WHERE n_scanned > 0
"""
LOST_ROWS_SQL = f"""
WITH s AS (SELECT DISTINCT image.origin AS origin FROM scanned_images WHERE image.origin IS NOT NULL),
f AS ({_LATEST_STATUS})
SELECT s.origin AS origin,
  CASE WHEN contains(s.origin, '/train/') THEN 'train' ELSE 'test' END AS split,
  (CASE WHEN contains(s.origin, '/FAKE/') THEN 1 WHEN contains(s.origin, '/REAL/') THEN 0
        ELSE -1 END)::INTEGER AS label,
  CASE WHEN f.origin IS NULL THEN 'no_feature_row' ELSE 'failed_extraction' END AS reason
FROM s LEFT JOIN f ON s.origin = f.origin WHERE f.usable IS NULL OR NOT f.usable
"""
COMPLETENESS_CHECK_SQL = f"""
WITH e AS (SELECT * FROM (VALUES ('train', 1, 50000), ('train', 0, 50000), ('test', 1, 10000),
                                 ('test', 0, 10000)) t(split, label, expected)),
a AS (
  SELECT 'images' AS stage, {_SPLIT} AS split, {_LABEL} AS label, count(*) AS actual
  FROM scanned_images GROUP BY ALL
  UNION ALL
  SELECT 'features', split, label, count(*) FROM image_features GROUP BY ALL),
k AS (SELECT stage, split, label FROM a UNION SELECT st.stage, e.split, e.label FROM e,
      (VALUES ('images'), ('features')) st(stage))
SELECT k.stage, k.split, k.label::INTEGER AS label, coalesce(a.actual, 0)::BIGINT AS actual,
  coalesce(e.expected, 0)::BIGINT AS expected,
  CASE WHEN coalesce(a.actual, 0) = 0 THEN 'empty'
       WHEN coalesce(a.actual, 0) = coalesce(e.expected, 0) THEN 'ok'
       WHEN coalesce(a.actual, 0) < coalesce(e.expected, 0) THEN 'short' ELSE 'excess' END AS status
FROM k LEFT JOIN a USING (stage, split, label) LEFT JOIN e USING (split, label)
"""
FILE_INVENTORY_SQL = """
WITH f AS (SELECT DISTINCT ON (path) path, length FROM image_files),
p AS (SELECT path, string_split(path, '/') AS parts FROM f),
b AS (
  SELECT DISTINCT array_to_string(parts[1:i], '/') AS batch
  FROM p, range(1, len(parts)) r(i) WHERE starts_with(parts[i], 'batch-')),
e AS (SELECT batch || '/' || c AS folder FROM b,
      (VALUES ('train/FAKE'), ('train/REAL'), ('test/FAKE'), ('test/REAL')) t(c)),
v AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS n_files, sum(length) AS n_bytes
  FROM f WHERE length > 0 AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  GROUP BY ALL)
SELECT e.folder, coalesce(v.n_files, 0)::BIGINT AS n_files, coalesce(v.n_bytes, 0)::BIGINT AS n_bytes,
  CASE WHEN coalesce(v.n_files, 0) > 0 THEN 'ok' ELSE 'missing' END AS status
FROM e LEFT JOIN v USING (folder)
"""
