"""Jobs over the embedding stage's output (``image_features``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve import schemas
from pixelsieve.operators import audit as A
from pixelsieve.operators import features as FT
from pixelsieve.operators import validation as V
from pixelsieve.operators import neighbours as N
from pixelsieve.operators.merge import upsert_in_batches
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import stage_sink, write_parquet
from pixelsieve.sources.tables import read_table, table_path

STAGE_COLUMNS = ("origin", "label", "split", "extracted_at")


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "image_features")


def schema_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored schema (from the Parquet footers) against the declared one."""
    stored = spark.read.parquet(table_path(base_dir, "image_features"))
    return A.schema_audit(spark, stored, schemas.FEATURES)


def dimension_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows counted per embedding length, flagging lengths other than 1,280."""
    return A.dimension_check(_features(spark, base_dir))


def sample_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows overall, per split, distinct origins and usable rows."""
    return A.sample_counts(_features(spark, base_dir))


def split_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows per split and label, sorted by split then label."""
    return V.split_label_counts(_features(spark, base_dir), ordered=True)


def class_balance(spark: SparkSession, base_dir: str, split: str = "train") -> DataFrame:
    """Class counts and shares within one split of the feature table."""
    return A.class_balance(_features(spark, base_dir), split)


def split_by_column(spark: SparkSession, base_dir: str, value: str = "train") -> DataFrame:
    """Feature rows of one split by exact equality, with their embedding lengths."""
    rows = FT.split_by_column(_features(spark, base_dir), value)
    return rows.select("origin", "label", "extracted_at", FT.n_values().alias("n_values"))


def embedding_to_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL embeddings widened to dense double vectors for MLlib."""
    return FT.embedding_to_vector(_features(spark, base_dir)).select("origin", "label", "features")


def drop_failed_features(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Rows with an embedding; the NULL-embedding rows are written as rejects."""
    kept, rejects = FT.drop_failed_features(_features(spark, base_dir))
    write_parquet(rejects.select(*STAGE_COLUMNS, "reason"), rejects_path or work_path(spark, "feature-rejects"))
    return kept.select(*STAGE_COLUMNS, FT.n_values().alias("n_values"))


def stage_sink_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the feature table partitioned by split and read it back."""
    back = stage_sink(spark, _features(spark, base_dir), out_path or work_path(spark, "features"),
                      partition_by=("split",), schema=schemas.FEATURES)
    return back.select("origin", "label", "split", "extracted_at", FT.n_values().alias("n_values"))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable origin assigned to train or test so that every class gives exactly 80 % to training."""
    return FT.stratified_split(FT.feature_set(_features(spark, base_dir)))


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images whose nearest neighbours mostly carry the other label, with those neighbours."""
    return N.suspect_labels(FT.feature_set(_features(spark, base_dir)))


def hash_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each usable origin assigned to train or test by a seeded MD5 of its key."""
    return FT.hash_split(FT.feature_set(_features(spark, base_dir)), seed=seed)


def random_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each usable origin assigned to train or test at random (0.8/0.2, seed 42)."""
    return FT.random_split(FT.feature_set(_features(spark, base_dir)), seed=seed)


UPSERT_CUTOFF = dt.datetime(2026, 2, 8, tzinfo=dt.timezone.utc)


def upsert_features(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the feature table into a keyed store in two batches."""
    rows = _features(spark, base_dir)
    cutoff = F.lit(UPSERT_CUTOFF)
    batches = [rows.where(F.col("extracted_at") < cutoff), rows.where(F.col("extracted_at") >= cutoff)]
    order = [F.col("extracted_at").desc(), F.col("embedding").isNotNull().desc()]
    store = upsert_in_batches(spark, store_path or work_path(spark, "feature-store"), batches,
                              key="origin", order=order)
    return store.select("origin", "extracted_at", "label", "split", FT.n_values().alias("n_values"))


def label_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows whose stored split or label disagrees with the path rules."""
    return A.label_consistency(_features(spark, base_dir))


# Reference SQL (DuckDB) for the jobs above.

LABEL_CONSISTENCY_SQL = """
WITH r AS (
  SELECT split AS stored_split, CASE WHEN contains(origin, '/train/') THEN 'train' ELSE 'test' END AS path_split,
    label AS stored_label,
    (CASE WHEN contains(origin, '/FAKE/') THEN 1 WHEN contains(origin, '/REAL/') THEN 0 ELSE -1 END)::INTEGER
      AS path_label
  FROM image_features)
SELECT stored_split, path_split, stored_label, path_label, count(*) AS n_rows FROM r
WHERE stored_split IS DISTINCT FROM path_split OR stored_label IS DISTINCT FROM path_label GROUP BY ALL
"""

SCHEMA_AUDIT_SQL = """
WITH d AS (SELECT * FROM (VALUES ('origin', 'string', 1), ('embedding', 'array<float>', 2),
                                 ('label', 'int', 3), ('split', 'string', 4),
                                 ('extracted_at', 'timestamp', 5)) t(column_name, expected_type, pos)),
s AS (
  SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT[]' THEN 'array<float>'
    WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE image_features)),
n AS (
  SELECT * FROM (UNPIVOT (SELECT count(*) - count(origin) AS origin, count(*) - count(embedding) AS embedding,
    count(*) - count(label) AS label, count(*) - count(split) AS split,
    count(*) - count(extracted_at) AS extracted_at FROM image_features)
  ON COLUMNS(*) INTO NAME column_name VALUE n_null))
SELECT coalesce(d.column_name, s.column_name) AS column_name, d.expected_type, s.actual_type,
  n.n_null::BIGINT AS n_null,
  CASE WHEN s.actual_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'unexpected'
       WHEN d.expected_type <> s.actual_type THEN 'type_mismatch' ELSE 'ok' END AS status
FROM d FULL JOIN s USING (column_name) LEFT JOIN n USING (column_name)
"""
DIMENSION_CHECK_SQL = """
SELECT len(embedding)::INTEGER AS n_values, count(*) AS n_rows, coalesce(len(embedding) = 1280, false) AS ok
FROM image_features GROUP BY ALL
"""
SAMPLE_COUNTS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE split = 'train') AS train_rows,
  count(*) FILTER (WHERE split = 'test') AS test_rows,
  count(*) FILTER (WHERE split IS NULL OR split NOT IN ('train', 'test')) AS other_rows,
  count(DISTINCT origin) AS distinct_origins,
  count(*) FILTER (WHERE len(embedding) = 1280) AS usable_rows
FROM image_features
"""
SPLIT_LABEL_DISTRIBUTION_SQL = """
SELECT split, label, count(*) AS n_rows FROM image_features GROUP BY ALL ORDER BY split, label
"""
CLASS_BALANCE_SQL = """
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM image_features WHERE split = 'train' GROUP BY label
"""
SPLIT_BY_COLUMN_SQL = """
SELECT origin, label, extracted_at, len(embedding)::INTEGER AS n_values
FROM image_features WHERE split = 'train'
"""
DROP_FAILED_FEATURES_SQL = """
SELECT origin, label, split, extracted_at, len(embedding)::INTEGER AS n_values
FROM image_features WHERE embedding IS NOT NULL
"""
STAGE_SINK_SQL = """
SELECT origin, label, split, extracted_at, len(embedding)::INTEGER AS n_values FROM image_features
"""
FEATURE_SET_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY extracted_at DESC,
    (embedding IS NOT NULL AND len(embedding) = 1280) DESC) AS rn
  FROM image_features)
WHERE rn = 1 AND embedding IS NOT NULL AND len(embedding) = 1280 AND label IN (0, 1)
"""
HASH_SPLIT_SQL = f"""
WITH f AS ({FEATURE_SET_SQL}),
h AS (SELECT origin, ('0x' || substr(md5('42:' || origin), 1, 8))::UBIGINT::DOUBLE / 4294967296 AS u FROM f)
SELECT origin, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split FROM h
"""
STRATIFIED_SPLIT_SQL = f"""
WITH f AS ({FEATURE_SET_SQL}),
r AS (SELECT origin, label, count(*) OVER (PARTITION BY label) AS n,
  row_number() OVER (PARTITION BY label ORDER BY md5('42:' || origin), origin) AS place FROM f)
SELECT origin, label, CASE WHEN place <= round(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""
UPSERT_FEATURES_SQL = """
SELECT origin, extracted_at, label, split, len(embedding)::INTEGER AS n_values FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY extracted_at DESC,
    (embedding IS NOT NULL) DESC) AS rn FROM image_features)
WHERE rn = 1
"""
