"""The pipeline audit: every stage output checked in one report."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelsieve import schemas
from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators.audit import count_status, file_outcomes, is_visible_file, outcome_shares
from pixelsieve.operators.audit import verify_stages as verify
from pixelsieve.operators.features import is_usable
from pixelsieve.operators.models import load_forest, load_logistic
from pixelsieve.sources.sinks import write_and_read_back, write_parquet
from pixelsieve.sources.tables import read_table, schema_faults, stored_schema

# Row counts of a complete corpus: 120,000 files, images and feature rows,
# and 20,000 held-out predictions.
FULL_CORPUS_ROWS = {"files": 120_000, "images": 120_000, "features": 120_000, "scores": 20_000}


def verify_stages(spark: SparkSession, base_dir: str,
                  expected: Mapping[str, int] | None = None, model_path: str | None = None) -> DataFrame:
    """Readability, row counts against expectations, and every feature vector's length.

    With ``model_path``, a 'model' stage reports whether the saved model's
    metadata is readable; its row count is the number of stored trees.
    """
    def opener(name):
        return lambda: read_table(spark, base_dir, name)

    stages = {
        "files": (opener("image_files"), "path", False),
        "images": (opener("scanned_images"), None, False),
        "features": (opener("image_features"), None, True),
        "scores": (opener("image_scores"), None, False),
    }
    if model_path is not None:
        stages["model"] = (lambda: model_trees(spark, model_path), None, False)
    return verify(spark, stages, {**FULL_CORPUS_ROWS, **(expected or {})})


def model_trees(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved model's metadata row joined with its stored trees (one row per tree).

    A model without tree data (for example a logistic regression) counts its
    metadata line instead.
    """
    meta = spark.read.text(f"{model_path}/metadata")
    meta.schema
    try:
        trees = spark.read.parquet(f"{model_path}/treesMetadata")
        trees.schema
        return trees
    except Exception:
        return meta


def reconcile_ingestion(spark: SparkSession, listing: DataFrame, ingested_path: str, out_path: str) -> DataFrame:
    """Account for each listed file (path, length) in the ingested table as it was written.

    Writes every file's outcome to ``outcomes`` and the lost files to ``lost`` under
    ``out_path``; returns counts per split and outcome.
    """
    ingested = spark.read.schema(schemas.INGESTED).parquet(ingested_path)
    outcomes = write_and_read_back(spark, file_outcomes(listing, ingested), f"{out_path}/outcomes")
    write_parquet(outcomes.where("outcome = 'lost'").select("path", "length"), f"{out_path}/lost")
    return outcome_shares(outcomes)


class StoredOutput(NamedTuple):
    """What an audit found of one output of a run."""
    output: str
    present: bool
    bad_schema: bool = False
    n_rows: int | None = None
    n_bad: int | None = None


AUDIT_ROW = "output string, present boolean, bad_schema boolean, n_rows bigint, n_bad bigint"


def check_table(spark: SparkSession, output: str, path: str, declared: T.StructType) -> StoredOutput:
    """Count a stored table's rows, and those without a full vector if it declares embeddings."""
    try:
        stored = stored_schema(spark, path) or declared
        faults = schema_faults(stored, declared)
        has_vectors = "embedding" in declared.names and not any(f.startswith("embedding ") for f in faults)
        bad = F.count(F.when(~is_usable(), 1)) if has_vectors else F.lit(None).cast("long")
        n_rows, n_bad = spark.read.schema(stored).parquet(path).agg(F.count(F.lit(1)), bad).first()
        return StoredOutput(output, True, bool(faults), n_rows, n_bad)
    except (PySparkException, Py4JError):
        return StoredOutput(output, False)


def check_model(path: str, model_name: str) -> StoredOutput:
    """Whether the saved model loads."""
    try:
        (load_forest if model_name == "random_forest" else load_logistic)(path)
        return StoredOutput("model", True)
    except (PySparkException, Py4JError):
        return StoredOutput("model", False)


def rows_to_expect(spark: SparkSession, listing: DataFrame, ingested: StoredOutput, path: str) -> dict[str, int]:
    """Rows that each table of a run should hold, from the listed files and what could not be decoded."""
    files = listing.where(is_visible_file(F.col("path"), F.col("length"))).select("path").distinct()
    if ingested.present and not ingested.bad_schema:
        failed = spark.read.schema(schemas.INGESTED).parquet(path).where("height < 0") \
            .select(F.col("origin").alias("path")).distinct().withColumn("failed", F.lit(True))
        files = files.join(failed, "path", "left")
    else:
        files = files.withColumn("failed", F.lit(None).cast("boolean"))
    decoded = F.col("failed").isNull()
    held_out = decoded & (split_from_path("path") == "test") & label_from_path("path").isin(0, 1)
    row = files.agg(F.count(F.lit(1)).alias("ingested"), F.count(F.when(decoded, 1)).alias("features"),
                    F.count(F.when(held_out, 1)).alias("predictions")).first()
    return row.asDict() | {"metrics": 1}


def audit_run(spark: SparkSession, out_dir: str, listing: DataFrame, model_name: str = "random_forest") -> DataFrame:
    """Audit everything that ``run_detection_workflow`` wrote under ``out_dir``, one row per output.

    ``listing`` holds (path, length) of the files the run was given. An output that cannot
    be read or loaded is reported as missing, and the others are still checked.
    """
    run = f"{out_dir}/{model_name}"
    found = [check_table(spark, "ingested", f"{out_dir}/ingested", schemas.INGESTED),
             check_table(spark, "features", f"{out_dir}/features", schemas.FEATURES),
             check_table(spark, "predictions", f"{run}/predictions", schemas.HELD_OUT_SCORES),
             check_table(spark, "metrics", f"{run}/metrics", schemas.METRICS),
             check_model(f"{run}/model", model_name)]
    expected = rows_to_expect(spark, listing, found[0], f"{out_dir}/ingested")
    wanted = spark.createDataFrame(list(expected.items()), "output string, expected bigint")
    by_count = count_status(F.col("n_rows"), F.col("expected"))
    status = (F.when(~F.col("present"), "missing").when(F.col("bad_schema"), "bad_schema")
              .when(F.col("expected").isNotNull() & (by_count != "ok"), by_count)
              .when(F.col("n_bad") > 0, "bad_vectors").otherwise("ok"))
    return spark.createDataFrame(found, AUDIT_ROW).join(wanted, "output", "left").select(
        "output", "present", "n_rows", "expected", "n_bad", status.alias("status"))


VERIFY_STAGES_SQL = """
WITH r AS (
  SELECT 'files' AS stage, (SELECT count(DISTINCT path) FROM image_files) AS n_rows, NULL::BIGINT AS bad_vectors
  UNION ALL SELECT 'images', (SELECT count(*) FROM scanned_images), NULL
  UNION ALL SELECT 'features', (SELECT count(*) FROM image_features),
    (SELECT count(*) FILTER (WHERE embedding IS NULL OR len(embedding) <> 1280) FROM image_features)
  UNION ALL SELECT 'scores', (SELECT count(*) FROM image_scores), NULL),
e AS (SELECT * FROM (VALUES ('files', 120000), ('images', 120000), ('features', 120000),
                            ('scores', 20000)) t(stage, expected))
SELECT stage, true AS readable, n_rows, expected::BIGINT AS expected,
  CASE WHEN n_rows IS NULL OR n_rows = 0 THEN 'empty' WHEN n_rows = expected THEN 'ok'
       WHEN n_rows < expected THEN 'short' ELSE 'excess' END AS status, bad_vectors
FROM r JOIN e USING (stage)
"""
