"""The whole detection workflow on a raw image corpus, stage by stage.

ingest (decode and label from paths) → embed (one inference per image) →
train and evaluate a classifier → audit every stage. Each stage reads the
previous stage's written table, so a failed stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.operators import audit as A
from pixelsieve.operators.validation import split_label_counts
from pixelsieve.plans.feature_extraction import extract_features
from pixelsieve.plans.ingest import ingest_images
from pixelsieve.plans.model_jobs import train_and_evaluate
from pixelsieve.schemas import IMAGE_STRUCT


def as_image_struct(ingested: DataFrame) -> DataFrame:
    """The ingested table's flat columns back in the image struct the embedding stage reads."""
    return ingested.select(F.struct(
        F.col("origin"), F.col("height"), F.col("width"), F.col("n_channels").alias("nChannels"),
        F.col("mode"), F.col("data")).cast(IMAGE_STRUCT).alias("image"))


def run_detection_workflow(spark: SparkSession, corpus_root: str, out_dir: str, backbone=None,
                           model_name: str = "random_forest", max_reject_share: float = 0.5) -> dict[str, DataFrame]:
    """Run all stages under ``out_dir``; return the metrics row and the audit reports."""
    ingested = ingest_images(spark, corpus_root, f"{out_dir}/ingested")
    features = extract_features(spark, as_image_struct(ingested), f"{out_dir}/features", backbone=backbone,
                                max_reject_share=max_reject_share)
    metrics = train_and_evaluate(spark, features, model_name, f"{out_dir}/{model_name}")
    images = as_image_struct(ingested)
    return {
        "metrics": metrics,
        "ingest_report": split_label_counts(ingested),
        "reconciliation": A.stage_reconciliation(images, features),
        "lost_rows": A.lost_rows(images, features),
        "dimensions": A.dimension_check(features),
    }
