"""Training and evaluation jobs of the detector (the classifier stage)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelsieve import schemas
from pixelsieve.functions import metrics as M
from pixelsieve.operators import features as FT
from pixelsieve.operators import models as ML
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_and_read_back, write_parquet
from pixelsieve.sources.tables import cached_table, read_table

REJECT_SUPERSEDED = "superseded"
REJECT_UNUSABLE = "unusable_embedding"
REJECT_LABEL = "unknown_label"


def classify_feature_rows(features: DataFrame) -> DataFrame:
    """Every feature row with a reason it is left out of training and testing (NULL if kept)."""
    ranked = features.withColumn("_usable", FT.is_usable())
    w = Window.partitionBy("origin").orderBy(F.col("extracted_at").desc(), F.col("_usable").desc())
    ranked = ranked.withColumn("_rn", F.row_number().over(w))
    reason = (F.when(F.col("_rn") > 1, REJECT_SUPERSEDED)
              .when(~F.col("_usable"), REJECT_UNUSABLE)
              .when(~F.col("label").isin(0, 1), REJECT_LABEL))
    return ranked.withColumn("reject_reason", reason).drop("_rn", "_usable")


def _feature_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.feature_set(read_table(spark, base_dir, "image_features"))


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the forest on the training rows and report its size and training fit."""
    with cached_table(FT.split_by_column(_feature_set(spark, base_dir), "train")) as train:
        n_train = train.count()
        model = ML.fit_random_forest(train)
        acc = ML.train_accuracy(model, train)
    return ML.forest_summary(spark, model, n_train, acc)


def train_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the logistic regression on the training rows and report its size and training fit."""
    with cached_table(FT.split_by_column(_feature_set(spark, base_dir), "train")) as train:
        n_train = train.count()
        model = ML.fit_logistic_regression(train)
        acc = ML.train_accuracy(model, train)
    return ML.logistic_summary(spark, model, n_train, acc)


def score_with_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out feature rows classified by a forest fitted on the training rows."""
    fset = _feature_set(spark, base_dir)
    model = ML.fit_random_forest(FT.split_by_column(fset, "train"))
    return ML.score(model, FT.split_by_column(fset, "test")).select(
        "origin", "label", "prediction", "p_real", "p_fake")


def model_save_load(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted forest, load it back, and score the test rows with both.

    Both models run in one pass over the test rows (the loaded model scores
    the original model's output), so the comparison needs no join.
    """
    fset = _feature_set(spark, base_dir)
    model = ML.fit_random_forest(FT.split_by_column(fset, "train"))
    path = model_path or work_path(spark, "forest-model")
    ML.save_model(model, path)
    loaded = ML.load_forest(path)
    test = FT.split_by_column(fset, "test").select("origin", array_to_vector("embedding").alias("features"))
    probs = vector_to_array(F.col("probability"))
    before = model.transform(test).select(
        "origin", "features", F.col("prediction").alias("prediction_before"), probs[1].alias("p_fake_before"))
    after = loaded.transform(before)
    return after.select("origin", "prediction_before", F.col("prediction").alias("prediction_after"),
                        "p_fake_before", probs[1].alias("p_fake_after"))


def train_and_evaluate(spark: SparkSession, features: DataFrame, model_name: str, out_dir: str) -> DataFrame:
    """The classifier job: fit on train rows, score test rows, store everything.

    Writes ``rejects`` (rows left out, with reasons) and ``reject_counts``,
    ``predictions`` (keyed by origin), ``model`` and ``metrics`` (one row,
    replaced on each run) under ``out_dir``; returns the metrics row as read back.
    """
    classified = classify_feature_rows(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = classified.where(F.col("reject_reason").isNotNull())
        write_parquet(rejects.select("origin", "extracted_at", "label", "split", "reject_reason"),
                      f"{out_dir}/rejects")
        write_parquet(rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n_rows")),
                      f"{out_dir}/reject_counts")
        fset = classified.where(F.col("reject_reason").isNull())
        train = FT.split_by_column(fset, "train")
        test = FT.split_by_column(fset, "test")
        counts = fset.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train"),
                          F.count(F.when(F.col("split") == "test", 1)).alias("test")).first()
        if model_name == "random_forest":
            model = ML.fit_random_forest(train)
        elif model_name == "logistic_regression":
            model = ML.fit_logistic_regression(train)
        else:
            raise ValueError(f"unknown model {model_name}")
        ML.save_model(model, f"{out_dir}/model")
        scored = ML.score(model, test, keep=("origin", "label"))
        predictions = write_and_read_back(
            spark, scored.select("origin", "label", "prediction",
                                 F.array("p_real", "p_fake").alias("probability")),
            f"{out_dir}/predictions")
    finally:
        classified.unpersist()
    cells = predictions.agg(*M.cell_aggregates())
    row = cells.select(
        F.lit(model_name).alias("model"), M.accuracy().alias("accuracy"),
        M.weighted_precision().alias("precision"), M.weighted_recall().alias("recall"),
        M.weighted_f1().alias("f1_score"), "true_positive", "true_negative", "false_positive",
        "false_negative", F.lit(counts["train"]).cast("long").alias("train_samples"),
        F.lit(counts["test"]).cast("long").alias("test_samples"))
    return write_and_read_back(spark, row, f"{out_dir}/metrics", schemas.METRICS)


def train_evaluate_forest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forest job: fit, score held-out rows, store rejects, predictions, model and metrics."""
    features = read_table(spark, base_dir, "image_features")
    return train_and_evaluate(spark, features, "random_forest", out_dir or work_path(spark, "forest-run"))


def train_evaluate_logistic(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The logistic-regression job, with the same outputs as the forest job."""
    features = read_table(spark, base_dir, "image_features")
    return train_and_evaluate(spark, features, "logistic_regression",
                              out_dir or work_path(spark, "logistic-run"))
