"""Retrain the forest on all images so far, and let it serve only if it does better on the same test images."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.operators import features as FT
from pixelsieve.operators import models as ML
from pixelsieve.session import work_path
from pixelsieve.sources.tables import cached_table, read_table

#: The serving detector knows the images whose features were extracted before this time.
SERVING_SINCE = dt.datetime(2026, 2, 8, tzinfo=dt.timezone.utc)


def promote(spark: SparkSession, known: DataFrame, gathered: DataFrame, out_dir: str) -> DataFrame:
    """One row for the ``serving`` detector, fitted on ``known`` feature rows, and one for the ``candidate``, on ``gathered``.

    Both classify the test rows of ``gathered``. The candidate serves next if its accuracy is strictly higher. Only the
    detector that serves next is saved, as ``<out_dir>/<its name>``. Accuracy is null without test rows or
    without training rows of both labels; a detector that could not be fitted is not saved.
    """
    models, found = {}, {}
    with cached_table(FT.split_by_column(FT.feature_set(gathered), "test")) as test:
        n_test = test.count()
        for name, rows in (("serving", known), ("candidate", gathered)):
            with cached_table(FT.split_by_column(FT.feature_set(rows), "train")) as train:
                n_train, n_labels = train.agg(F.count("*"), F.count_distinct("label")).first()
                if n_labels == 2:
                    models[name] = ML.fit_random_forest(train)
            found[name] = n_train, ML.train_accuracy(models[name], test) if name in models and n_test else None
    old, new = (found[name][1] for name in ("serving", "candidate"))
    winner = "candidate" if new is not None and (old is None or new > old) else "serving"
    if winner in models:
        ML.save_model(models[winner], f"{out_dir}/{winner}")
    return spark.createDataFrame([(name, n, n_test, accuracy, name == winner) for name, (n, accuracy) in found.items()],
                                 "detector string, train_samples bigint, test_samples bigint, accuracy double, serves_next boolean")


def promote_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a forest trained on all feature rows replaces the one trained on the early ones."""
    features = read_table(spark, base_dir, "image_features")
    return promote(spark, features.where(F.col("extracted_at") < F.lit(SERVING_SINCE)), features, work_path(spark, "promotion"))
