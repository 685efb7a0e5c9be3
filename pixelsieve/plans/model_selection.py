"""Jobs that choose a model: the forest's size, and the network behind the embeddings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.functions.images import is_image_shaped
from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators import features as FT
from pixelsieve.operators import models as ML
from pixelsieve.operators.inference import JoinedBackbones, PooledProjectionBackbone
from pixelsieve.operators.tuning import choose_forest
from pixelsieve.plans.feature_extraction import infer_once_per_content
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_and_read_back
from pixelsieve.sources.tables import cached_table, read_table

FOREST_SIZES = ((20, 5), (20, 15), (100, 5), (100, 15))
#: Stand-ins as wide as the pretrained networks of these names; pass ``OnnxBackbone`` objects to compare the real ones.
EXTRACTORS = {"mobilenet_v2": PooledProjectionBackbone(dim=1280),
              "resnet50": PooledProjectionBackbone(dim=2048, grid=14, seed=50)}


def tune_forest(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Choose the forest's trees and depth by cross-validation on training rows, then test the chosen one once.

    The chosen forest, refitted on all training rows, is saved at ``model_path``.
    """
    features = FT.feature_set(read_table(spark, base_dir, "image_features"))
    with cached_table(FT.split_by_column(features, "train")) as train:
        choice = choose_forest(train, FOREST_SIZES)
    path = model_path or work_path(spark, "tuned-forest")
    ML.save_model(choice.model, path)
    tested = ML.train_accuracy(ML.load_forest(path), FT.split_by_column(features, "test"))
    rows = [(*size, accuracy, size == choice.best, tested if size == choice.best else None)
            for size, accuracy in choice.accuracies.items()]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, cv_accuracy double, chosen boolean, test_accuracy double")


def compare_networks(spark: SparkSession, images: DataFrame, networks: Mapping[str, PooledProjectionBackbone],
                     out_dir: str) -> DataFrame:
    """Accuracy of the same forest on each network's embeddings of the same labelled images.

    All networks run in one pass over the pixels. Each one's features are written under its name in ``out_dir``,
    keyed by origin. ``networks`` need a known ``dim``.
    """
    joined = JoinedBackbones(tuple(networks.values()))
    origin = F.col("origin")
    usable = images.where(is_image_shaped() & (label_from_path(F.col("image.origin")) >= 0))
    embedded = write_and_read_back(spark, infer_once_per_content(usable, joined).where("output is not null").select(
        "origin", "output", label_from_path(origin).alias("label"), split_from_path(origin).alias("split")), f"{out_dir}/joined")
    rows, start = [], 1
    for name, network in networks.items():
        features = write_and_read_back(spark, embedded.select(
            "origin", F.slice("output", start, network.dim).alias("embedding"), "label", "split"), f"{out_dir}/{name}")
        start += network.dim
        train, test = (FT.split_by_column(features, split) for split in ("train", "test"))
        model = ML.fit_random_forest(train)
        rows.append((name, network.dim, train.count(), test.count(), ML.train_accuracy(model, test)))
    return spark.createDataFrame(rows, "network string, n_values int, n_train bigint, n_test bigint, accuracy double")


def compare_extractors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two embedding networks compared on the same images with the same forest."""
    return compare_networks(spark, read_table(spark, base_dir, "scanned_images"), EXTRACTORS,
                            out_dir or work_path(spark, "compared-networks"))
