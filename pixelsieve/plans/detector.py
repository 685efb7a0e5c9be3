"""A saved detector: the embedding network and the forest that reads its embeddings."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.functions.images import is_image_shaped
from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators import models as ML
from pixelsieve.operators.inference import OnnxBackbone, PooledProjectionBackbone
from pixelsieve.plans.feature_extraction import infer_once_per_content
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_and_read_back

NETWORKS = {kind.__name__: kind for kind in (PooledProjectionBackbone, OnnxBackbone)}


@dataclass(frozen=True)
class Detector:
    """Tells generated images from photographs by their pixels alone."""
    network: PooledProjectionBackbone | OnnxBackbone
    forest: ML.Forest

    def classify(self, images: DataFrame) -> DataFrame:
        """``origin``, ``prediction``, ``p_fake`` and ``error`` for each distinct origin; FAKE is 1.

        Equal pixels are embedded once. An image that cannot be embedded has an error instead of a prediction.
        """
        found = infer_once_per_content(images, self.network)
        embedded = write_and_read_back(images.sparkSession, found, work_path(images.sparkSession, "uploads-embedded"))
        scored = ML.score(self.forest, embedded.where("output is not null").withColumnRenamed("output", "embedding"), keep=("origin",))
        return scored.select("origin", (F.col("p_fake") > 0.5).cast("double").alias("prediction"), "p_fake",
                             F.lit(None).cast("string").alias("error")).unionByName(
            embedded.where("output is null").select("origin", "error"), allowMissingColumns=True)

    def save(self, spark: SparkSession, path: str) -> None:
        ML.save_model(self.forest, f"{path}/forest")
        settings = [(type(self.network).__name__, json.dumps(asdict(self.network)))]
        spark.createDataFrame(settings, "kind string, settings string").coalesce(1).write.mode("overwrite").parquet(f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        kind, settings = spark.read.parquet(f"{path}/network").first()
        return cls(NETWORKS[kind](**json.loads(settings)), ML.load_forest(f"{path}/forest"))


def train_detector(images: DataFrame, network=PooledProjectionBackbone(), params: ML.ForestParams = ML.ForestParams()) -> Detector:
    """Fit the forest on the labelled training images, by the paths of their origins."""
    spark = images.sparkSession
    origin = F.col("image.origin")
    labelled = images.where(is_image_shaped() & (split_from_path(origin) == "train") & (label_from_path(origin) >= 0))
    embedded = write_and_read_back(spark, infer_once_per_content(labelled, network).where("output is not null").select(
        "origin", F.col("output").alias("embedding"), label_from_path(F.col("origin")).alias("label")), work_path(spark, "detector-training"))
    return Detector(network, ML.fit_random_forest(embedded, params))
