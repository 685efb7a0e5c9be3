"""Classify raw image files with a saved detector, and account for files that it cannot classify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.functions.paths import file_name
from pixelsieve.plans.detector import Detector
from pixelsieve.plans.workflow import as_image_struct
from pixelsieve.sources.files import listing_path, tolerant_scan
from pixelsieve.sources.sinks import write_and_read_back


def classify_files(spark: SparkSession, detector_path: str, root: str, listing: DataFrame, out_dir: str) -> DataFrame:
    """``path``, ``reason``, ``prediction`` and ``p_fake`` for each listed file under ``root``.

    ``listing`` has the ``path`` and ``length`` of each file; a path listed twice is one file. A file is left out as
    'hidden' (its name starts with '_' or '.'), 'empty', 'undecodable', or with the network's error.
    Writes ``predictions`` and ``unclassified`` under ``out_dir``. The detector is only read, never fitted again.
    """
    read, _, _ = tolerant_scan(spark, root, listing, f"{out_dir}/decoded", f"{out_dir}/skipped")
    found = Detector.load(spark, detector_path).classify(as_image_struct(read)).withColumnRenamed("origin", "path")
    files = listing.select(listing_path(F.col("path")).alias("path"), "length").dropDuplicates(["path"]).join(found, "path", "left")
    hidden = F.startswith(file_name("path"), F.lit("_")) | F.startswith(file_name("path"), F.lit("."))
    reason = F.when(hidden, "hidden").when(F.col("length") == 0, "empty").when(F.col("p_fake").isNull(), F.coalesce("error", F.lit("undecodable")))
    judged = write_and_read_back(spark, files.select("path", reason.alias("reason"), "prediction", "p_fake"), f"{out_dir}/files")
    predictions = write_and_read_back(spark, judged.where("reason is null").drop("reason"), f"{out_dir}/predictions")
    unclassified = write_and_read_back(spark, judged.where("reason is not null").select("path", "reason"), f"{out_dir}/unclassified")
    return predictions.unionByName(unclassified, allowMissingColumns=True).select("path", "reason", "prediction", "p_fake")
