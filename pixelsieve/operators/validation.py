"""Validation of decoded images and accounting for every rejected row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.functions import images as I
from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.sources.sinks import write_and_read_back


def flatten_image(images: DataFrame, image: str = "image") -> DataFrame:
    """The struct's fields as plain columns plus the pixel buffer's byte length."""
    i = F.col(image)
    return images.select(
        i["origin"].alias("origin"), i["height"].alias("height"), i["width"].alias("width"),
        i["nChannels"].alias("n_channels"), i["mode"].alias("mode"),
        F.octet_length(i["data"]).cast("long").alias("n_bytes"))


def with_path_fields(images: DataFrame, origin: str | None = None) -> DataFrame:
    """Add split and label derived from the image origin (or a given origin column)."""
    o = F.col(origin) if origin else F.col("image")["origin"]
    return images.withColumn("split", split_from_path(o)).withColumn("label", label_from_path(o))


def validate_images(images: DataFrame) -> DataFrame:
    """Each row with its reject reason (NULL when the pixels are usable)."""
    return images.select(F.col("image")["origin"].alias("origin"),
                         I.image_reject_reason().alias("reject_reason"))


def classify_for_quarantine(images: DataFrame) -> DataFrame:
    """Each image with path label and split, accepted flag and reason."""
    o = F.col("image")["origin"]
    reason = I.quarantine_reason()
    return images.select(
        "image", o.alias("origin"), label_from_path(o).alias("label"),
        split_from_path(o).alias("split"), reason.isNull().alias("accepted"),
        reason.alias("reason"))


def quarantine_invalid_images(spark: SparkSession, images: DataFrame, clean_path: str,
                              quarantine_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the clean set and the quarantine with reasons; return both and a reconciliation.

    The classification is a deterministic JVM expression, so each output
    re-derives it from the input scan (two reads) instead of materialising a
    full copy of the images first. The reconciliation compares the input
    count with the rows read back from both tables.
    """
    classified = classify_for_quarantine(images)
    accepted = classified.where("accepted").select("origin", "image", "label", "split")
    rejected = classified.where(~F.col("accepted")).select("origin", "image", "label", "split", "reason")
    # with their schemas, as a table without rows has no files to tell its columns
    clean = write_and_read_back(spark, accepted, clean_path, accepted.schema, partition_by=("split",))
    quarantined = write_and_read_back(spark, rejected, quarantine_path, rejected.schema)
    counts = images.agg(F.count(F.lit(1)).alias("input_rows")) \
        .withColumn("clean_rows", clean.agg(F.count(F.lit(1))).scalar()) \
        .withColumn("quarantined_rows", quarantined.agg(F.count(F.lit(1))).scalar())
    return clean, quarantined, counts


def reject_summary(images: DataFrame) -> DataFrame:
    """Quarantined rows counted per (reason, split, label)."""
    classified = classify_for_quarantine(images).where(~F.col("accepted"))
    return classified.groupBy("reason", "split", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def image_shape_profile(images: DataFrame) -> DataFrame:
    """Rows, NULL buffers and bytes per (height, width, channels, mode)."""
    i = F.col("image")
    return images.groupBy(
        i["height"].alias("height"), i["width"].alias("width"),
        i["nChannels"].alias("n_channels"), i["mode"].alias("mode"),
    ).agg(F.count(F.lit(1)).alias("n_rows"),
          F.count(F.when(i["data"].isNull(), 1)).alias("n_null_data"),
          F.coalesce(F.sum(F.octet_length(i["data"])), F.lit(0)).cast("long").alias("n_bytes"))


def split_label_counts(rows: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows per (split, label), sorted ascending when ``ordered``."""
    out = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    return out.orderBy("split", "label") if ordered else out
