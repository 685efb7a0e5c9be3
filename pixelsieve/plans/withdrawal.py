"""Take back a bad upload batch from the image, feature and score tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_and_read_back
from pixelsieve.sources.tables import read_table


def only_delivered_by(uploads: DataFrame, batch: str) -> DataFrame:
    """The origins that uploads of ``batch`` delivered and no other upload did."""
    inside = F.contains("upload_path", F.lit(f"/{batch}/"))
    return uploads.where("origin is not null").groupBy("origin").agg(F.bool_and(inside).alias("only")).where("only").select("origin")


def withdraw(spark: SparkSession, rows: DataFrame, origin: Column, withdrawn: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` without the withdrawn images to ``path``; return what each split lost.

    Other rows stay as they are, repeated rows and null origins included. Rows after the
    removal are counted in the written table. ``path`` must not be where ``rows`` are read from.
    """
    gone = withdrawn.withColumnRenamed("origin", "_withdrawn")
    kept = write_and_read_back(spark, rows.join(gone, origin == F.col("_withdrawn"), "left_anti"), path)
    split = F.when(F.contains(origin, F.lit("/train/")), "train").otherwise("test").alias("split")
    lost = rows.select(split, origin.alias("origin")).join(gone, F.col("origin") == F.col("_withdrawn"), "left") \
        .groupBy("split").agg(F.count("*").alias("n_before"), F.count("_withdrawn").alias("n_removed"),
                              F.count_distinct("_withdrawn").alias("n_images"))
    left = kept.groupBy(split).agg(F.count("*").alias("n_after"))
    return lost.join(left, "split", "left").select(
        "split", "n_before", "n_removed", F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"), "n_images")


def withdraw_batch(spark: SparkSession, base_dir: str, batch: str = "batch-9000") -> DataFrame:
    """Remove the images that only ``batch`` delivered from all three tables, and report what each lost.

    The tables without these images are written under the shared work folder; the stored ones stay.
    Withdrawing the same batch from the written tables again removes nothing.
    """
    withdrawn = only_delivered_by(read_table(spark, base_dir, "image_uploads"), batch)
    out = work_path(spark, "withdrawal")
    tables = {"images": ("scanned_images", F.col("image.origin")), "features": ("image_features", F.col("origin")),
              "scores": ("image_scores", F.col("origin"))}
    return reduce(DataFrame.unionByName, [
        withdraw(spark, read_table(spark, base_dir, stored), origin, withdrawn, f"{out}/{stored}.parquet")
        .select(F.lit(name).alias("table_name"), "*") for name, (stored, origin) in tables.items()])


# Reference SQL (DuckDB).

WITHDRAW_BATCH_SQL = """
WITH w AS (SELECT origin FROM image_uploads WHERE contains(upload_path, '/batch-9000/') AND origin IS NOT NULL
           EXCEPT SELECT origin FROM image_uploads WHERE NOT contains(upload_path, '/batch-9000/')),
r AS (SELECT 'images' AS table_name, image.origin AS origin FROM scanned_images
      UNION ALL SELECT 'features', origin FROM image_features UNION ALL SELECT 'scores', origin FROM image_scores),
f AS (SELECT table_name, CASE WHEN contains(origin, '/train/') THEN 'train' ELSE 'test' END AS split, w.origin AS gone
      FROM r LEFT JOIN w USING (origin))
SELECT table_name, split, count(*) AS n_before, count(gone) AS n_removed, count(*) - count(gone) AS n_after,
  count(DISTINCT gone) AS n_images FROM f GROUP BY ALL
"""
