"""The embedding stage: images in, one feature row per image out.

Inference runs exactly once per distinct image: results (outputs and errors)
are staged to the shared folder first, the reject share is checked, and only
then are the feature table and its rejects table replaced. A model that
fails on most rows therefore cannot overwrite a good feature table with an
empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve import schemas
from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators import features as FT
from pixelsieve.operators import inference as INF
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_and_read_back, write_parquet
from pixelsieve.sources.tables import read_table


class RejectShareExceeded(RuntimeError):
    """Too many rows failed; earlier output was left in place."""


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per non-NULL origin (overlapping scan roots list some images twice)."""
    keyed = images.where(F.col("image")["origin"].isNotNull()).withColumn("_origin", F.col("image")["origin"])
    return keyed.dropDuplicates(["_origin"]).drop("_origin")


def content_key() -> F.Column:
    """Identity of an image's pixels: digest of the buffer plus its shape (origin when no buffer)."""
    i = F.col("image")
    digest = F.sha2(i["data"], 256)
    return F.when(digest.isNull(), F.concat(F.lit("origin:"), i["origin"])).otherwise(
        F.concat_ws(":", digest, i["height"].cast("string"), i["width"].cast("string"),
                    i["nChannels"].cast("string")))


def infer_once_per_content(images: DataFrame, backbone, batch_size: int = 32,
                           done: DataFrame | None = None) -> DataFrame:
    """(origin, output, error) per distinct origin, running the model once per distinct pixel buffer.

    Origins in ``done`` (one column, ``origin``) are left out. Pixels are shuffled
    once, by content, after each task has dropped the repeats it sees; the model runs
    on that partitioning. Which origin has which content is a narrow table, joined to
    the outputs afterwards. Rows without an origin come back as errors, one each.
    """
    keyed = images.select(F.col("image")["origin"].alias("origin"), content_key().alias("content_key"), "image")
    origins = keyed.where("origin is not null").groupBy("origin").agg(F.min("content_key").alias("content_key"))
    pictures = keyed.where("origin is not null").select("content_key", "image")
    if done is not None:
        origins = origins.join(done, "origin", "left_anti")
        pictures = pictures.join(origins.select("content_key").distinct(), "content_key", "left_semi")
    representatives = pictures.dropDuplicates(["content_key"]).select(
        F.col("image").withField("origin", F.col("content_key")).alias("image"))
    results = INF.batch_inference(representatives, backbone, batch_size=batch_size,
                                  output_dim=getattr(backbone, "dim", None))
    nameless = keyed.where("origin is null").select(
        "origin", F.lit(None).cast("array<float>").alias("output"), F.lit("missing_origin").alias("error"))
    return origins.join(results.withColumnRenamed("origin", "content_key"), "content_key").drop("content_key") \
        .unionByName(nameless)


def embed_and_stage(images: DataFrame, backbone, staging_path: str, batch_size: int = 32,
                    done: DataFrame | None = None) -> DataFrame:
    """Embed images and stage (origin, embedding, label, split, extracted_at, error) in the shared folder."""
    results = infer_once_per_content(images, backbone, batch_size, done)
    o = F.col("origin")
    labelled = results.select(o, F.col("output").alias("embedding"), label_from_path(o).alias("label"),
                              split_from_path(o).alias("split"), F.current_timestamp().alias("extracted_at"),
                              "error")
    return write_and_read_back(images.sparkSession, labelled, staging_path)


def write_rejects(staged: DataFrame, path: str, max_reject_share: float, mode: str = "overwrite") -> None:
    """Write the failed rows with their reasons, unless they are too many of all staged rows."""
    counts = staged.agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.col("embedding").isNull(), 1)).alias("failed")).first()
    if counts["n"] and counts["failed"] / counts["n"] > max_reject_share:
        raise RejectShareExceeded(f"{counts['failed']} of {counts['n']} rows failed; output not replaced")
    write_parquet(staged.where(F.col("embedding").isNull())
                  .select("origin", "label", "split", F.col("error").alias("reason")), path, mode=mode)


def extract_features(spark: SparkSession, images: DataFrame, out_path: str, backbone=None,
                     rejects_path: str | None = None, max_reject_share: float = 0.5,
                     batch_size: int = 32) -> DataFrame:
    """Embed each image once, write the feature table (by split) and the rejects with reasons."""
    backbone = backbone or INF.PooledProjectionBackbone()
    staged = embed_and_stage(images, backbone, work_path(spark, "embedding-staging"), batch_size)
    write_rejects(staged, rejects_path or f"{out_path}_rejects", max_reject_share)
    feats = staged.where(F.col("embedding").isNotNull()).select(*[f.name for f in schemas.FEATURES.fields])
    return write_and_read_back(spark, feats, out_path, schemas.FEATURES, partition_by=("split",)) \
        .select(*[f.name for f in schemas.FEATURES.fields])


def resume_feature_extraction(spark: SparkSession, images: DataFrame, features_path: str, backbone=None,
                              batch_size: int = 32, rejects_path: str | None = None,
                              max_reject_share: float = 1.0) -> DataFrame:
    """Embed only images without a usable stored embedding; append them and this run's rejects.

    What a resumed run still has to do may be mostly images that fail, so by default no share
    of rejects stops it. Returns the appended rows (origin, label, split, extracted_at, n_values).
    """
    backbone = backbone or INF.PooledProjectionBackbone()
    existing = spark.read.schema(schemas.FEATURES).parquet(features_path)
    done = existing.where(FT.is_usable()).select("origin").distinct()
    staged = embed_and_stage(images, backbone, work_path(spark, "resume-staging"), batch_size, done)
    write_rejects(staged, rejects_path or f"{features_path}_rejects", max_reject_share, mode="append")
    new = staged.where(F.col("embedding").isNotNull()).select(*[f.name for f in schemas.FEATURES.fields])
    write_parquet(new, features_path, partition_by=("split",), mode="append")
    return new.select("origin", "label", "split", "extracted_at", FT.n_values().alias("n_values"))


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scanned_images")


def embed_images_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One embedding per distinct valid image of the corpus."""
    return INF.embed_images(distinct_images(_images(spark, base_dir)))


def batch_inference_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embedding network applied to every scanned row: an output or an error each."""
    backbone = INF.PooledProjectionBackbone()
    return INF.batch_inference(_images(spark, base_dir), backbone, output_dim=backbone.dim)


def extract_features_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The embedding stage over the scanned images, writing the feature table and rejects."""
    return extract_features(spark, _images(spark, base_dir), out_path or work_path(spark, "features"))
