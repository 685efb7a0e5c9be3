"""Ingestion jobs: decode image folders, label them from their paths, pack raw files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve import schemas
from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators.merge import upsert_in_batches
from pixelsieve.operators.validation import split_label_counts
from pixelsieve.session import work_path
from pixelsieve.sources import files as FS
from pixelsieve.sources.sinks import write_and_read_back, write_parquet
from pixelsieve.sources.tables import read_table

CLASS_FOLDERS = ("train/FAKE", "train/REAL", "test/FAKE", "test/REAL")


def class_folders(batch_roots: list[str], children=CLASS_FOLDERS) -> list[str]:
    """The class folders of each batch folder, in the corpus's split/class layout."""
    return [f"{b.rstrip('/')}/{c}" for b in batch_roots for c in children]


def image_scan(spark: SparkSession, folders: list[str], from_root: str | None = None,
               to_root: str | None = None) -> DataFrame:
    """Decode the files directly inside ``folders`` (missing folders give no rows)."""
    return FS.image_rows(FS.scan_images(spark, folders), from_root, to_root)


def with_path_labels(rows: DataFrame) -> DataFrame:
    """Add label and split derived from the origin path."""
    return rows.withColumn("label", label_from_path("origin")).withColumn("split", split_from_path("origin"))


def ingest_images(spark: SparkSession, root: str, out_path: str, from_root: str | None = None,
                  to_root: str | None = None, report_path: str | None = None) -> DataFrame:
    """Decode the whole corpus tree, label from paths, and write the ingested table.

    The table is Snappy Parquet partitioned by split, replacing earlier output;
    the per-(split, label) row counts are written beside it as the job's report,
    counted from the written table (an ``observe`` during the write would save
    that pass, but on Spark 4.1 an observation makes the session's fitted
    forests unserialisable afterwards). Returns the ingested table as read back.
    """
    scanned = FS.scan_images(spark, [root], recursive=True)
    rows = with_path_labels(FS.image_rows(scanned, from_root, to_root))
    table = write_and_read_back(spark, rows, out_path, schemas.INGESTED, partition_by=("split",))
    write_parquet(split_label_counts(table, ordered=False), report_path or f"{out_path}_report")
    return table.select(*[f.name for f in schemas.INGESTED.fields])


def pack_raw_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack the uploaded files into one table with digests, plus a per-folder manifest."""
    root = out_dir or work_path(spark, "packed-files")
    files = read_table(spark, base_dir, "image_files")
    return FS.pack_raw_files(spark, files, f"{root}/files", f"{root}/manifest")


MERGE_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def merge_new_uploads(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge landed files into the packed table by path in two batches; a later upload replaces an earlier one."""
    files = FS.packed_columns(read_table(spark, base_dir, "image_files")).drop("folder", "file_name")
    cutoff = F.lit(MERGE_CUTOFF)
    batches = [files.where(F.col("modification_time") < cutoff),
               files.where(F.col("modification_time") >= cutoff)]
    store = upsert_in_batches(spark, store_path or work_path(spark, "packed-store"), batches, key="path",
                              order=[F.col("modification_time").desc(), F.col("sha256")])
    return store.select("path", "length", "modification_time", "sha256")


PACK_RAW_FILES_SQL = """
SELECT DISTINCT ON (path) path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
  regexp_extract(path, '([^/]*)$', 1) AS file_name, length, modification_time,
  sha256(content) AS sha256, content
FROM image_files
"""

MERGE_NEW_UPLOADS_SQL = """
SELECT DISTINCT ON (path) path, length, modification_time, sha256(content) AS sha256
FROM image_files ORDER BY path, modification_time DESC
"""
