"""Continuous ingestion of image files as they land.

The file stream source picks new files oldest first by modification time,
remembers processed files in its checkpoint, and decodes each file once with
the image source. Every micro-batch appends its labelled rows to the ingested
table and its undecodable files to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelsieve.plans.ingest import with_path_labels
from pixelsieve.schemas import SCANNED_IMAGES
from pixelsieve.sources.files import image_rows
from pixelsieve.streaming.sinks import per_batch_writer, read_batches

INGEST_COLUMNS = ("origin", "height", "width", "n_channels", "mode", "label", "split")
#: Each micro-batch costs seconds of planning and writing, however few files it has.
FILES_PER_BATCH = 10_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Look up a micro-batch's files in a few tasks for each core, as Spark may otherwise start one for each file."""
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, most)


def start_image_ingest(spark: SparkSession, landing_root: str, table_path: str, quarantine_path: str,
                       checkpoint: str, from_root: str | None = None, to_root: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over every file under ``landing_root``."""
    list_in_few_tasks(spark)
    files = (spark.readStream.format("image").schema(SCANNED_IMAGES)
             .option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .option("maxFileAge", "36500d")
             .load(landing_root))

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        rows = with_path_labels(image_rows(batch, from_root, to_root))
        bad = rows.where(F.col("mode") == -1).select("origin", F.lit("undecodable").alias("reason"))
        return {table_path: rows.select(*INGEST_COLUMNS, "data"), quarantine_path: bad}

    writer = files.writeStream.foreachBatch(per_batch_writer(outputs)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path)
