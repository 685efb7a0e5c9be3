"""Streaming monitors over arriving predictions.

Repeated prediction rows are identical copies keyed by (run_id, model,
origin); a streaming de-duplication keeps the keys seen so far in the state
store (RocksDB when nothing else is configured), so copies arriving in later
micro-batches are still counted once. Neither monitor drops late rows: each
row counts in its own hour or run however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelsieve.schemas import SCORES
from pixelsieve.streaming.sinks import per_batch_writer, prefer_rocksdb_state, read_latest_batch

SCORE_KEY = ["run_id", "model", "origin"]
#: A row is late when it was scored this long before its run's newest row.
LATE_MICROS = 2 * 3_600_000_000


def score_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 1_000_000) -> DataFrame:
    rows = (spark.readStream.schema(SCORES).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d").option("recursiveFileLookup", "true").parquet(landing_path))
    return rows.dropDuplicates(SCORE_KEY)


def hourly_fake_rate(scores: DataFrame) -> DataFrame:
    """Rows, FAKE share and correct labelled rows per UTC hour of scored_at and model."""
    labelled = F.col("label").isin(0, 1)
    agg = scores.groupBy(F.window("scored_at", "1 hour").alias("w"), "model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("n_fake"),
        F.count(F.when(labelled, 1)).alias("n_labelled"),
        F.count(F.when(labelled & (F.col("prediction") == F.col("label")), 1)).alias("n_correct"))
    return agg.select(F.col("w.start").alias("window_start"), "model", "n_rows", "n_fake",
                      (F.col("n_fake") / F.col("n_rows")).alias("fake_rate"), "n_labelled", "n_correct")


def start_fake_rate_windows(spark: SparkSession, landing_path: str, result_path: str, checkpoint: str,
                            max_files_per_trigger: int = 1_000_000, available_now: bool = True) -> StreamingQuery:
    """Hourly windows in complete mode; each batch rewrites the (small) window table."""
    prefer_rocksdb_state(spark)
    windows = hourly_fake_rate(score_stream(spark, landing_path, max_files_per_trigger))
    writer = (windows.writeStream.outputMode("complete")
              .foreachBatch(per_batch_writer(lambda b: {result_path: b}))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fake_rate_windows(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest_batch(spark, result_path)


GROUP = ["run_id", "model"]


def progress_counts(batch: DataFrame) -> DataFrame:
    """A micro-batch's rows per run, model and time, with the labelled and the correct ones."""
    known = F.col("label").isin(0, 1)
    return batch.groupBy(*GROUP, "scored_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(known, 1)).alias("n_labelled"),
        F.count(F.when(known & (F.col("prediction") == F.col("label")), 1)).alias("n_correct"))


def progress_report(counts: DataFrame) -> DataFrame:
    """The running progress of each run and model from the counts of all micro-batches."""
    total = counts.groupBy(*GROUP).agg(
        F.sum("n_rows").alias("n_rows"), F.min("scored_at").alias("first_scored"), F.max("scored_at").alias("last_scored"),
        F.try_divide(F.sum("n_correct").cast("double"), F.sum("n_labelled").cast("double")).alias("accuracy"))
    late = counts.join(total.select(*GROUP, "last_scored"), GROUP).where(
        F.unix_micros("scored_at") < F.unix_micros("last_scored") - LATE_MICROS).groupBy(*GROUP).agg(F.sum("n_rows").alias("late"))
    return total.join(late, GROUP, "left").select(
        *GROUP, "n_rows", "first_scored", "last_scored", F.coalesce("late", F.lit(0)).cast("long").alias("n_late"), "accuracy")


def start_run_progress(spark: SparkSession, landing_path: str, result_path: str, checkpoint: str,
                       max_files_per_trigger: int = 1_000_000, available_now: bool = True) -> StreamingQuery:
    """Per (run_id, model) progress.

    Each micro-batch appends its own counts, so it costs its own size, and a replayed
    batch replaces them. Which rows are late depends on rows still to come, so readers
    work that out.
    """
    prefer_rocksdb_state(spark)
    writer = (score_stream(spark, landing_path, max_files_per_trigger).writeStream
              .foreachBatch(per_batch_writer(lambda b: {result_path: progress_counts(b)}))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_run_progress(spark: SparkSession, result_path: str) -> DataFrame:
    """The running progress of each run and model after the newest micro-batch."""
    return progress_report(spark.read.parquet(result_path))


# Reference SQL (DuckDB) of the monitors' final results over the whole table.

STREAM_FAKE_RATE_WINDOWS_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, model, origin) * FROM image_scores)
SELECT date_trunc('hour', scored_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, model,
  count(*) AS n_rows, count(*) FILTER (WHERE prediction = 1) AS n_fake,
  count(*) FILTER (WHERE prediction = 1)::DOUBLE / count(*) AS fake_rate,
  count(*) FILTER (WHERE label IN (0, 1)) AS n_labelled,
  count(*) FILTER (WHERE label IN (0, 1) AND prediction = label) AS n_correct
FROM s GROUP BY ALL
"""

STREAM_RUN_PROGRESS_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, model, origin) *,
                  max(scored_at) OVER (PARTITION BY run_id, model) AS last_ts FROM image_scores)
SELECT run_id, model, count(*) AS n_rows, min(scored_at) AS first_scored, max(scored_at) AS last_scored,
  count(*) FILTER (WHERE scored_at < last_ts - INTERVAL 2 HOUR) AS n_late,
  count(*) FILTER (WHERE label IN (0, 1) AND prediction = label)::DOUBLE
    / nullif(count(*) FILTER (WHERE label IN (0, 1)), 0) AS accuracy
FROM s GROUP BY run_id, model
"""
