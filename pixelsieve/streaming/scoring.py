"""Continuous scoring of arriving feature rows with a saved classifier.

The model is loaded once from its folder when the stream starts; each
micro-batch scores its usable rows (MLlib ships the model to executors) and
writes rows without a usable embedding to rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelsieve.operators.features import is_usable, n_values
from pixelsieve.operators.models import load_forest, score
from pixelsieve.schemas import FEATURES
from pixelsieve.streaming.sinks import per_batch_writer


def start_feature_scoring(spark: SparkSession, landing_path: str, model_path: str, predictions_path: str,
                          rejects_path: str, checkpoint: str, max_files_per_trigger: int = 1_000_000,
                          available_now: bool = True) -> StreamingQuery:
    model = load_forest(model_path)
    rows = (spark.readStream.schema(FEATURES).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d").option("recursiveFileLookup", "true").parquet(landing_path))

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        usable = batch.where(is_usable())
        scored = score(model, usable, keep=("origin", "extracted_at", "label")).select(
            "origin", "extracted_at", "label", "prediction", "p_fake")
        rejects = batch.where(~is_usable()).select(
            "origin", "extracted_at", "label", n_values().alias("n_values"),
            F.when(F.col("embedding").isNull(), "null_embedding").otherwise("wrong_length").alias("reason"))
        return {predictions_path: scored, rejects_path: rejects}

    writer = rows.writeStream.foreachBatch(per_batch_writer(outputs)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
