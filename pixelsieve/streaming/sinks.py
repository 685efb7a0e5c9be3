"""Idempotent micro-batch sinks and readers of their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's folder: a replayed batch overwrites its own attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def per_batch_writer(outputs: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function writing each named output of a micro-batch idempotently."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, df in outputs(batch).items():
                write_batch(df, path, batch_id)
        finally:
            batch.unpersist()
    return run


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch outputs under ``path`` (the batch id column dropped).

    With a ``schema``, a path that does not exist yet gives an empty table; other read errors are raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The newest micro-batch output, for sinks that rewrite a whole result per batch."""
    df = spark.read.parquet(path)
    latest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == latest).drop("batch_id")
