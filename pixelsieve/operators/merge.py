"""Keyed stores where a later row replaces an earlier one.

A store is a folder of batches. Merging writes only the batch, so it costs the
batch's size, not the store's; merging a batch id again replaces what it held
before. Reading takes the first row per key over all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from pixelsieve.operators.features import latest_per_key
from pixelsieve.sources.sinks import write_parquet


class KeyedStore:
    """A store of one row per ``key``, the first by ``order`` among all merged rows."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[Column], schema: T.StructType):
        self.spark, self.path, self.key, self.order, self.schema = spark, path.rstrip("/"), key, list(order), schema

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Add a batch, or replace the one that had this id."""
        write_parquet(batch.select(*[f.name for f in self.schema.fields]), f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """The store's current rows; a store without batches is empty, any other read error is raised."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        return latest_per_key(rows.select(*[f.name for f in self.schema.fields]), self.key, self.order)


def upsert_in_batches(spark: SparkSession, store_path: str, batches: Sequence[DataFrame], key: str,
                      order: Sequence[Column]) -> DataFrame:
    """Merge each batch in turn and read the store."""
    store = KeyedStore(spark, store_path, key, order, batches[0].schema)
    for k, batch in enumerate(batches):
        store.merge(batch, f"b{k:06d}")
    return store.read()
