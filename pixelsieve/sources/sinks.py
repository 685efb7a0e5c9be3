"""Writers of stage outputs: each replaces earlier output and reads it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> None:
    """Snappy Parquet, replacing earlier output unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str,
                        schema: T.StructType | None = None,
                        partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return what a later job reads from the written table.

    The result's lineage starts at the written files, so a lost executor
    re-reads them instead of recomputing the producing job.
    """
    write_parquet(df, path, partition_by)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def stage_sink(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ("split",),
               schema: T.StructType | None = None) -> DataFrame:
    """Write a stage table partitioned by split (so split reads prune folders)."""
    return write_and_read_back(spark, df, path, schema, partition_by)
