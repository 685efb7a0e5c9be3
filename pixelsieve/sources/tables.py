"""Reading the stored stage tables with their declared schemas."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pixelsieve.schemas import METRICS, RUN_METRICS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it in another type."""


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema that the table's files carry; None for a table without any file."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def schema_faults(stored: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns that ``stored`` lacks or holds in another type, in words."""
    found = {f.name: f.dataType.simpleString() for f in stored.fields}
    return [f"{f.name} is {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
            for f in declared.fields if found.get(f.name) != f.dataType.simpleString()]


def read_stage(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a stage's output with its declared schema, after checking that the files hold it.

    Without the check, a missing column would read as NULL.
    """
    stored = stored_schema(spark, path)
    faults = schema_faults(stored, declared) if stored is not None else []
    if faults:
        raise SchemaMismatch(f"{path}: {'; '.join(faults)}")
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one stage table, checked against its declared schema when it has one."""
    declared = schema if schema is not None else TABLE_SCHEMAS.get(name)
    path = table_path(base_dir, name)
    return spark.read.parquet(path) if declared is None else read_stage(spark, path, declared)


@contextmanager
def cached_table(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` cached for repeated reads inside the block, released on exit.

    Spilling to disk (rather than memory only) lets a lost executor's blocks
    be recomputed from lineage without evicting other cached data.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def read_metrics(spark: SparkSession, path: str, per_run: bool = False) -> DataFrame:
    """Read a stored metrics table in full with its declared schema."""
    return read_stage(spark, path, RUN_METRICS if per_run else METRICS)
