"""The keyed store: later rows win, and a corrected batch replaces the first attempt."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pixelsieve.operators.merge import KeyedStore

SCHEMA = "origin string, extracted_at timestamp, value int"
DAYS = [dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]


def _store(spark, path):
    return KeyedStore(spark, path, "origin", [F.col("extracted_at").desc()], spark.createDataFrame([], SCHEMA).schema)


def test_later_rows_win_and_batches_can_be_corrected(spark, tmp_path):
    store = _store(spark, f"file://{tmp_path}/store")
    values = lambda: {r.origin: r.value for r in store.read().collect()}
    merge = lambda rows, batch_id: store.merge(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert values() == {}
    merge([("a", DAYS[0], 1), ("b", DAYS[0], 1)], "b1")
    merge([("a", DAYS[2], 2), ("c", DAYS[1], 1)], "b2")
    merge([("a", DAYS[1], 9)], "b3")
    assert values() == {"a": 2, "b": 1, "c": 1}
    merge([("b", DAYS[3], 7), ("d", DAYS[0], 4)], "b1")
    assert values() == {"a": 2, "b": 7, "c": 1, "d": 4}


def test_unreadable_store_is_not_an_empty_one(spark, tmp_path):
    (tmp_path / "store" / "batch_id=b1").mkdir(parents=True)
    (tmp_path / "store" / "batch_id=b1" / "part-0.parquet").write_bytes(b"made-up damage")
    with pytest.raises(Exception):
        _store(spark, f"file://{tmp_path}/store").read().collect()
