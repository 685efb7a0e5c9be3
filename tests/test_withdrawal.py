"""Withdrawing an upload batch: against SQL over the stored tables, and twice on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pixelsieve.plans import withdrawal as W
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, folder):
    base = sf_dir(folder)
    assert_same_rows(W.withdraw_batch(spark, base), duck(base), W.WITHDRAW_BATCH_SQL)


def test_only_images_of_the_batch_go_and_a_second_time_changes_nothing(spark, tmp_path):
    # Made-up uploads for the test: b also came with another batch, and batch-70 only looks like batch-7.
    uploads = spark.createDataFrame([("/u/batch-7/1", "/train/a"), ("/u/batch-7/2", "/test/b"), ("/u/batch-8/2", "/test/b"),
                                     ("/u/batch-70/3", "/test/c"), ("/u/batch-7/4", None)], "upload_path string, origin string")
    rows = spark.createDataFrame([("/train/a", 1), ("/train/a", 1), ("/test/b", 2), ("/test/c", 3), ("/test/c", 3), (None, 4)],
                                 "origin string, value int")
    gone = W.only_delivered_by(uploads, "batch-7")
    first = W.withdraw(spark, rows, F.col("origin"), gone, f"file://{tmp_path}/first")
    assert sorted(map(tuple, first.collect())) == [("test", 4, 0, 4, 0), ("train", 2, 2, 0, 1)]
    kept = spark.read.parquet(f"file://{tmp_path}/first")
    assert sorted(r.value for r in kept.collect()) == [2, 3, 3, 4]
    again = W.withdraw(spark, kept, F.col("origin"), gone, f"file://{tmp_path}/again")
    assert list(map(tuple, again.collect())) == [("test", 4, 0, 4, 0)]
