"""A run holding a third of all rows is spread over many tasks and still counted exactly."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from pixelsieve.operators import evaluation as E


def _scores(spark, n=30_000):
    # Made-up predictions for the test: run-hot holds a third of the rows, the rest spread over 50 runs.
    ids = spark.range(n)
    run = F.when(F.col("id") % 3 == 0, F.lit("run-hot")).otherwise(
        F.concat(F.lit("run-"), (F.col("id") % 50).cast("string")))
    p = (F.col("id") * 7919 % 1000) / 1000.0
    label = (F.col("id") % 2).cast("int")
    return ids.select(run.alias("run_id"), F.lit("random_forest").alias("model"),
                      F.concat(F.lit("/c/test/x/"), F.col("id").cast("string")).alias("origin"),
                      F.lit("test").alias("split"), label.alias("label"),
                      (p > 0.5).cast("double").alias("prediction"), F.array(1 - p, p).alias("probability"),
                      F.lit(None).cast("timestamp").alias("scored_at"))


def test_hot_run_spans_many_slices_and_auc_is_exact(spark):
    scored = E.scored_set(_scores(spark))
    hot = scored.where(F.col("run_id") == "run-hot")
    assert hot.select(F.floor(F.col("p_fake") * 16)).distinct().count() > 1
    got = {r.run_id: r.auc for r in E.roc_auc(scored, slices=16).collect()}
    rows = hot.select("label", "p_fake").collect()
    pos = sorted(r.p_fake for r in rows if r.label == 1)
    neg = sorted(r.p_fake for r in rows if r.label == 0)
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    assert abs(got["run-hot"] - wins / (len(pos) * len(neg))) < 1e-12


def test_hot_run_metrics_are_exact(spark):
    scored = E.scored_set(_scores(spark).unionByName(_scores(spark)))
    got = {r.run_id: r for r in E.outcome_counts(scored).collect()}
    hot = got["run-hot"]
    assert hot.true_positive + hot.true_negative + hot.false_positive + hot.false_negative == 10_000


def test_hot_placeholder_picture_is_counted_exactly(spark):
    from pixelsieve.operators import audit as A
    # Made-up corpus for the test: a third of the rows carry one placeholder picture.
    n = 9_000
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    data = F.when(hot, F.lit(bytes(12))).otherwise(F.unhex(F.lpad(F.hex(F.col("id")), 24, "0")))
    split = F.when(F.col("id") % 2 == 0, "train").otherwise("test")
    origin = F.concat(F.lit("/c/"), split, F.lit("/FAKE/"), F.col("id").cast("string"), F.lit(".png"))
    images = ids.select(F.struct(origin.alias("origin"), F.lit(2).alias("height"), F.lit(2).alias("width"),
                                 F.lit(3).alias("nChannels"), F.lit(16).alias("mode"), data.alias("data"))
                        .alias("image"))
    rows = A.repeated_content_audit(images).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.n_rows, r.n_origins, r.cross_split) == (n // 3, n // 3, True)
    assert r.n_train + r.n_test == n // 3
