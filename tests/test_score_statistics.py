"""Intervals against plain resampling, drift against exact distributions, and the exact split."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pixelsieve.operators.features import stratified_split
from pixelsieve.operators.intervals import metric_intervals
from pixelsieve.plans import feature_jobs, score_reports
from tests.conftest import assert_same_rows, duck, sf_dir


def plain_metrics(label, prediction):
    n, found = len(label), [float((label == prediction).mean()), 0.0, 0.0, 0.0]
    for k in (0, 1):
        labelled, predicted, both = (label == k).sum(), (prediction == k).sum(), ((label == k) & (prediction == k)).sum()
        if labelled:
            for i, x in enumerate((both / predicted if predicted else 0, both / labelled, 2 * both / (labelled + predicted)), 1):
                found[i] += labelled / n * x
    return found


def test_intervals_agree_with_redrawn_rows(spark):
    # Made-up predictions for the test: one good and one poor model, and one with a single row.
    rng = np.random.default_rng(4)
    rows, groups = [], {}
    for model, n, right in (("a", 300, 0.9), ("b", 80, 0.6), ("c", 1, 1.0)):
        label = (rng.random(n) < 0.3).astype(int)
        prediction = np.where(rng.random(n) < right, label, 1 - label)
        groups[model] = label, prediction
        rows += [("r", model, f"{model}{i}", int(x), float(y)) for i, (x, y) in enumerate(zip(label, prediction))]
    table = spark.createDataFrame(rows, "run_id string, model string, origin string, label int, prediction double")
    found = {(r.model, r.metric): r for r in metric_intervals(table).collect()}
    assert sorted(map(tuple, found.values())) == sorted(map(tuple, metric_intervals(table.repartition(7, "origin")).collect()))
    for model, (label, prediction) in groups.items():
        n = len(label)
        drawn = np.array([plain_metrics(label[at], prediction[at]) for at in (rng.integers(0, n, n) for _ in range(2000))])
        for i, metric in enumerate(("accuracy", "precision", "recall", "f1_score")):
            row, (low, high) = found[model, metric], np.quantile(drawn[:, i], [0.025, 0.975])
            slack = (high - low) / 5 + 4 / n
            assert row.n_test == n and abs(row.value - plain_metrics(label, prediction)[i]) < 1e-9
            assert abs(row.lower - low) <= slack and abs(row.upper - high) <= slack and 0 <= row.lower <= row.upper <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_interval_values_are_the_stored_metrics(spark, folder):
    base = sf_dir(folder)
    want = {(r.run_id, r.model): r.accuracy for r in score_reports.accuracy(spark, base).collect()}
    found = score_reports.metric_intervals(spark, base).where("metric = 'accuracy'").collect()
    assert {(r.run_id, r.model): pytest.approx(r.value) for r in found} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_within_its_error(spark, folder):
    con = duck(sf_dir(folder))
    scores = defaultdict(list)
    for day, model, p in con.sql("SELECT DISTINCT ON (run_id, model, origin) scored_at::DATE, model, probability[2] FROM image_scores "
                                 "WHERE split = 'test' AND probability[2] IS NOT NULL").fetchall():
        scores[model, day].append(p)
    found = score_reports.score_drift(spark, sf_dir(folder)).collect()
    assert {(r.model, r.day) for r in found} == set(scores) and len(found) == len(scores)
    for r in found:
        now = sorted(scores[r.model, r.day])
        then = sorted(p for k in range(1, 8) for p in scores.get((r.model, r.day - dt.timedelta(k)), []))
        assert (r.n_rows, r.n_before) == (len(now), len(then))
        low, high = bisect.bisect_left(now, r.median) + 1, bisect.bisect_right(now, r.median)
        assert low - max(1, len(now) / 100) <= -(-len(now) // 2) <= high + max(1, len(now) / 100)
        if not then:
            assert r.drift is None
            continue
        exact = max(abs(bisect.bisect_right(now, x) / len(now) - bisect.bisect_right(then, x) / len(then)) for x in now + then)
        assert abs(r.drift - exact) <= 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_matches_reference_sql(spark, folder):
    assert_same_rows(feature_jobs.stratified_split(spark, sf_dir(folder)), duck(sf_dir(folder)), feature_jobs.STRATIFIED_SPLIT_SQL)


def test_each_class_gives_its_share(spark):
    sizes = {0: 1, 1: 7, 2: 503, 3: 2000}
    rows = spark.createDataFrame([(f"{label}/{i}", label) for label, n in sizes.items() for i in range(n)], "origin string, label int")
    for percent in (0, 80, 100):
        found = {r.label: r["count"] for r in stratified_split(rows, percent=percent).where("split = 'train'").groupBy("label").count().collect()}
        assert found == {label: (n * percent + 50) // 100 for label, n in sizes.items() if (n * percent + 50) // 100}
