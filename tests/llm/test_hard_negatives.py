import math

import numpy as np
from pyspark.sql import functions as F

from pixelsieve.llm import hard_negatives
from pixelsieve.llm.hard_negatives import mine_hard_negatives


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items()
                        if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(s, j) for s, j, other in scores if other != label and -80 * positive <= -100 * s <= -100 * positive]
            found += [(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(inside[:5], 1)]
    return sorted(found)


def made_up_rows(seed: int, width: int) -> list[tuple]:
    """Random vectors of few labels, a group of equal ones, and rows that cannot take part."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(0, 0.2, width).tolist(), int(rng.integers(0, 3))) for i in range(600)]
    rows[40:80] = [(i, rows[0][1], int(i % 2)) for i in range(40, 80)]
    rows[100:106] = [(100, None, 1), (101, [float("nan")] * width, 1), (102, [None] * width, 1), (103, [float("inf")] * width, 1),
                     (104, [0.1] * width, None), (105, [], 1)]
    return rows + [(-20, [0.0] * width, 1), (1000, [0.5] * 3, 1), (1001, [0.4] * 3, 1), (1002, [0.4] * 3, 2)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    for seed, width in ((0, 64), (1, 70)):
        rows = made_up_rows(seed, width)
        table = spark.createDataFrame([*((*r, 1) for r in rows), (*rows[3], 1), (None, [1.0], 1, 1)],
                                      "vec_id long, embedding array<double>, label int, rank int").repartition(3)
        found = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect())
        assert found == brute_force(rows, 20)


def test_intervals_hold_the_score_and_are_narrow():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.normal(0, 0.125, (400, 64)))
    codes = hard_negatives.encode(vectors)
    spans = []
    for i in range(20):
        low, high = hard_negatives.score_bounds(codes, i, codes, 64)
        scores = vectors @ vectors[i]
        assert (low <= scores).all() and (scores <= high).all()
        spans.append((high - low).mean() / (vectors[i] ** 2).sum())
    assert np.mean(spans) < 0.35


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect() == []
