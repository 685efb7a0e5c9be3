import random

import numpy as np
import pytest

from pixelsieve.llm import mixing
from pixelsieve.llm.mixing import mix_sources, settle


def targets_by_hand(sizes: dict, weights, most) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        total = sum(weight[s] for s in order if s not in capped) or 1
        targets = {s: most * sizes[s] if s in capped else rest * weight[s] / total for s in order}
        over = {s for s in order if s not in capped and targets[s] > most * sizes[s]}
        if not over:
            return targets
        capped |= over


def test_settle_keeps_words_and_expectation():
    rng = np.random.default_rng(0)
    sizes, start = rng.integers(1, 50, 9).astype(float), rng.random(9)
    total = np.zeros(9)
    for _ in range(4000):
        chances = start.copy()
        left = settle(sizes, chances, rng.random(9))
        assert chances @ sizes == pytest.approx(start @ sizes)
        assert all(c in (0, 1) for i, c in enumerate(chances) if i != left)
        total += chances
    assert np.abs(total / 4000 - start).max() < 0.05


@pytest.mark.parametrize("group", [4096, 7])
def test_mix_reaches_targets(spark, monkeypatch, group):
    """Made-up documents of few or many words; one source holds half of them, one has no words."""
    monkeypatch.setattr(mixing, "GROUP", group)
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 1, 5, 80]), rng.choice(["big"] * 5 + ["a", "b", "Z", "é", None]), "x") for i in range(900)]
    rows += [(1000, None, "void", "x"), (1001, " ", "void", "x"), (1002, "one two", "tiny", "x"), (1002, "one two", "tiny", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    result = mix_sources(table).collect()
    assert sorted(r.doc_id for r in result) == sorted(r[0] for r in rows)
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = targets_by_hand(sizes, (1, 2, 3), 3)
    taken = dict.fromkeys(sizes, 0)
    for r in result:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 80 for s in sizes)
    again = mix_sources(table.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
