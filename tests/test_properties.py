"""Property tests: column rules against plain-Python versions of their definitions."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators import evaluation as E
from pixelsieve.operators.features import hash_unit

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

segments = st.sampled_from(["train", "test", "Train", "val", "FAKE", "REAL", "fake", "x", "batch-1", "a b"])
paths = st.one_of(st.none(), st.lists(segments, min_size=0, max_size=6).map(lambda s: "/" + "/".join(s) + "/f.png"))


@SETTINGS
@given(st.lists(paths, min_size=1, max_size=20))
def test_path_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = df.select(split_from_path("p").alias("s"), label_from_path("p").alias("l")).collect()
    for v, r in zip(values, got):
        assert r.s == ("train" if v is not None and "/train/" in v else "test")
        assert r.l == (1 if v and "/FAKE/" in v else 0 if v and "/REAL/" in v else -1)


cells = st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 1.0])), min_size=1, max_size=60)


def _weighted(pairs):
    n = len(pairs)
    out = {"accuracy": sum(a == b for a, b in pairs) / n, "p": 0.0, "r": 0.0, "f": 0.0}
    for k in (0, 1):
        nk = sum(a == k for a, _ in pairs)
        mk = sum(b == k for _, b in pairs)
        tk = sum(a == k and b == k for a, b in pairs)
        out["p"] += nk / n * (tk / mk if mk else 0.0)
        out["r"] += nk / n * (tk / nk if nk else 0.0)
        out["f"] += nk / n * (2 * tk / (nk + mk) if nk + mk else 0.0)
    return out


@SETTINGS
@given(cells)
def test_weighted_metrics(spark, pairs):
    rows = [("r", "m", f"/o/{i}", "test", a, b, [1 - b, b], None) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "run_id string, model string, origin string, split string, label int, "
                                     "prediction double, probability array<double>, scored_at timestamp")
    got = E.holdout_quality_report(E.scored_set(df)).first()
    want = _weighted(pairs)
    assert abs(got.accuracy - want["accuracy"]) < 1e-12
    assert abs(got.weighted_precision - want["p"]) < 1e-12
    assert abs(got.weighted_recall - want["r"]) < 1e-12
    assert abs(got.weighted_f1 - want["f"]) < 1e-12
    assert abs(got.weighted_recall - got.accuracy) < 1e-12


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=20), st.integers(0, 1000))
def test_hash_unit(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.u for r in df.select(hash_unit(df.k, seed).alias("u")).collect()]
    for k, u in zip(keys, got):
        h = int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16)
        assert u == h / 2 ** 32


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])),
                min_size=2, max_size=80), st.integers(1, 9))
def test_auc_across_slices(spark, pairs, slices):
    rows = [("r", "m", f"/o/{i}", "test", a, 0.0, [1 - p, p], None) for i, (a, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "run_id string, model string, origin string, split string, label int, "
                                     "prediction double, probability array<double>, scored_at timestamp")
    got = E.roc_auc(E.scored_set(df), slices=slices).first()
    pos = [p for a, p in pairs if a == 1]
    neg = [p for a, p in pairs if a == 0]
    assert (got.n_fake, got.n_real) == (len(pos), len(neg))
    if pos and neg:
        wins = sum(1.0 if q < p else 0.5 if q == p else 0.0 for p in pos for q in neg)
        assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12
    else:
        assert got.auc is None
