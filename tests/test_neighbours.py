"""Neighbours against exact search, and planted wrong labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pixelsieve.operators.features import feature_set
from pixelsieve.operators.neighbours import packed, suspect_labels, unpacked
from pixelsieve.plans import feature_jobs
from pixelsieve.sources.tables import read_table
from tests.conftest import sf_dir


def recall(rows, vectors: dict) -> float:
    """The share of listed neighbours that exact search finds as well, ties with the tenth included."""
    origins = list(vectors)
    matrix = np.array([vectors[o] for o in origins], dtype=np.float64)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix = np.divide(matrix, length, out=np.zeros_like(matrix), where=length > 0)
    place, right, listed = {o: i for i, o in enumerate(origins)}, 0, 0
    for r in rows:
        alike = matrix @ matrix[place[r.origin]]
        alike[place[r.origin]] = -np.inf
        least = np.sort(alike)[::-1][min(10, len(origins) - 1) - 1]
        assert len(set(r.neighbours)) == len(r.neighbours) == min(10, len(origins) - 1) and r.origin not in r.neighbours
        right += sum(alike[place[o]] >= least - 1e-6 for o in r.neighbours)
        listed += len(r.neighbours)
    return right / listed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_features(spark, folder):
    rows = feature_jobs.suspect_labels(spark, sf_dir(folder)).collect()
    vectors = {r.origin: r.embedding for r in feature_set(read_table(spark, sf_dir(folder), "image_features")).collect()}
    assert {r.origin for r in rows} == set(vectors) and recall(rows, vectors) >= 0.9


def test_planted_labels_and_recall_of_a_large_index(spark):
    # Made-up embeddings for the test: 60 groups with one label each, some wrong ones, and one embedding under many origins.
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 1, (60, 24))
    rows = [(f"o{i}", int(i % 60 % 2), (centres[i % 60] + rng.normal(0, 0.4, 24)).astype(np.float32).tolist()) for i in range(3000)]
    planted = {f"o{i}" for i in range(0, 3000, 101)}
    rows = [(o, 1 - label if o in planted else label, v) for o, label, v in rows]
    rows += [(f"same{i}", 1, rows[0][2]) for i in range(400)] + [("zero", 0, [0.0] * 24)]
    table = spark.createDataFrame(rows, "origin string, label int, embedding array<float>")
    found = suspect_labels(table, cell_size=100, probes=12).collect()
    assert recall(found, {o: v for o, _, v in rows}) >= 0.9
    suspects = {r.origin for r in found if r.suspect and r.origin.startswith("o") and r.origin != "o0"}
    assert len(suspects & planted) >= 0.9 * (len(planted) - 1) and len(suspects - planted) <= 60


def test_embeddings_are_compressed_without_loss():
    # Made-up embeddings: a third of the values are zeros.
    values = np.random.default_rng(3).random((50, 1280)).astype(np.float32) * 3 - 1
    values[values < 0] = 0
    sent = packed(values)
    assert max(len(x) for x in sent.to_pylist()) < 0.8 * 4 * 1280
    assert np.array_equal(unpacked(pa.chunked_array([sent]), 1280), values)


def test_single_row_has_no_neighbours(spark):
    table = spark.createDataFrame([("a", 1, [1.0, 2.0])], "origin string, label int, embedding array<float>")
    assert [tuple(r) for r in suspect_labels(table).collect()] == [("a", 1, [], None, False)]
