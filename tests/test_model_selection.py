"""Choosing forests and networks, and classifying files with a saved detector."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from pixelsieve.operators import models
from pixelsieve.operators.inference import JoinedBackbones, OnnxBackbone, PooledProjectionBackbone
from pixelsieve.operators.models import ForestParams
from pixelsieve.operators.tuning import choose_forest
from pixelsieve.plans.detector import Detector, train_detector
from pixelsieve.plans.feature_extraction import extract_features
from pixelsieve.plans.model_selection import compare_networks, tune_forest
from pixelsieve.plans.upload_classification import classify_files
from pixelsieve.schemas import FEATURES, SCANNED_IMAGES
from tests.test_file_sources import png
from tests.test_onnx_backbone import pooling_model


def made_up_features(seed: int, n: int, split: str, flipped: bool = False) -> list[tuple]:
    """Made-up embeddings of noise, with slightly larger values for label 1."""
    import datetime as dt
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = i % 2
        values = rng.random(1280).astype(np.float32) + np.float32(0.15 * label)
        rows.append((f"/c/{split}/{i}", values.tolist(), 1 - label if flipped else label, split, dt.datetime(2026, 2, 1)))
    return rows


def test_tuning_ignores_test_rows(spark, tmp_path):
    results = []
    for flipped in (False, True):
        folder = f"{tmp_path}/{flipped}"
        rows = made_up_features(1, 150, "train") + made_up_features(2, 60, "test", flipped)
        spark.createDataFrame(rows, FEATURES).write.parquet(f"{folder}/image_features.parquet")
        results.append({(r.num_trees, r.max_depth): r for r in tune_forest(spark, folder, f"{folder}/forest").collect()})
    right, wrong = results
    assert {k: (r.cv_accuracy, r.chosen) for k, r in right.items()} == {k: (r.cv_accuracy, r.chosen) for k, r in wrong.items()}
    chosen = max(right, key=lambda k: (right[k].cv_accuracy, -k[0], -k[1]))
    assert [k for k, r in right.items() if r.chosen] == [chosen]
    assert right[chosen].test_accuracy == pytest.approx(1 - wrong[chosen].test_accuracy) and right[chosen].test_accuracy > 0.6
    assert all(r.test_accuracy is None for k, r in right.items() if k != chosen)


def test_ties_go_to_the_smaller_forest(spark):
    rows = [(f"o{i}", [float(i % 2), 0.0], i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "origin string, embedding array<float>, label int")
    choice = choose_forest(table, [(6, 3), (6, 2), (3, 3), (3, 2)], params=ForestParams(feature_subset_strategy="all"))
    assert choice.best == (3, 2) and set(choice.accuracies.values()) == {1.0} and len(choice.model.trees) == 3


def test_large_tables_are_searched_on_few_partitions(spark, monkeypatch):
    seen, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(models, "NODES_IN_PART", 1)
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, rows, *more: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows, *more))
    rng = np.random.default_rng(4)
    # Made-up embeddings: the first value tells the label, apart from every fifth row.
    rows = [(f"o{i}", [float(i % 2) if i % 5 else 0.5, *rng.random(3).tolist()], i % 2) for i in range(120)]
    choice = choose_forest(spark.createDataFrame(rows, "origin string, embedding array<float>, label int"), [(4, 2), (8, 3)])
    assert len(seen) >= 7 and max(seen) == 2
    assert all(0.75 <= x <= 1 for x in choice.accuracies.values()) and len(choice.model.trees) == choice.best[0]


def made_up_images(n: int, seed: int = 3) -> list[tuple]:
    """Made-up corpus: generated images are bright, photographs dark; one buffer is too short."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind, (low, high) = (("FAKE", (140, 255)), ("REAL", (0, 115)))[i % 2]
        split = "test" if i % 5 == 0 else "train"
        rows.append(((f"/c/{split}/{kind}/{i}.png", 8, 8, 3, 16, bytes(rng.randint(low, high) for _ in range(192))),))
    return rows + [(("/c/train/FAKE/short.png", 8, 8, 3, 16, b"123"),), (("/c/train/other.png", 8, 8, 3, 16, bytes(192)),)]


def test_networks_see_the_same_images(spark, tmp_path):
    images = spark.createDataFrame(made_up_images(60), SCANNED_IMAGES)
    (tmp_path / "pool.onnx").write_bytes(pooling_model())
    networks = {"exported": OnnxBackbone(str(tmp_path / "pool.onnx"), dim=3), "projection": PooledProjectionBackbone(dim=20)}
    found = {r.network: r for r in compare_networks(spark, images, networks, f"{tmp_path}/out").collect()}
    assert {k: (r.n_values, r.n_train, r.n_test) for k, r in found.items()} == {"exported": (3, 48, 12), "projection": (20, 48, 12)}
    assert all(r.accuracy >= 0.9 for r in found.values())
    features = {name: {r.origin: r.embedding for r in spark.read.parquet(f"{tmp_path}/out/{name}").collect()} for name in networks}
    assert features["exported"].keys() == features["projection"].keys() and {len(x) for x in features["exported"].values()} == {3}
    alone = JoinedBackbones((networks["projection"],)).load()(np.ones((2, 3, 224, 224), np.float32))
    assert np.array_equal(alone, networks["projection"].load()(np.ones((2, 3, 224, 224), np.float32)))


def test_exported_network_extracts_features(spark, tmp_path):
    (tmp_path / "pool.onnx").write_bytes(pooling_model())
    images = spark.createDataFrame(made_up_images(10), SCANNED_IMAGES)
    found = extract_features(spark, images, f"{tmp_path}/features", OnnxBackbone(str(tmp_path / "pool.onnx"), dim=3)).collect()
    assert len(found) == 11 and all(len(r.embedding) == 3 for r in found)


def test_saved_detector_classifies_later_batches(spark, tmp_path):
    train_detector(spark.createDataFrame(made_up_images(60), SCANNED_IMAGES), PooledProjectionBackbone(dim=32)).save(spark, f"{tmp_path}/detector")
    before = Detector.load(spark, f"{tmp_path}/detector").forest.toDebugString
    rng = random.Random(9)
    for batch in ("one", "two"):
        root = tmp_path / batch
        root.mkdir()
        bright, grey, clear = ([rng.randint(*span) for _ in range(n)] for span, n in (((150, 250), 75), ((0, 90), 99), ((0, 90), 256)))
        files = {"a.png": png(5, 5, 3, bright), "REAL.png": png(5, 5, 3, bright), "grey.png": png(9, 11, 1, grey), "clear.png": png(8, 8, 4, clear),
                 "_h.png": png(5, 5, 3, bright), "_e.png": b"", "empty.png": b"", "junk.png": b"no image"}
        for name, content in files.items():
            (root / name).write_bytes(content)
        listing = spark.createDataFrame([(str(root / name), len(content)) for name, content in [*files.items(), ("a.png", files["a.png"])]],
                                        "path string, length long")
        rows = classify_files(spark, f"{tmp_path}/detector", str(root), listing, f"{tmp_path}/out-{batch}").collect()
        found = {r.path.rsplit("/", 1)[1]: r for r in rows}
        assert len(rows) == len(files) and {k: r.reason for k, r in found.items() if r.reason} == {
            "_h.png": "hidden", "_e.png": "hidden", "empty.png": "empty", "junk.png": "undecodable"}
        assert {k: r.prediction for k, r in found.items() if not r.reason} == {"a.png": 1.0, "REAL.png": 1.0, "grey.png": 0.0, "clear.png": 0.0}
        assert found["a.png"].p_fake == found["REAL.png"].p_fake and all(r.p_fake is None for r in rows if r.reason)
        assert spark.read.parquet(f"{tmp_path}/out-{batch}/unclassified").count() == 4
    assert Detector.load(spark, f"{tmp_path}/detector").forest.toDebugString == before
