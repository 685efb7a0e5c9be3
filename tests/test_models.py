"""Classifier jobs: accuracy floors, reproducible refits and exact save/load round trips."""

from __future__ import annotations

import pytest

from pixelsieve.operators import features as FT
from pixelsieve.operators import models as ML
from pixelsieve.plans import model_jobs as MJ
from pixelsieve.sources.tables import read_table
from tests.conftest import duck, sf_dir


@pytest.fixture(scope="module")
def feature_set(spark):
    return FT.feature_set(read_table(spark, sf_dir("sf0.1"), "image_features"))


def test_forest_report(spark):
    row = MJ.train_random_forest(spark, sf_dir("sf0.01")).first()
    n_train = duck(sf_dir("sf0.01")).sql(
        "SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY extracted_at DESC, "
        "(len(embedding) = 1280) DESC NULLS LAST) rn FROM image_features) "
        "WHERE rn = 1 AND len(embedding) = 1280 AND label IN (0, 1) AND split = 'train'").fetchall()[0][0]
    assert (row.n_trees, row.n_features, row.n_classes) == (100, 1280, 2)
    assert row.train_rows == n_train
    assert row.max_depth <= 15 and row.train_accuracy >= 0.85


def test_refit_with_fixed_order_is_identical(spark, feature_set):
    train = FT.split_by_column(feature_set, "train")
    test = FT.split_by_column(feature_set, "test")
    params = ML.ForestParams(num_trees=10)
    a = ML.score(ML.fit_random_forest(train, params), test).orderBy("origin").collect()
    b = ML.score(ML.fit_random_forest(train, params), test).orderBy("origin").collect()
    assert a == b


def test_forest_fitted_in_parts_votes_as_one(spark, feature_set, tmp_path, monkeypatch):
    monkeypatch.setattr(ML, "NODES_IN_PART", 100)
    train, test = (FT.split_by_column(feature_set, split) for split in ("train", "test"))
    forest = ML.fit_random_forest(train, ML.ForestParams(num_trees=10, max_depth=6))
    assert [part.getNumTrees for part in forest.parts] == [3, 3, 2, 2]
    assert len({part.toDebugString.split("Tree 0", 1)[1] for part in forest.parts}) == len(forest.parts)
    found = {r.origin: r for r in ML.score(forest, test).collect()}
    votes = {}
    for part in forest.parts:
        for r in ML.score(ML.Forest([part]), test).collect():
            votes[r.origin] = votes.get(r.origin, 0) + r.p_fake * part.getNumTrees / 10
    assert votes.keys() == found.keys() and all(abs(votes[k] - r.p_fake) < 1e-9 for k, r in found.items())
    ML.save_model(forest, f"{tmp_path}/parts")
    assert {r.origin: r for r in ML.score(ML.load_forest(f"{tmp_path}/parts"), test).collect()} == found
    forest.parts[0].write().save(f"{tmp_path}/single")
    assert ML.load_forest(f"{tmp_path}/single").getNumTrees == 3


def test_deep_forests_use_fewer_partitions_than_cores(spark, feature_set, monkeypatch):
    assert [p.num_trees for p in ML.forest_parts(ML.ForestParams(), 100_000)] == [25] * 4
    monkeypatch.setattr(ML, "NODES_IN_PART", 100)
    assert ML.forest_rows(feature_set, ML.ForestParams()).rdd.getNumPartitions() == max(2, -(-spark.sparkContext.defaultParallelism // ML.PARTS))


def test_training_rows_take_two_partitions_for_each_core_at_most(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    most = 2 * spark.sparkContext.defaultParallelism
    try:
        for configured in (most + 50, 1):
            spark.conf.set("spark.sql.shuffle.partitions", configured)
            rows = ML.stable_order(spark.range(1000).withColumnRenamed("id", "origin"))
            assert rows.rdd.getNumPartitions() == min(configured, most)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_scores_are_probabilities(spark):
    rows = MJ.score_with_model(spark, sf_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert 0 <= r.p_fake <= 1 and abs(r.p_real + r.p_fake - 1) < 1e-9
        assert r.prediction == (1.0 if r.p_fake > r.p_real else 0.0)
    assert sum(r.prediction == r.label for r in rows) / len(rows) >= 0.8


def test_save_load_predicts_identically(spark):
    rows = MJ.model_save_load(spark, sf_dir("sf0.01")).collect()
    assert rows
    assert all(r.prediction_before == r.prediction_after and r.p_fake_before == r.p_fake_after for r in rows)


@pytest.mark.parametrize("job", [MJ.train_evaluate_forest, MJ.train_evaluate_logistic])
def test_train_evaluate_writes_all_outputs(spark, tmp_path, job):
    out = f"file://{tmp_path}/run"
    row = job(spark, sf_dir("sf0.01"), out_dir=out).first()
    assert row.accuracy >= 0.8
    assert row.true_positive + row.true_negative + row.false_positive + row.false_negative == row.test_samples
    predictions = spark.read.parquet(f"{out}/predictions")
    assert predictions.count() == row.test_samples
    assert predictions.select("origin").distinct().count() == row.test_samples
    rejects = spark.read.parquet(f"{out}/rejects")
    total = read_table(spark, sf_dir("sf0.01"), "image_features").count()
    assert rejects.count() + row.train_samples + row.test_samples == total
    assert spark.read.parquet(f"{out}/metrics").count() == 1
    counts = {r.reject_reason: r.n_rows for r in spark.read.parquet(f"{out}/reject_counts").collect()}
    assert sum(counts.values()) == rejects.count()
    assert (tmp_path / "run" / "model" / "metadata").exists()


def test_logistic_report(spark):
    row = MJ.train_logistic_regression(spark, sf_dir("sf0.01")).first()
    assert row.n_coefficients == 1280 and row.train_accuracy >= 0.85


def test_weighted_metrics_match_published_cells(spark):
    from pixelsieve.functions import metrics as M
    cells = spark.createDataFrame([(8894, 8657, 1343, 1106, 20000)],
                                  "true_positive long, true_negative long, false_positive long, "
                                  "false_negative long, n_rows long")
    r = cells.select(M.accuracy().alias("a"), M.weighted_precision().alias("p"),
                     M.weighted_recall().alias("r"), M.weighted_f1().alias("f")).first()
    assert abs(r.a - 0.87755) < 1e-12
    assert abs(r.p - 0.8777621852) < 1e-9
    assert abs(r.r - 0.87755) < 1e-12
    assert abs(r.f - 0.8775328029) < 1e-9
    never = spark.createDataFrame([(0, 3, 0, 1, 4)], cells.schema).select(
        M.accuracy().alias("a"), M.weighted_precision().alias("p"), M.weighted_f1().alias("f")).first()
    assert (never.a, never.p) == (0.75, 0.5625) and abs(never.f - 0.6428571429) < 1e-9


def test_verify_stages_checks_a_saved_model(spark, tmp_path):
    from pixelsieve.plans import verification
    out = f"file://{tmp_path}/run"
    MJ.train_evaluate_logistic(spark, sf_dir("sf0.001"), out_dir=out)
    rows = {r.stage: r for r in verification.verify_stages(
        spark, sf_dir("sf0.001"), expected={"model": 1}, model_path=f"{out}/model").collect()}
    assert rows["model"].readable and rows["model"].n_rows == 1 and rows["model"].status == "ok"
    missing = {r.stage: r for r in verification.verify_stages(
        spark, sf_dir("sf0.001"), model_path=f"{out}/nothing").collect()}
    assert missing["model"].readable is False
