"""Streaming ingestion and scoring on made-up arrivals, with a restart between them."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from pixelsieve.operators import models as ML
from pixelsieve.schemas import FEATURES
from pixelsieve.streaming import ingest as SI
from pixelsieve.streaming import scoring as SC
from pixelsieve.streaming.sinks import read_batches
from tests.test_file_sources import png


def _land_file(root, rel, data, t):
    path = root / rel
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    os.utime(path, (t, t))


def test_ingest_stream_restarts_without_gaps_or_repeats(spark, tmp_path):
    # Made-up uploads for the test: a late file (old time) arrives with the second wave.
    root = tmp_path / "landing"
    out = f"file://{tmp_path}/out"
    args = dict(landing_root=str(root), table_path=f"{out}/table", quarantine_path=f"{out}/quarantine",
                checkpoint=f"{out}/checkpoint", max_files_per_trigger=2)
    _land_file(root, "b-1/train/FAKE/1.png", png(1, 1, 3, [1, 2, 3]), 1_000_000)
    _land_file(root, "b-1/train/REAL/2.png", png(1, 1, 1, [5]), 1_000_100)
    _land_file(root, "b-1/test/FAKE/3.jpg", b"junk bytes", 1_000_200)
    SI.start_image_ingest(spark, **args).awaitTermination()
    _land_file(root, "b-1/test/REAL/4.png", png(1, 1, 4, [1, 2, 3, 4]), 1_000_300)
    _land_file(root, "b-1/test/REAL/late.png", png(1, 1, 3, [9, 9, 9]), 900_000)
    _land_file(root, "b-1/test/REAL/_hidden.png", png(1, 1, 3, [9, 9, 9]), 1_000_400)
    SI.start_image_ingest(spark, **args).awaitTermination()
    rows = {r.origin.rsplit("/landing/", 1)[1]: r for r in SI.read_ingested(spark, f"{out}/table").collect()}
    assert sorted(rows) == ["b-1/test/FAKE/3.jpg", "b-1/test/REAL/4.png", "b-1/test/REAL/late.png",
                            "b-1/train/FAKE/1.png", "b-1/train/REAL/2.png"]
    assert (rows["b-1/train/FAKE/1.png"].label, rows["b-1/train/FAKE/1.png"].split) == (1, "train")
    assert rows["b-1/test/FAKE/3.jpg"].mode == -1
    quarantine = [r.origin for r in read_batches(spark, f"{out}/quarantine").collect()]
    assert len(quarantine) == 1 and quarantine[0].endswith("3.jpg")


def test_ingest_stream_takes_many_small_files_at_once(spark, tmp_path):
    picture = png(1, 1, 3, [1, 2, 3])
    for i in range(1050):
        _land_file(tmp_path / "landing", f"b-1/train/FAKE/{i}.png", picture, 1_000_000 + i)
    out = f"{tmp_path}/out"
    SI.start_image_ingest(spark, str(tmp_path / "landing"), f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
    assert [x for x in os.listdir(f"{out}/table") if x.startswith("batch_id")] == ["batch_id=0"]
    assert SI.read_ingested(spark, f"{out}/table").select("origin").distinct().count() == 1050
    assert int(spark.conf.get(SI.LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism


def test_scoring_stream_scores_each_usable_row_once(spark, tmp_path):
    # Made-up features for the test: the label is the sign of the first value.
    rng = random.Random(3)
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

    def rows(n, start, short=False):
        out = []
        for k in range(start, start + n):
            vec = [rng.uniform(-1, 1) for _ in range(8 if short and k % 5 == 0 else 1280)]
            label = int(vec[0] > 0)
            out.append((f"/c/test/{'FAKE' if label else 'REAL'}/{k}.png", vec, label, "test",
                        t0 + dt.timedelta(minutes=k)))
        return out

    train = spark.createDataFrame(rows(120, 0), FEATURES)
    model = ML.fit_random_forest(train, ML.ForestParams(num_trees=20))
    out = f"file://{tmp_path}/scores"
    ML.save_model(model, f"{out}/model")
    landing = f"file://{tmp_path}/landing"
    args = dict(landing_path=landing, model_path=f"{out}/model", predictions_path=f"{out}/predictions",
                rejects_path=f"{out}/rejects", checkpoint=f"{out}/checkpoint")
    first, second = rows(30, 1000, short=True), rows(30, 2000, short=True)
    spark.createDataFrame(first, FEATURES).coalesce(1).write.parquet(f"{landing}/chunk-0")
    SC.start_feature_scoring(spark, **args).awaitTermination()
    spark.createDataFrame(second, FEATURES).coalesce(1).write.parquet(f"{landing}/chunk-1")
    SC.start_feature_scoring(spark, **args).awaitTermination()
    scored = read_batches(spark, f"{out}/predictions").collect()
    usable = [r for r in first + second if len(r[1]) == 1280]
    assert sorted(r.origin for r in scored) == sorted(r[0] for r in usable)
    assert all((r.prediction == 1.0) == (r.p_fake > 0.5) for r in scored)
    assert np.mean([r.prediction == r.label for r in scored]) >= 0.8
    rejects = read_batches(spark, f"{out}/rejects").where(F.col("reason") == "wrong_length").count()
    assert rejects == len(first) + len(second) - len(usable)
