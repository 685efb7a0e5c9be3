"""Streaming monitors on made-up arriving predictions, with a restart between arrivals."""

from __future__ import annotations

import datetime as dt

import pytest

from pixelsieve.schemas import SCORES
from pixelsieve.streaming import monitoring as MON
from pixelsieve.streaming.sinks import read_batches


def _rows():
    # Made-up predictions for the test: two runs, a late row, an unknown label and a repeated row.
    base = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(12):
        ts = base + dt.timedelta(minutes=20 * k)
        rows.append(("run-a", "random_forest", f"/c/test/FAKE/{k}.png", "test", k % 2, float(k % 3 == 0),
                     [0.3, 0.7], ts))
    rows.append(("run-a", "random_forest", "/c/test/REAL/late.png", "test", -1, 1.0, [0.1, 0.9],
                 base - dt.timedelta(hours=5)))
    rows.append(("run-b", "logistic_regression", "/c/test/REAL/b.png", "test", 0, 0.0, [0.8, 0.2],
                 base + dt.timedelta(hours=1, minutes=5)))
    return rows


def _land(spark, rows, path):
    spark.createDataFrame(rows, SCORES).coalesce(1).write.mode("overwrite").parquet(path)


def test_monitors_survive_restart_and_count_late_rows(spark, tmp_path):
    rows = _rows()
    first, second = rows[:7], rows[7:] + rows[:2]
    for starter, name in ((MON.start_fake_rate_windows, "windows"), (MON.start_run_progress, "progress")):
        landing, result = f"file://{tmp_path}/landing-{name}", f"file://{tmp_path}/{name}"
        for seq, arriving in enumerate((first, second)):
            _land(spark, arriving, f"{landing}/chunk-{seq}")
            query = starter(spark, landing, result, f"{result}-checkpoint")
            query.awaitTermination()

    windows = {(r.window_start.hour, r.model): (r.n_rows, r.n_fake, r.n_labelled, r.n_correct)
               for r in MON.read_fake_rate_windows(spark, f"file://{tmp_path}/windows").collect()}
    expected = {}
    for run, model, origin, split, label, pred, prob, ts in rows:
        key = (ts.hour, model)
        n, f, lab, c = expected.get(key, (0, 0, 0, 0))
        known = label in (0, 1)
        expected[key] = (n + 1, f + (pred == 1.0), lab + known, c + (known and pred == label))
    assert windows == expected

    progress = {r.run_id: r for r in MON.read_run_progress(spark, f"file://{tmp_path}/progress").collect()}
    a = progress["run-a"]
    last = max(r[7] for r in rows if r[0] == "run-a")
    assert a.n_rows == 13
    assert a.n_late == sum(1 for r in rows if r[0] == "run-a" and r[7] < last - dt.timedelta(hours=2))
    known = [r for r in rows if r[0] == "run-a" and r[4] in (0, 1)]
    assert abs(a.accuracy - sum(r[5] == r[4] for r in known) / len(known)) < 1e-12
    assert progress["run-b"].n_rows == 1 and progress["run-b"].n_late == 0


def test_only_a_missing_path_counts_as_an_empty_table(spark, tmp_path):
    assert read_batches(spark, f"file://{tmp_path}/none", SCORES).count() == 0
    # Two layouts under one path, made for the test: Spark cannot tell their partition columns.
    spark.range(1).write.parquet(f"file://{tmp_path}/mixed/batch_id=0")
    spark.range(1).write.parquet(f"file://{tmp_path}/mixed/other/day=1")
    with pytest.raises(Exception):
        read_batches(spark, f"file://{tmp_path}/mixed", SCORES).collect()
