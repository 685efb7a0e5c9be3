"""Event-log folders read directly: per-file line numbers, torn tails, then the run summary."""

from __future__ import annotations

import json

import pytest

from pixelsieve.operators import eventlogs as EL
from pixelsieve.sources.eventlogs import read_event_logs


def _write_log(path, events, torn=False):
    lines = [json.dumps(e) for e in events]
    if torn:
        lines.append('{"Event":"SparkListenerTaskEnd","Stage ')
    path.write_text("\n".join(lines) + "\n")


def test_logs_read_from_files(spark, tmp_path):
    # Made-up event logs for the test: one finished application, one still in progress.
    start = {"Event": "SparkListenerApplicationStart", "App Name": "embed", "App ID": "app-1",
             "Timestamp": 1_000}
    task = {"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Stage Attempt ID": 0,
            "Task Info": {"Task ID": 1, "Executor ID": "1", "Launch Time": 1_100, "Finish Time": 1_400,
                          "Failed": False}}
    done = {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0,
            "Number of Tasks": 1, "Submission Time": 1_050, "Completion Time": 1_500}}
    end = {"Event": "SparkListenerApplicationEnd", "Timestamp": 2_000}
    many = [task] * 2000
    _write_log(tmp_path / "app-1", [start, *many, done, end])
    _write_log(tmp_path / "app-2.inprogress", [dict(start, **{"App ID": "app-2"}), task], torn=True)
    lines = read_event_logs(spark, str(tmp_path))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.log_path.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    assert sorted(n for n, _ in by_file["app-1"]) == list(range(1, 2004))
    assert dict(by_file["app-1"])[2003] == json.dumps(end)
    assert dict(by_file["app-2.inprogress"])[3].startswith('{"Event":"SparkListenerTaskEnd","Stage')
    summary = {r.app_id: r for r in EL.run_summary(lines).collect()}
    assert summary["app-1"].finished and summary["app-1"].duration_ms == 1_000
    assert summary["app-1"].n_tasks == 2000 and summary["app-1"].n_stages == 1
    unfinished = EL.unfinished_logs(lines).collect()
    assert [r.app_id for r in unfinished] == ["app-2"] and unfinished[0].last_line_valid is False
    assert unfinished[0].last_event == "SparkListenerTaskEnd"


def test_line_order_survives_many_splits(spark, tmp_path):
    # Made-up log for the test, read in splits far smaller than the file.
    events = [{"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Task Info": {"Task ID": k}} for k in range(3000)]
    _write_log(tmp_path / "app-9", events)
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "8k")
    try:
        lines = read_event_logs(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() >= 1
        rows = lines.select("line_no", "line").collect()
    finally:
        spark.conf.set(key, previous)
    assert all(json.loads(r.line)["Task Info"]["Task ID"] == r.line_no - 1 for r in rows)
    assert len(rows) == 3000


def test_rolled_compressed_logs_form_one_log(spark, tmp_path):
    import zstandard
    # Made-up rolled application log for the test, split over two zstd files plus a status file.
    app = tmp_path / "eventlog_v2_app-7"
    app.mkdir()
    events = [{"Event": "SparkListenerApplicationStart", "App Name": "train", "App ID": "app-7", "Timestamp": 10}]
    events += [{"Event": "SparkListenerTaskEnd", "Stage ID": 1, "Task Info": {"Task ID": k, "Failed": k == 3}}
               for k in range(500)]
    events += [{"Event": "SparkListenerApplicationEnd", "Timestamp": 90}]
    text = [json.dumps(e) for e in events]
    for n, chunk in ((1, text[:200]), (2, text[200:])):
        data = zstandard.ZstdCompressor().compress(("\n".join(chunk) + "\n").encode())
        (app / f"events_{n}_app-7.zstd").write_bytes(data)
    (app / "appstatus_app-7").write_bytes(b"")
    lines = read_event_logs(spark, str(tmp_path)).collect()
    assert {r.log_path for r in lines} == {str(app)}
    by_no = {r.line_no: r.line for r in lines}
    assert sorted(by_no) == list(range(1, 503)) and by_no[502] == text[-1] and by_no[201] == text[200]
    summary = EL.run_summary(read_event_logs(spark, str(tmp_path))).first()
    assert (summary.app_id, summary.n_tasks, summary.n_failed_tasks, summary.duration_ms) == ("app-7", 500, 1, 80)


@pytest.mark.parametrize("cut", ["truncated", "corrupted"])
def test_only_unfinished_compressed_logs_may_break_off(spark, tmp_path, cut):
    import zstandard
    # Made-up logs for the test, deliberately damaged after their first frame.
    text = [json.dumps({"Event": "SparkListenerTaskEnd", "Task Info": {"Task ID": k}}) for k in range(300)]
    whole = zstandard.ZstdCompressor().compress(("\n".join(text[:100]) + "\n").encode())
    second = zstandard.ZstdCompressor().compress(("\n".join(text[100:]) + "\n").encode())
    damaged = whole + (second[:len(second) // 2] if cut == "truncated" else b"\0" * 50)
    running, finished = tmp_path / "running", tmp_path / "finished"
    rolled = running / "eventlog_v2_app-2"
    for folder in (running, finished, rolled):
        folder.mkdir()
    (running / "app-1.zstd.inprogress").write_bytes(damaged)
    (rolled / "events_1_app-2.zstd").write_bytes(whole)
    (rolled / "events_2_app-2.zstd").write_bytes(damaged)
    (rolled / "appstatus_app-2.inprogress").write_bytes(b"")
    (finished / "app-3.zstd").write_bytes(damaged)

    lines = {}
    for r in read_event_logs(spark, str(running)).collect():
        lines.setdefault(r.log_path.rsplit("/", 1)[1], {})[r.line_no] = r.line
    assert [lines["app-1.zstd.inprogress"][k] for k in range(1, 101)] == text[:100]
    assert [lines["eventlog_v2_app-2"][k] for k in range(1, 201)] == text[:100] * 2
    with pytest.raises(Exception, match="app-3.zstd is damaged"):
        read_event_logs(spark, str(finished)).collect()


def test_brackets_in_a_log_folder_are_no_pattern(spark, tmp_path):
    folder = tmp_path / "logs [old]"
    folder.mkdir()
    _write_log(folder / "app-4", [{"Event": "SparkListenerApplicationEnd", "Timestamp": 1}])  # made up for the test
    assert read_event_logs(spark, str(folder)).count() == 1
