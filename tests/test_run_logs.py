"""Event-log reports against their reference SQL, including torn last lines."""

from __future__ import annotations

import json

import pytest

from pixelsieve.operators import eventlogs as EL
from pixelsieve.plans import run_logs as RL
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (RL.run_summary, RL.RUN_SUMMARY_SQL),
    (RL.stage_durations, RL.STAGE_DURATIONS_SQL),
    (RL.slowest_tasks, RL.SLOWEST_TASKS_SQL),
    (RL.task_failures, RL.TASK_FAILURES_SQL),
    (RL.unfinished_logs, RL.UNFINISHED_LOGS_SQL),
    (RL.executor_load, RL.EXECUTOR_LOAD_SQL),
    (RL.task_concurrency, RL.TASK_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_torn_line_is_reported(spark):
    rows = RL.unfinished_logs(spark, sf_dir("sf0.1")).collect()
    assert rows and all(r.last_line_valid is False for r in rows if r.log_path.endswith(".inprogress"))


def test_concurrency_of_tasks_across_slices(spark):
    # Made-up task events for the test: one long task spans hours, a second executor joins late, one task never ran.
    def line(executor, launched, finished):
        return json.dumps({"Event": "SparkListenerTaskEnd", "Task Info": {
            "Executor ID": executor, "Launch Time": launched, "Finish Time": finished}})

    hour = 3_600_000
    lines = [line("1", 0, 5 * hour), line("1", 10, 20), line("2", 4 * hour, 4 * hour + 7), line("2", 50, 50), "{torn"]
    rows = [("a", n, text) for n, text in enumerate(lines)] + [("b", 0, "{}")]
    found = EL.task_concurrency(spark.createDataFrame(rows, "log_path string, line_no long, line string"))
    assert {r.log_path: tuple(r)[1:] for r in found.collect()} == {
        "a": (4, 2, 2, 5 * hour, 17, 17 / (5 * hour)), "b": (0, 0, 0, 0, 0, None)}
