"""Reports over the workload's Spark event logs (``run_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelsieve.operators import eventlogs as EL
from pixelsieve.sources.eventlogs import read_event_logs
from pixelsieve.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_log_lines")


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event log: application, start, end, duration, executors, stages and tasks."""
    return EL.run_summary(_lines(spark, base_dir))


def run_summary_of_log_folder(spark: SparkSession, log_folder: str) -> DataFrame:
    """The run summary read straight from a ``spark.eventLog.dir`` folder of uncompressed logs."""
    return EL.run_summary(read_event_logs(spark, log_folder))


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration, task count and failure of every stage attempt per application."""
    return EL.stage_durations(_lines(spark, base_dir))


def slowest_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten longest tasks of each application."""
    return EL.slowest_tasks(_lines(spark, base_dir))


def task_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed tasks and retried attempts per application and stage."""
    return EL.task_failures(_lines(spark, base_dir))


def unfinished_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications whose log never recorded an end, with progress and a torn-tail flag."""
    return EL.unfinished_logs(_lines(spark, base_dir))


def task_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tasks and executors of each application worked at the same time, and for how long."""
    return EL.task_concurrency(_lines(spark, base_dir))


def executor_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks, busy time and share of busy time per application and executor."""
    return EL.executor_load(_lines(spark, base_dir))


# Reference SQL (DuckDB) for the reports above.

_EVENTS = """
SELECT log_path, line_no, json_valid(line) AS valid,
  CASE WHEN json_valid(line) THEN line::JSON END AS j,
  CASE WHEN json_valid(line) THEN line::JSON ->> '$.Event' END AS kind
FROM run_log_lines
"""

RUN_SUMMARY_SQL = f"""
WITH e AS ({_EVENTS}),
a AS (
  SELECT log_path,
    arg_max(j ->> '$."App ID"', line_no) FILTER (WHERE kind = 'SparkListenerApplicationStart') AS app_id,
    arg_max(j ->> '$."App Name"', line_no) FILTER (WHERE kind = 'SparkListenerApplicationStart') AS app_name,
    arg_max((j ->> '$.Timestamp')::BIGINT, line_no) FILTER (WHERE kind = 'SparkListenerApplicationStart') AS s,
    arg_max((j ->> '$.Timestamp')::BIGINT, line_no) FILTER (WHERE kind = 'SparkListenerApplicationEnd') AS t,
    count(*) FILTER (WHERE kind = 'SparkListenerApplicationEnd') AS n_ends,
    count(*) FILTER (WHERE kind = 'SparkListenerExecutorAdded') AS n_executors,
    count(DISTINCT (j ->> '$."Stage Info"."Stage ID"')::INTEGER)
      FILTER (WHERE kind = 'SparkListenerStageCompleted') AS n_stages,
    count(*) FILTER (WHERE kind = 'SparkListenerStageCompleted') AS n_stage_attempts,
    count(*) FILTER (WHERE kind = 'SparkListenerTaskEnd') AS n_tasks,
    count(*) FILTER (WHERE kind = 'SparkListenerTaskEnd'
                     AND coalesce((j ->> '$."Task Info".Failed')::BOOLEAN, false)) AS n_failed_tasks
  FROM e GROUP BY log_path)
SELECT l.log_path, app_id, app_name, make_timestamptz(s * 1000) AS start_time,
  CASE WHEN n_ends > 0 THEN make_timestamptz(t * 1000) END AS end_time,
  CASE WHEN n_ends > 0 THEN t - s END AS duration_ms, coalesce(n_ends, 0) > 0 AS finished,
  coalesce(n_executors, 0) AS n_executors, coalesce(n_stages, 0) AS n_stages,
  coalesce(n_stage_attempts, 0) AS n_stage_attempts, coalesce(n_tasks, 0) AS n_tasks,
  coalesce(n_failed_tasks, 0) AS n_failed_tasks
FROM (SELECT DISTINCT log_path FROM run_log_lines) l LEFT JOIN a USING (log_path)
"""

_TASKS = f"""
SELECT log_path, (j ->> '$."Stage ID"')::INTEGER AS stage_id,
  (j ->> '$."Stage Attempt ID"')::INTEGER AS attempt,
  (j ->> '$."Task Info"."Task ID"')::BIGINT AS task_id,
  j ->> '$."Task Info"."Executor ID"' AS executor_id,
  (j ->> '$."Task Info"."Launch Time"')::BIGINT AS launch_ms,
  (j ->> '$."Task Info"."Finish Time"')::BIGINT AS finish_ms,
  coalesce((j ->> '$."Task Info".Failed')::BOOLEAN, false) AS failed
FROM ({_EVENTS}) WHERE kind = 'SparkListenerTaskEnd'
"""

_STAGES = f"""
SELECT log_path, (j ->> '$."Stage Info"."Stage ID"')::INTEGER AS stage_id,
  (j ->> '$."Stage Info"."Stage Attempt ID"')::INTEGER AS attempt,
  (j ->> '$."Stage Info"."Submission Time"')::BIGINT AS submitted_ms,
  (j ->> '$."Stage Info"."Completion Time"')::BIGINT AS completed_ms,
  (j ->> '$."Stage Info"."Number of Tasks"')::INTEGER AS n_tasks,
  (j -> '$."Stage Info"."Failure Reason"') IS NOT NULL
    AND json_type(j -> '$."Stage Info"."Failure Reason"') <> 'NULL' AS failed
FROM ({_EVENTS}) WHERE kind = 'SparkListenerStageCompleted'
"""

STAGE_DURATIONS_SQL = f"""
WITH s AS ({_STAGES}),
t AS (SELECT log_path, stage_id, attempt, count(*) AS tasks_ended FROM ({_TASKS}) GROUP BY ALL)
SELECT s.log_path, s.stage_id, s.attempt, make_timestamptz(submitted_ms * 1000) AS submitted,
  make_timestamptz(completed_ms * 1000) AS completed, completed_ms - submitted_ms AS duration_ms,
  n_tasks, failed, coalesce(tasks_ended, 0) AS tasks_ended
FROM s LEFT JOIN t USING (log_path, stage_id, attempt)
"""

SLOWEST_TASKS_SQL = f"""
SELECT log_path, rank::INTEGER AS rank, task_id, stage_id, executor_id, duration_ms, failed FROM (
  SELECT *, finish_ms - launch_ms AS duration_ms,
    row_number() OVER (PARTITION BY log_path ORDER BY finish_ms - launch_ms DESC, task_id ASC) AS rank
  FROM ({_TASKS}))
WHERE rank <= 10
"""

TASK_FAILURES_SQL = f"""
WITH t AS (SELECT log_path, stage_id, count(*) FILTER (WHERE failed) AS failed_tasks,
                  count(*) AS total_tasks FROM ({_TASKS}) GROUP BY ALL),
s AS (SELECT log_path, stage_id, count(*) AS attempts FROM ({_STAGES}) GROUP BY ALL),
b AS (SELECT log_path, stage_id, coalesce(failed_tasks, 0) AS failed_tasks,
             coalesce(total_tasks, 0) AS total_tasks, coalesce(attempts, 0) AS attempts
      FROM t FULL JOIN s USING (log_path, stage_id))
SELECT log_path, stage_id, failed_tasks, total_tasks, attempts,
  failed_tasks::DOUBLE / nullif(total_tasks, 0) AS failure_rate
FROM b WHERE failed_tasks > 0 OR attempts > 1
"""

UNFINISHED_LOGS_SQL = f"""
WITH e AS ({_EVENTS})
SELECT log_path,
  arg_max(j ->> '$."App ID"', line_no) FILTER (WHERE kind = 'SparkListenerApplicationStart') AS app_id,
  count(*) AS n_lines, arg_max(valid, line_no) AS last_line_valid,
  count(*) FILTER (WHERE kind = 'SparkListenerStageCompleted') AS stages_completed,
  arg_max(kind, line_no) FILTER (WHERE valid) AS last_event
FROM e GROUP BY log_path
HAVING count(*) FILTER (WHERE kind = 'SparkListenerApplicationEnd') = 0
"""

EXECUTOR_LOAD_SQL = f"""
WITH a AS (
  SELECT log_path, j ->> '$."Executor ID"' AS executor_id,
    max((j ->> '$."Executor Info"."Total Cores"')::INTEGER) AS cores
  FROM ({_EVENTS}) WHERE kind = 'SparkListenerExecutorAdded' GROUP BY ALL),
t AS (SELECT log_path, executor_id, count(*) AS n_tasks, sum(finish_ms - launch_ms) AS busy_ms
      FROM ({_TASKS}) GROUP BY ALL),
b AS (SELECT log_path, executor_id, cores, coalesce(n_tasks, 0) AS n_tasks,
             coalesce(busy_ms, 0)::BIGINT AS busy_ms
      FROM a FULL JOIN t USING (log_path, executor_id) WHERE executor_id IS NOT NULL)
SELECT log_path, executor_id, cores, n_tasks, busy_ms,
  busy_ms::DOUBLE / nullif(sum(busy_ms) OVER (PARTITION BY log_path), 0) AS share
FROM b
"""

TASK_CONCURRENCY_SQL = f"""
WITH t AS ({_TASKS}),
r AS (SELECT * FROM t WHERE finish_ms > launch_ms),
i AS (SELECT log_path, moment, lead(moment) OVER (PARTITION BY log_path ORDER BY moment) - moment AS ms
      FROM (SELECT log_path, launch_ms AS moment FROM r UNION SELECT log_path, finish_ms FROM r)),
c AS (SELECT i.log_path, i.moment, ms, count(*) AS n, count(DISTINCT executor_id) AS e
      FROM i JOIN r ON i.log_path = r.log_path AND r.launch_ms <= i.moment AND i.moment < r.finish_ms GROUP BY ALL),
p AS (SELECT log_path, max(n) AS peak_tasks, max(e) AS peak_executors, sum(ms) AS busy_ms,
             sum(ms) FILTER (WHERE n >= 2) AS parallel_ms FROM c GROUP BY ALL)
SELECT log_path, coalesce(n_tasks, 0) AS n_tasks, coalesce(peak_tasks, 0) AS peak_tasks,
  coalesce(peak_executors, 0) AS peak_executors, coalesce(busy_ms, 0)::BIGINT AS busy_ms,
  coalesce(parallel_ms, 0)::BIGINT AS parallel_ms, coalesce(parallel_ms, 0)::DOUBLE / busy_ms AS parallel_share
FROM (SELECT DISTINCT log_path FROM run_log_lines)
LEFT JOIN (SELECT log_path, count(*) AS n_tasks FROM t GROUP BY ALL) USING (log_path) LEFT JOIN p USING (log_path)
"""
