"""Spark event-log analysis: one JSON listener event per stored line.

Lines are parsed once into a VARIANT with ``try_parse_json`` (a torn or
invalid line becomes NULL and is ignored), then fields are extracted by path.
Everything is grouped by log file, so applications are processed in parallel
and no log is gathered whole in one place beyond its own aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"


def field(path: str, dtype: str) -> Column:
    """A field of the parsed event; ``path`` is a JSON path such as ``$['App ID']``."""
    return F.try_variant_get(F.col("event"), path, dtype)


def parse_events(lines: DataFrame) -> DataFrame:
    """(log_path, line_no, valid, event, kind) per stored line."""
    parsed = lines.select("log_path", "line_no", F.try_parse_json("line").alias("event"))
    return parsed.select("log_path", "line_no", F.col("event").isNotNull().alias("valid"), "event",
                         field("$.Event", "string").alias("kind"))


def ms_to_ts(c: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(c)


def run_summary(lines: DataFrame) -> DataFrame:
    """One row per log: application identity, times, and executor, stage and task counts."""
    ev = parse_events(lines).where(F.col("kind").isNotNull())
    k = F.col("kind")
    stage_id = field("$['Stage Info']['Stage ID']", "int")
    start_ts = field("$.Timestamp", "long")
    agg = ev.groupBy("log_path").agg(
        F.max_by(field("$['App ID']", "string"), F.when(k == APP_START, F.col("line_no"))).alias("app_id"),
        F.max_by(field("$['App Name']", "string"), F.when(k == APP_START, F.col("line_no"))).alias("app_name"),
        F.max_by(start_ts, F.when(k == APP_START, F.col("line_no"))).alias("start_ms"),
        F.max_by(start_ts, F.when(k == APP_END, F.col("line_no"))).alias("end_ms"),
        F.count(F.when(k == APP_END, 1)).alias("n_ends"),
        F.count(F.when(k == EXECUTOR_ADDED, 1)).alias("n_executors"),
        F.count_distinct(F.when(k == STAGE_COMPLETED, stage_id)).alias("n_stages"),
        F.count(F.when(k == STAGE_COMPLETED, 1)).alias("n_stage_attempts"),
        F.count(F.when(k == TASK_END, 1)).alias("n_tasks"),
        F.count(F.when((k == TASK_END) & F.coalesce(field("$['Task Info'].Failed", "boolean"), F.lit(False)), 1))
        .alias("n_failed_tasks"))
    all_logs = lines.select("log_path").distinct()
    out = all_logs.join(agg, "log_path", "left")
    finished = F.coalesce(F.col("n_ends"), F.lit(0)) > 0
    return out.select(
        "log_path", "app_id", "app_name", ms_to_ts(F.col("start_ms")).alias("start_time"),
        F.when(finished, ms_to_ts(F.col("end_ms"))).alias("end_time"),
        F.when(finished, F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        finished.alias("finished"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_executors", "n_stages", "n_stage_attempts", "n_tasks", "n_failed_tasks")])


def _task_ends(lines: DataFrame) -> DataFrame:
    ev = parse_events(lines).where(F.col("kind") == TASK_END)
    return ev.select(
        "log_path",
        field("$['Stage ID']", "int").alias("stage_id"),
        field("$['Stage Attempt ID']", "int").alias("attempt"),
        field("$['Task Info']['Task ID']", "long").alias("task_id"),
        field("$['Task Info']['Executor ID']", "string").alias("executor_id"),
        field("$['Task Info']['Launch Time']", "long").alias("launch_ms"),
        field("$['Task Info']['Finish Time']", "long").alias("finish_ms"),
        F.coalesce(field("$['Task Info'].Failed", "boolean"), F.lit(False)).alias("failed"))


def _stage_completions(lines: DataFrame) -> DataFrame:
    ev = parse_events(lines).where(F.col("kind") == STAGE_COMPLETED)
    return ev.select(
        "log_path",
        field("$['Stage Info']['Stage ID']", "int").alias("stage_id"),
        field("$['Stage Info']['Stage Attempt ID']", "int").alias("attempt"),
        field("$['Stage Info']['Submission Time']", "long").alias("submitted_ms"),
        field("$['Stage Info']['Completion Time']", "long").alias("completed_ms"),
        field("$['Stage Info']['Number of Tasks']", "int").alias("n_tasks"),
        field("$['Stage Info']['Failure Reason']", "string").isNotNull().alias("failed"))


def stage_durations(lines: DataFrame) -> DataFrame:
    """One row per completed stage attempt with its times, task count and ended tasks."""
    stages = _stage_completions(lines)
    ended = (_task_ends(lines).groupBy("log_path", "stage_id", "attempt")
             .agg(F.count(F.lit(1)).alias("tasks_ended")))
    out = stages.join(ended, ["log_path", "stage_id", "attempt"], "left")
    return out.select(
        "log_path", "stage_id", "attempt", ms_to_ts(F.col("submitted_ms")).alias("submitted"),
        ms_to_ts(F.col("completed_ms")).alias("completed"),
        (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"), "n_tasks", "failed",
        F.coalesce("tasks_ended", F.lit(0)).cast("long").alias("tasks_ended"))


def slowest_tasks(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest tasks per log (a per-task group limit precedes the shuffle)."""
    tasks = _task_ends(lines).withColumn("duration_ms", F.col("finish_ms") - F.col("launch_ms"))
    w = Window.partitionBy("log_path").orderBy(F.col("duration_ms").desc(), F.col("task_id").asc())
    ranked = tasks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("log_path", F.col("rank").cast("int").alias("rank"), "task_id", "stage_id",
                         "executor_id", "duration_ms", "failed")


def task_failures(lines: DataFrame) -> DataFrame:
    """Stages with failed tasks or more than one attempt, per log."""
    tasks = (_task_ends(lines).groupBy("log_path", "stage_id")
             .agg(F.count(F.when(F.col("failed"), 1)).alias("failed_tasks"),
                  F.count(F.lit(1)).alias("total_tasks")))
    attempts = _stage_completions(lines).groupBy("log_path", "stage_id").agg(
        F.count(F.lit(1)).alias("attempts"))
    both = tasks.join(attempts, ["log_path", "stage_id"], "full")
    failed = F.coalesce("failed_tasks", F.lit(0))
    total = F.coalesce("total_tasks", F.lit(0))
    att = F.coalesce("attempts", F.lit(0))
    return both.where((failed > 0) | (att > 1)).select(
        "log_path", "stage_id", failed.cast("long").alias("failed_tasks"),
        total.cast("long").alias("total_tasks"), att.cast("long").alias("attempts"),
        F.try_divide(failed.cast("double"), total.cast("double")).alias("failure_rate"))


def unfinished_logs(lines: DataFrame) -> DataFrame:
    """Logs without an application end, with progress and whether the last line parses."""
    ev = parse_events(lines)
    k = F.col("kind")
    agg = ev.groupBy("log_path").agg(
        F.count(F.when(k == APP_END, 1)).alias("n_ends"),
        F.max_by(field("$['App ID']", "string"), F.when(k == APP_START, F.col("line_no"))).alias("app_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by(F.col("valid"), F.col("line_no")).alias("last_line_valid"),
        F.count(F.when(k == STAGE_COMPLETED, 1)).alias("stages_completed"),
        F.max_by(k, F.when(F.col("valid"), F.col("line_no"))).alias("last_event"))
    return agg.where(F.col("n_ends") == 0).select(
        "log_path", "app_id", "n_lines", "last_line_valid", "stages_completed", "last_event")


def executor_load(lines: DataFrame) -> DataFrame:
    """Per log and executor: cores, tasks, busy milliseconds and share of the log's busy time."""
    ev = parse_events(lines)
    added = ev.where(F.col("kind") == EXECUTOR_ADDED).select(
        "log_path", field("$['Executor ID']", "string").alias("executor_id"),
        field("$['Executor Info']['Total Cores']", "int").alias("cores"))
    added = added.groupBy("log_path", "executor_id").agg(F.max("cores").alias("cores"))
    tasks = (_task_ends(lines).groupBy("log_path", "executor_id")
             .agg(F.count(F.lit(1)).alias("n_tasks"),
                  F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("busy_ms")))
    both = added.join(tasks, ["log_path", "executor_id"], "full").where(F.col("executor_id").isNotNull())
    busy = F.coalesce("busy_ms", F.lit(0)).cast("long")
    total = F.sum(busy).over(Window.partitionBy("log_path"))
    return both.select(
        "log_path", "executor_id", F.col("cores").cast("int").alias("cores"),
        F.coalesce("n_tasks", F.lit(0)).cast("long").alias("n_tasks"), busy.alias("busy_ms"),
        F.try_divide(busy.cast("double"), total.cast("double")).alias("share"))


def running_counts(changes: DataFrame, keys: list[str], slice_ms: int = 3_600_000) -> DataFrame:
    """How many intervals of each group run from each ``at`` on, and ``until`` when that holds.

    ``changes`` holds ``at`` (milliseconds) and ``change`` (1 at a start, -1 at an end).
    A group is worked on in slices of time, each with the number already running when it
    begins, so no task holds a whole busy log.
    """
    per_time = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")) \
        .withColumn("slice", F.floor(F.col("at") / slice_ms))
    in_order = Window.partitionBy(*keys).orderBy("slice")
    slices = per_time.groupBy(*keys, "slice").agg(F.sum("change").alias("total"), F.min("at").alias("begins")) \
        .select(*keys, "slice", (F.sum("total").over(in_order) - F.col("total")).alias("before"),
                F.lead("begins").over(in_order).alias("next_begins"))
    within = Window.partitionBy(*keys, "slice").orderBy("at")
    return per_time.join(slices, [*keys, "slice"]).select(
        *keys, "at", "change", (F.col("before") + F.sum("change").over(within)).alias("n"),
        F.coalesce(F.lead("at").over(within), F.col("next_begins")).alias("until"))


def starts_and_ends(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Two changes for each interval from ``launched`` up to ``finished``."""
    return intervals.select(*keys, F.inline(F.array(
        F.struct(F.col("launched").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("finished").alias("at"), F.lit(-1).alias("change")))))


def task_concurrency(lines: DataFrame) -> DataFrame:
    """Per log: the most tasks and executors at work at one instant, and the time with one and with two tasks or more."""
    tasks = parse_events(lines).where(F.col("kind") == TASK_END).select(
        "log_path", field("$['Task Info']['Executor ID']", "string").alias("executor_id"),
        field("$['Task Info']['Launch Time']", "long").alias("launched"),
        field("$['Task Info']['Finish Time']", "long").alias("finished"))
    ran = tasks.where("finished > launched")
    lasted = F.col("until") - F.col("at")
    busy = running_counts(starts_and_ends(ran, ["log_path"]), ["log_path"]).groupBy("log_path").agg(
        F.max("n").alias("peak_tasks"), F.sum(F.when(F.col("n") >= 1, lasted)).alias("busy_ms"),
        F.sum(F.when(F.col("n") >= 2, lasted)).alias("parallel_ms"))
    on_executor = ["log_path", "executor_id"]
    turns = running_counts(starts_and_ends(ran.where("executor_id is not null"), on_executor), on_executor).select(
        "log_path", "at", ((F.col("n") > 0).cast("int") - (F.col("n") > F.col("change")).cast("int")).alias("change"))
    executors = running_counts(turns, ["log_path"]).groupBy("log_path").agg(F.max("n").alias("peak_executors"))
    counts = tasks.groupBy("log_path").agg(F.count(F.lit(1)).alias("n_tasks"))
    found = lines.select("log_path").distinct()
    for part in (counts, busy, executors):
        found = found.join(part, "log_path", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
               for c in ("n_tasks", "peak_tasks", "peak_executors", "busy_ms", "parallel_ms")]
    return found.select("log_path", *numbers).withColumn(
        "parallel_share", F.try_divide(F.col("parallel_ms").cast("double"), F.col("busy_ms").cast("double")))
