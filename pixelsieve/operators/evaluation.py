"""Evaluation of stored predictions: confusion cells, metrics and reports.

Every report starts from the *scored set*: prediction rows restricted to a
split and to known labels, with repeated rows counted once. Repeats are exact
copies keyed by (run_id, model, origin), so de-duplication shuffles on that
triple; hashing on the origin spreads even a run that holds a large share of
all rows over every task. Per-group metrics are then one partial-plus-final
aggregation of four counters, so the hot group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.functions import metrics as M
from pixelsieve.functions.paths import class_name

GROUP = ("run_id", "model")
SCORE_KEY = ("run_id", "model", "origin")


def distinct_scores(scores: DataFrame, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """Count each repeated prediction row once (repeats are identical).

    The probability array is split into two doubles first, so the
    de-duplication is a hash aggregate with map-side combining rather than a
    sort-based one.
    """
    if "probability" in scores.columns:
        probs = F.col("probability")
        scores = scores.withColumn("p_real", probs[0]).withColumn("p_fake", probs[1]).drop("probability")
    return scores.dropDuplicates(list(key))


def scored_set(scores: DataFrame, split: str | None = "test",
               known_labels: bool = True) -> DataFrame:
    """Prediction rows of one split with labels 0 or 1, repeats removed.

    Filters are applied before de-duplication so they reach the Parquet scan.
    """
    rows = scores
    if split is not None:
        rows = rows.where(F.col("split") == split)
    if known_labels:
        rows = rows.where(F.col("label").isin(0, 1))
    return distinct_scores(rows)


def outcome_cells(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """tp, tn, fp, fn and n_rows per group in one aggregation."""
    return scored.groupBy(*group).agg(*M.cell_aggregates())


def with_weighted_metrics(cells: DataFrame) -> DataFrame:
    """Add accuracy and the three class-weighted metrics to a table of cells."""
    return (cells
            .withColumn("accuracy", M.accuracy())
            .withColumn("weighted_precision", M.weighted_precision())
            .withColumn("weighted_recall", M.weighted_recall())
            .withColumn("weighted_f1", M.weighted_f1()))


def confusion_matrix(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Long-form matrix: one row per occurring (label, prediction) cell."""
    return (scored.groupBy(*group, "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def outcome_counts(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """The four confusion cells per group, with correct and wrong totals."""
    cells = outcome_cells(scored, group)
    return cells.select(
        *group, "true_positive", "true_negative", "false_positive", "false_negative",
        (F.col("true_positive") + F.col("true_negative")).alias("correct"),
        (F.col("false_positive") + F.col("false_negative")).alias("wrong"))


def accuracy(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """n_rows and the share of rows whose prediction equals the label, per group."""
    return outcome_cells(scored, group).select(*group, "n_rows", M.accuracy().alias("accuracy"))


def weighted_precision(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Σ_k (n_k/N)·tp_k/m_k per group (0 for a class never predicted)."""
    return outcome_cells(scored, group).select(
        *group, M.weighted_precision().alias("weighted_precision"))


def weighted_recall(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Σ_k (n_k/N)·tp_k/n_k per group; equal to accuracy."""
    return outcome_cells(scored, group).select(
        *group, M.weighted_recall().alias("weighted_recall"))


def weighted_f1(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Σ_k (n_k/N)·2·tp_k/(n_k + m_k) per group."""
    return outcome_cells(scored, group).select(*group, M.weighted_f1().alias("weighted_f1"))


def per_class_metrics(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Precision, recall, F1 and support of FAKE and REAL separately.

    Both class rows come from the per-group cells (a handful of rows), so the
    predictions themselves are aggregated once and never exploded.
    """
    cells = outcome_cells(scored, group)
    per_class = F.explode(F.array(
        F.struct(F.lit(1).alias("label"),
                 (F.col("true_positive") + F.col("false_negative")).alias("support"),
                 (F.col("true_positive") + F.col("false_positive")).alias("predicted"),
                 F.col("true_positive").alias("tp")),
        F.struct(F.lit(0).alias("label"),
                 (F.col("true_negative") + F.col("false_positive")).alias("support"),
                 (F.col("true_negative") + F.col("false_negative")).alias("predicted"),
                 F.col("true_negative").alias("tp")),
    )).alias("c")
    rows = cells.select(*group, per_class).select(*group, "c.*")
    def div(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    return (rows.where((F.col("support") + F.col("predicted")) > 0)
            .select(*group, F.col("label").cast("int").alias("label"),
                    class_name("label").alias("class_name"),
                    F.col("support").cast("long").alias("support"),
                    F.col("predicted").cast("long").alias("predicted"),
                    div(F.col("tp"), F.col("predicted")).alias("precision"),
                    div(F.col("tp"), F.col("support")).alias("recall"),
                    div(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1")))


def compare_models(scored: DataFrame) -> DataFrame:
    """Side-by-side metrics of a run's models, ranked by accuracy."""
    m = with_weighted_metrics(outcome_cells(scored))
    run = Window.partitionBy("run_id")
    return m.select(
        "run_id", "model", F.col("n_rows").alias("n_test"), "accuracy",
        "weighted_precision", "weighted_recall", "weighted_f1",
        F.rank().over(run.orderBy(F.col("accuracy").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(run).cast("int").alias("n_models"),
        (F.max("accuracy").over(run) - F.col("accuracy")).alias("gap_to_best"))


def accuracy_verdict(scored: DataFrame) -> DataFrame:
    """Accuracy per run and model with its grade."""
    return accuracy(scored).select(*GROUP, "accuracy", M.verdict("accuracy").alias("verdict"))


def holdout_quality_report(scored: DataFrame) -> DataFrame:
    """Weighted metrics, FAKE precision and recall, and the verdict per run and model."""
    m = with_weighted_metrics(outcome_cells(scored))
    return m.select(
        *GROUP, F.col("n_rows").alias("n_test"), "accuracy", "weighted_precision",
        "weighted_recall", "weighted_f1", M.fake_precision().alias("fake_precision"),
        M.fake_recall().alias("fake_recall"), M.verdict("accuracy").alias("verdict"))


def format_metrics(scored: DataFrame) -> DataFrame:
    """Headline metrics as text (4 decimals) and percentages (2 decimals)."""
    m = with_weighted_metrics(outcome_cells(scored))
    long = m.select(*GROUP, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("precision").alias("metric"), F.col("weighted_precision").alias("value")),
        F.struct(F.lit("recall").alias("metric"), F.col("weighted_recall").alias("value")),
        F.struct(F.lit("f1_score").alias("metric"), F.col("weighted_f1").alias("value")),
    )).alias("m")).select(*GROUP, "m.metric", "m.value")
    return long.select(
        *GROUP, "metric", "value",
        M.fixed_text(F.col("value"), 4).alias("text"),
        F.concat(M.fixed_text(F.col("value") * 100, 2), F.lit("%")).alias("percent"))


def generalization_gap(known: DataFrame) -> DataFrame:
    """Train versus test accuracy for groups that scored both splits."""
    cells = known.groupBy(*GROUP).agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when((F.col("split") == "train") & (F.col("prediction") == F.col("label")), 1))
        .alias("train_correct"),
        F.count(F.when((F.col("split") == "test") & (F.col("prediction") == F.col("label")), 1))
        .alias("test_correct"))
    both = cells.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
    return both.select(
        *GROUP, "train_rows", "test_rows",
        (F.col("train_correct") / F.col("train_rows")).alias("train_accuracy"),
        (F.col("test_correct") / F.col("test_rows")).alias("test_accuracy"),
        (F.col("train_correct") / F.col("train_rows")
         - F.col("test_correct") / F.col("test_rows")).alias("gap"))


def confident_errors(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` wrong predictions made with the highest confidence per group.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``n`` rows per group and task are exchanged.
    """
    wrong = scored.where(F.col("prediction") != F.col("label")).select(
        *GROUP, "origin", "label", "prediction",
        F.when(F.col("prediction") == 1, F.col("p_fake")).otherwise(F.col("p_real")).alias("confidence"))
    w = Window.partitionBy(*GROUP).orderBy(F.col("confidence").desc(), F.col("origin").asc())
    ranked = wrong.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*GROUP, F.col("rank").cast("int").alias("rank"), "origin", "label",
                         "prediction", "confidence")


def score_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of P(FAKE) in equal bins per model and true label (runs pooled)."""
    p = F.col("p_fake")
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    counts = scored.select("model", "label", b.alias("bin")).groupBy("model", "label", "bin") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("model", "label")
    return counts.select("model", "label", "bin", "n_rows",
                         (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"))


def run_to_run_changes(scored: DataFrame) -> DataFrame:
    """Each model's accuracy per run in run order, with the change from the previous run."""
    per_run = scored.groupBy(*GROUP).agg(
        F.min("scored_at").alias("run_time"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"))
    per_run = per_run.withColumn("accuracy", F.col("correct") / F.col("n"))
    w = Window.partitionBy("model").orderBy("run_time", "run_id")
    prev = F.lag("accuracy").over(w)
    return per_run.select(
        *GROUP, "run_time", F.row_number().over(w).cast("int").alias("seq"), "accuracy",
        prev.alias("previous_accuracy"), (F.col("accuracy") - prev).alias("change"))


def utc_day(ts: str = "scored_at"):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def daily_quality_trend(scored: DataFrame) -> DataFrame:
    """Per UTC day and model: rows, accuracy, predicted and true FAKE shares."""
    return scored.groupBy(utc_day().alias("day"), "model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("prediction") == 1).cast("double")).alias("fake_rate"),
        F.avg((F.col("label") == 1).cast("double")).alias("true_fake_rate"))


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles of P(FAKE); each task merges a bounded sketch."""
    q = F.percentile_approx(F.col("p_fake"), list(QUANTILES), accuracy)
    agg = scored.groupBy("model", "label").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    names = ("p05", "p25", "p50", "p75", "p95")
    return agg.select("model", "label", "n_rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_origins_per_run(scores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and models with a HyperLogLog++ estimate of distinct images per run."""
    return scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("origin", rsd).alias("approx_images"),
        F.count_distinct("model").alias("n_models"))


def preview_rows(scores: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct predictions in key order.

    Each task keeps its own first ``n`` keys, so only those rows are shuffled.
    """
    rows = scores.select(*SCORE_KEY, "label", "prediction", F.col("probability")[1].alias("p_fake"))

    key = list(SCORE_KEY)

    def first_keys(frames):
        best = None
        for frame in frames:
            best = pd.concat([best, frame]) if best is not None else frame
            best = best.sort_values(key, kind="stable").drop_duplicates(key).head(n)
        if best is not None:
            yield best

    return rows.mapInPandas(first_keys, rows.schema).dropDuplicates(key).orderBy(*SCORE_KEY).limit(n)


def metrics_rows(known: DataFrame) -> DataFrame:
    """The metrics table, one row per run and model with held-out rows.

    ``known`` holds de-duplicated predictions of all splits with labels 0/1.
    Test rows give the cells and metrics; train rows only their count.
    """
    test = F.col("split") == "test"
    lab, pred = F.col("label"), F.col("prediction")

    def cnt(c):
        return F.count(F.when(c, 1)).cast("long")

    cells = known.groupBy(*GROUP).agg(
        cnt(test & (lab == 1) & (pred == 1)).alias("true_positive"),
        cnt(test & (lab == 0) & (pred == 0)).alias("true_negative"),
        cnt(test & (lab == 0) & (pred == 1)).alias("false_positive"),
        cnt(test & (lab == 1) & (pred == 0)).alias("false_negative"),
        cnt(F.col("split") == "train").alias("train_samples"),
        cnt(test).alias("n_rows"))
    m = with_weighted_metrics(cells.where(F.col("n_rows") > 0))
    return m.select(
        *GROUP, "accuracy", F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"), F.col("weighted_f1").alias("f1_score"),
        "true_positive", "true_negative", "false_positive", "false_negative",
        "train_samples", F.col("n_rows").alias("test_samples"))


def roc_auc(scored: DataFrame, group: Sequence[str] = GROUP, slices: int = 4096) -> DataFrame:
    """Exact area under the ROC curve of P(FAKE) per group (ties count one half).

    AUC = Σ over FAKE rows of (REAL rows scored lower + ½ REAL rows scored
    equal), divided by n_fake·n_real. Scores fall into ``slices`` equal ranges,
    so one group, however large, spans many tasks while equal scores stay
    together. Each slice is ranked by itself; the REAL rows in earlier slices
    come from a prefix sum over a table of one row per (group, slice).
    """
    fake = (F.col("label") == 1).cast("long")
    per_value = (scored.where(F.col("label").isin(0, 1))
                 .select(*group, F.col("p_fake").alias("p"), fake.alias("is_fake"))
                 .withColumn("slice", F.floor(F.col("p") * slices))
                 .groupBy(*group, "slice", "p")
                 .agg(F.sum("is_fake").alias("n_fake"), F.sum(1 - F.col("is_fake")).alias("n_real")))
    sums = per_value.groupBy(*group, "slice").agg(F.sum("n_real").alias("slice_real"))
    before = sums.select(
        *group, "slice",
        F.coalesce(F.sum("slice_real").over(Window.partitionBy(*group).orderBy("slice")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("real_before_slice"))
    within = Window.partitionBy(*group, "slice").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.join(before, [*group, "slice"]).withColumn(
        "real_below", F.col("real_before_slice") + F.coalesce(F.sum("n_real").over(within), F.lit(0)))
    return ranked.groupBy(*group).agg(
        F.sum("n_fake").cast("long").alias("n_fake"), F.sum("n_real").cast("long").alias("n_real"),
        F.sum(F.col("n_fake").cast("double") * (F.col("real_below") + F.col("n_real") / 2)).alias("_wins"),
    ).select(*group, "n_fake", "n_real",
             F.try_divide(F.col("_wins"), F.col("n_fake").cast("double") * F.col("n_real")).alias("auc"))


THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                    group: Sequence[str] = GROUP) -> DataFrame:
    """Precision, recall and FAKE rate if FAKE were predicted when P(FAKE) ≥ t, per group and t.

    One aggregation computes the counts for every threshold at once (no row
    is repeated per threshold); the per-threshold rows come from the small
    aggregate.
    """
    p, fake = F.col("p_fake"), F.col("label") == 1
    aggs = [F.count(F.lit(1)).alias("n"), F.count(F.when(fake, 1)).alias("n_fake")]
    for k, t in enumerate(thresholds):
        aggs += [F.count(F.when(p >= t, 1)).alias(f"m{k}"), F.count(F.when((p >= t) & fake, 1)).alias(f"tp{k}")]
    cells = scored.groupBy(*group).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"m{k}").alias("m"),
                                        F.col(f"tp{k}").alias("tp")) for k, t in enumerate(thresholds)]))
    long = cells.select(*group, "n", "n_fake", rows.alias("r")).select(*group, "n", "n_fake", "r.*")
    return long.select(
        *group, "threshold", F.col("m").alias("predicted_fake"), F.col("tp").alias("true_positive"),
        F.try_divide(F.col("tp").cast("double"), F.col("m").cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_fake").cast("double")).alias("recall"),
        (F.col("m") / F.col("n")).alias("fake_rate"))


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted P(FAKE) against the observed FAKE share per model and probability bin."""
    p = F.col("p_fake")
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy("model", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(p).alias("mean_p_fake"),
        F.avg((F.col("label") == 1).cast("double")).alias("fake_share"))


def drift_alerts(scored: DataFrame, days: int = 7, margin: float = 0.05) -> DataFrame:
    """Daily held-out accuracy per model against its trailing mean over the previous ``days`` days.

    The window runs over the daily aggregate (one row per model and day), so
    its size is bounded by the calendar, not by the number of predictions.
    alert is true when the day's accuracy falls more than ``margin`` below
    the trailing mean; days without history have no trailing mean.
    """
    daily = daily_quality_trend(scored).select("day", "model", "n_rows", "accuracy")
    day_number = F.unix_date("day")
    trailing = Window.partitionBy("model").orderBy(day_number).rangeBetween(-days, -1)
    out = daily.select(
        "day", "model", "n_rows", "accuracy",
        F.avg("accuracy").over(trailing).alias("trailing_accuracy"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("trailing_days"))
    return out.withColumn("alert", F.coalesce(
        F.col("accuracy") < F.col("trailing_accuracy") - F.lit(margin), F.lit(False)))


def model_agreement(scored: DataFrame) -> DataFrame:
    """How often two models of a run agree on the same held-out images, and who is right otherwise.

    Rows are paired per (run_id, origin) across the run's models, model_a
    sorting before model_b; an image yields one pair per pair of models that
    scored it, so the join output is bounded by the number of models, not by
    the size of the run.
    """
    a = scored.select("run_id", "origin", "label", F.col("model").alias("model_a"),
                      F.col("prediction").alias("pred_a"))
    b = scored.select("run_id", "origin", F.col("model").alias("model_b"), F.col("prediction").alias("pred_b"))
    pairs = a.join(b, ["run_id", "origin"]).where(F.col("model_a") < F.col("model_b"))
    agree = F.col("pred_a") == F.col("pred_b")
    right_a, right_b = F.col("pred_a") == F.col("label"), F.col("pred_b") == F.col("label")
    out = pairs.groupBy("run_id", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n_both"), F.count(F.when(agree, 1)).alias("n_agree"),
        F.count(F.when(agree & right_a, 1)).alias("agree_correct"),
        F.count(F.when(~agree & right_a, 1)).alias("a_right_when_disagree"),
        F.count(F.when(~agree & right_b, 1)).alias("b_right_when_disagree"),
        F.count(F.when(right_a, 1)).alias("correct_a"), F.count(F.when(right_b, 1)).alias("correct_b"))
    return out.select(
        "run_id", "model_a", "model_b", "n_both", (F.col("n_agree") / F.col("n_both")).alias("agreement"),
        (F.col("correct_a") / F.col("n_both")).alias("accuracy_a"),
        (F.col("correct_b") / F.col("n_both")).alias("accuracy_b"),
        F.try_divide(F.col("agree_correct").cast("double"), F.col("n_agree").cast("double"))
        .alias("accuracy_when_agree"),
        (F.col("n_both") - F.col("n_agree")).alias("n_disagree"), "a_right_when_disagree", "b_right_when_disagree")


def batch_folder(path) -> F.Column:
    """The upload path up to its first folder named ``batch-...``; empty if it has none."""
    return F.regexp_extract(path, r"(?s)^((?:.*?/)??batch-[^/]*)/", 1)


def per_batch_quality(scored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Held-out accuracy of the images that each upload batch delivered, per model over all runs.

    ``uploads`` maps each ``upload_path`` to the ``origin`` it was filed under. Scores are
    reduced to one row per image and model before they meet the batches.
    """
    delivered = uploads.select(batch_folder("upload_path").alias("batch_folder"), "origin") \
        .where("batch_folder <> '' and origin is not null").distinct()
    per_image = scored.groupBy("origin", "model").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("right"))
    return delivered.join(per_image, "origin").groupBy("batch_folder", "model").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("n").alias("n_scores"),
        (F.sum("right") / F.sum("n")).alias("accuracy"))


def leaked_origins(images: DataFrame) -> DataFrame:
    """Origins with a picture whose pixels and shape also occur under a ``/train/`` origin.

    Buffers are hashed before any shuffle, and repeats are dropped before the join.
    """
    i = F.col("image")
    shape = F.to_json(F.struct(i["height"], i["width"], i["nChannels"]))
    pictures = images.where(F.octet_length(i["data"]) > 0).select(
        i["origin"].alias("origin"), F.concat(F.sha2(i["data"], 256), shape).alias("content")).distinct()
    trained = pictures.where(F.contains("origin", F.lit("/train/"))).select("content").distinct()
    return pictures.join(trained, "content", "left_semi").select("origin").distinct()


def leakage_adjusted_quality(scored: DataFrame, images: DataFrame) -> DataFrame:
    """Held-out accuracy per run and model with and without images whose pixels occur in training."""
    rows = scored.select(*GROUP, "origin", (F.col("prediction") == F.col("label")).alias("right")) \
        .join(leaked_origins(images).withColumn("leaked", F.lit(True)), "origin", "left")
    clean = F.col("leaked").isNull()
    cells = rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_test"), F.count("leaked").alias("n_leaked"),
        F.avg(F.col("right").cast("double")).alias("accuracy"),
        F.avg(F.when(clean, F.col("right").cast("double"))).alias("clean_accuracy"))
    return cells.withColumn("inflation", F.col("accuracy") - F.col("clean_accuracy"))
