"""Reports over the stored predictions of detector runs (``image_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve import schemas
from pixelsieve.operators import audit as A
from pixelsieve.operators import drift
from pixelsieve.operators import evaluation as E
from pixelsieve.operators.intervals import metric_intervals as resampled_intervals
from pixelsieve.session import work_path
from pixelsieve.sources.sinks import write_and_read_back
from pixelsieve.sources.tables import read_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "image_scores")


def _heldout(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.scored_set(_scores(spark, base_dir), split="test", known_labels=True)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form confusion matrix per run and model on held-out rows."""
    return E.confusion_matrix(_heldout(spark, base_dir))


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """True/false positives and negatives per run and model, FAKE being positive."""
    return E.outcome_counts(_heldout(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy per run and model."""
    return E.accuracy(_heldout(spark, base_dir))


def weighted_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted precision of held-out predictions per run and model."""
    return E.weighted_precision(_heldout(spark, base_dir))


def weighted_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted recall of held-out predictions per run and model (equals accuracy)."""
    return E.weighted_recall(_heldout(spark, base_dir))


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted F1 of held-out predictions per run and model."""
    return E.weighted_f1(_heldout(spark, base_dir))


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of FAKE and REAL separately per run and model."""
    return E.per_class_metrics(_heldout(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run's models side by side on held-out rows, ranked by accuracy."""
    return E.compare_models(_heldout(spark, base_dir))


def accuracy_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy per run and model graded high (>= 0.9), fair (>= 0.8) or insufficient."""
    return E.accuracy_verdict(_heldout(spark, base_dir))


def holdout_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out metrics per run and model with FAKE precision and recall and a verdict."""
    return E.holdout_quality_report(_heldout(spark, base_dir))


def format_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four headline metrics per run and model as fixed-decimal text and percentages."""
    return E.format_metrics(_heldout(spark, base_dir))


def generalization_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train against held-out accuracy for runs that scored both splits."""
    known = E.scored_set(_scores(spark, base_dir), split=None, known_labels=True)
    return E.generalization_gap(known)


def confident_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most confident wrong held-out predictions per run and model."""
    return E.confident_errors(_heldout(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of P(FAKE) in ten equal bins per model and true label, runs pooled."""
    return E.score_histogram(E.scored_set(_scores(spark, base_dir), "test", known_labels=False))


def run_to_run_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's held-out accuracy per run in run order, with the change from the previous run."""
    return E.run_to_run_changes(_heldout(spark, base_dir))


def daily_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily held-out accuracy, FAKE rate and true FAKE share per model, runs pooled."""
    return E.daily_quality_trend(_heldout(spark, base_dir))


def metric_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out metrics per run and model with 95 % confidence intervals."""
    return resampled_intervals(_heldout(spark, base_dir))


def score_drift(spark: SparkSession, base_dir: str, summaries_path: str | None = None) -> DataFrame:
    """How far each day's P(FAKE) lies from the week before, per model, from summaries stored per day and model."""
    scored = E.scored_set(_scores(spark, base_dir), "test", known_labels=False)
    stored = write_and_read_back(spark, drift.summarize_days(scored), summaries_path or work_path(spark, "daily-summaries"))
    return drift.score_drift(stored)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of P(FAKE) per model and true label."""
    return E.approx_score_quantiles(E.scored_set(_scores(spark, base_dir), "test", known_labels=False))


def approx_origins_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, models and an estimate of distinct images per run (HyperLogLog++, 1% error)."""
    return E.approx_origins_per_run(_scores(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five distinct predictions in (run_id, model, origin) order."""
    return E.preview_rows(_scores(spark, base_dir))


def scoring_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the usable held-out feature set each run scored, and scores of unknown images."""
    return A.scoring_coverage(_heldout(spark, base_dir), read_table(spark, base_dir, "image_features"))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve of P(FAKE) per run and model on held-out rows."""
    return E.roc_auc(_heldout(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and FAKE rate per run and model at P(FAKE) thresholds 0.05 to 0.95."""
    return E.threshold_sweep(_heldout(spark, base_dir))


def calibration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted P(FAKE) against the observed FAKE share in ten bins per model."""
    return E.calibration_table(_heldout(spark, base_dir))


def drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily held-out accuracy per model against its previous seven days' mean."""
    return E.drift_alerts(_heldout(spark, base_dir))


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of each run's two classifiers on the same held-out images, and who is right otherwise."""
    return E.model_agreement(_heldout(spark, base_dir))


def per_batch_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of each upload batch's images, to find bad upload batches."""
    return E.per_batch_quality(_heldout(spark, base_dir), read_table(spark, base_dir, "image_uploads"))


def leakage_adjusted_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy with and without test images whose pixels also occur in training."""
    return E.leakage_adjusted_quality(_heldout(spark, base_dir), read_table(spark, base_dir, "scanned_images"))


def metrics_readback(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the per-run metrics table and return it as read back by its reader."""
    known = E.scored_set(_scores(spark, base_dir), split=None, known_labels=True)
    rows = E.metrics_rows(known)
    path = out_path or work_path(spark, "metrics")
    return write_and_read_back(spark, rows, path, schemas.RUN_METRICS)


def predictions_sink(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Store predictions keyed by image and read them back with the declared schema."""
    rows = E.distinct_scores(_scores(spark, base_dir)).select(
        "run_id", "model", "origin", "label", "prediction", "p_real", "p_fake")
    path = out_path or work_path(spark, "predictions")
    return write_and_read_back(spark, rows, path, schemas.PREDICTIONS)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what each report returns; the test suite compares the Spark jobs with it.

HELDOUT_SQL = """
SELECT DISTINCT ON (run_id, model, origin) *
FROM image_scores WHERE split = 'test' AND label IN (0, 1)
"""

CELLS_SQL = f"""
SELECT run_id, model,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
  count(*) AS n
FROM ({HELDOUT_SQL}) GROUP BY run_id, model
"""

METRICS_SQL = f"""
SELECT run_id, model, n, tp, tn, fp, fn,
  (tp + tn)::DOUBLE / n AS accuracy,
  (tn + fp)::DOUBLE / n * coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0)
    + (tp + fn)::DOUBLE / n * coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS weighted_precision,
  (tn + fp)::DOUBLE / n * coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0)
    + (tp + fn)::DOUBLE / n * coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS weighted_recall,
  (tn + fp)::DOUBLE / n * coalesce(2 * tn::DOUBLE / nullif(2 * tn + fp + fn, 0), 0)
    + (tp + fn)::DOUBLE / n * coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS weighted_f1
FROM ({CELLS_SQL})
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, model, label, prediction, count(*) AS n_rows
FROM ({HELDOUT_SQL}) GROUP BY ALL
"""

OUTCOME_COUNTS_SQL = f"""
SELECT run_id, model, tp AS true_positive, tn AS true_negative, fp AS false_positive,
  fn AS false_negative, tp + tn AS correct, fp + fn AS wrong
FROM ({CELLS_SQL})
"""

ACCURACY_SQL = f"SELECT run_id, model, n AS n_rows, accuracy FROM ({METRICS_SQL})"
WEIGHTED_PRECISION_SQL = f"SELECT run_id, model, weighted_precision FROM ({METRICS_SQL})"
WEIGHTED_RECALL_SQL = f"SELECT run_id, model, weighted_recall FROM ({METRICS_SQL})"
WEIGHTED_F1_SQL = f"SELECT run_id, model, weighted_f1 FROM ({METRICS_SQL})"

PER_CLASS_METRICS_SQL = f"""
WITH c AS ({CELLS_SQL}),
k AS (
  SELECT run_id, model, 1 AS label, tp + fn AS support, tp + fp AS predicted, tp AS t FROM c
  UNION ALL
  SELECT run_id, model, 0, tn + fp, tn + fn, tn FROM c)
SELECT run_id, model, label::INTEGER AS label,
  CASE label WHEN 1 THEN 'FAKE' ELSE 'REAL' END AS class_name,
  support::BIGINT AS support, predicted::BIGINT AS predicted,
  t::DOUBLE / nullif(predicted, 0) AS precision,
  t::DOUBLE / nullif(support, 0) AS recall,
  2 * t::DOUBLE / nullif(support + predicted, 0) AS f1
FROM k WHERE support + predicted > 0
"""

COMPARE_MODELS_SQL = f"""
SELECT run_id, model, n AS n_test, accuracy, weighted_precision, weighted_recall, weighted_f1,
  (rank() OVER (PARTITION BY run_id ORDER BY accuracy DESC))::INTEGER AS rank,
  (count(*) OVER (PARTITION BY run_id))::INTEGER AS n_models,
  max(accuracy) OVER (PARTITION BY run_id) - accuracy AS gap_to_best
FROM ({METRICS_SQL})
"""

ACCURACY_VERDICT_SQL = f"""
SELECT run_id, model, accuracy,
  CASE WHEN accuracy >= 0.9 THEN 'high' WHEN accuracy >= 0.8 THEN 'fair'
       ELSE 'insufficient' END AS verdict
FROM ({METRICS_SQL})
"""

HOLDOUT_QUALITY_REPORT_SQL = f"""
SELECT run_id, model, n AS n_test, accuracy, weighted_precision, weighted_recall, weighted_f1,
  tp::DOUBLE / nullif(tp + fp, 0) AS fake_precision,
  tp::DOUBLE / nullif(tp + fn, 0) AS fake_recall,
  CASE WHEN accuracy >= 0.9 THEN 'high' WHEN accuracy >= 0.8 THEN 'fair'
       ELSE 'insufficient' END AS verdict
FROM ({METRICS_SQL})
"""

FORMAT_METRICS_SQL = f"""
WITH m AS (
  UNPIVOT (SELECT run_id, model, accuracy, weighted_precision AS precision,
                  weighted_recall AS recall, weighted_f1 AS f1_score FROM ({METRICS_SQL}))
  ON accuracy, precision, recall, f1_score INTO NAME metric VALUE value)
SELECT run_id, model, metric, value,
  printf('%.4f', round(value::DECIMAL(38, 18), 4)) AS text,
  printf('%.2f', round((value * 100)::DECIMAL(38, 18), 2)) || '%' AS percent
FROM m
"""

GENERALIZATION_GAP_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, model, origin) * FROM image_scores WHERE label IN (0, 1)),
g AS (
  SELECT run_id, model,
    count(*) FILTER (WHERE split = 'train') AS train_rows,
    count(*) FILTER (WHERE split = 'test') AS test_rows,
    count(*) FILTER (WHERE split = 'train' AND prediction = label) AS train_correct,
    count(*) FILTER (WHERE split = 'test' AND prediction = label) AS test_correct
  FROM s GROUP BY run_id, model)
SELECT run_id, model, train_rows, test_rows,
  train_correct::DOUBLE / train_rows AS train_accuracy,
  test_correct::DOUBLE / test_rows AS test_accuracy,
  train_correct::DOUBLE / train_rows - test_correct::DOUBLE / test_rows AS gap
FROM g WHERE train_rows > 0 AND test_rows > 0
"""

CONFIDENT_ERRORS_SQL = f"""
WITH w AS (
  SELECT run_id, model, origin, label, prediction,
    CASE WHEN prediction = 1 THEN probability[2] ELSE probability[1] END AS confidence
  FROM ({HELDOUT_SQL}) WHERE prediction <> label),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, model
                                   ORDER BY confidence DESC, origin ASC) AS rank FROM w)
SELECT run_id, model, rank::INTEGER AS rank, origin, label, prediction, confidence
FROM r WHERE rank <= 10
"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, model, origin) * FROM image_scores WHERE split = 'test'),
b AS (SELECT model, label, least(floor(probability[2] * 10), 9)::INTEGER AS bin FROM s),
c AS (SELECT model, label, bin, count(*) AS n_rows FROM b GROUP BY ALL)
SELECT model, label, bin, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY model, label) AS share
FROM c
"""

RUN_TO_RUN_CHANGES_SQL = f"""
WITH g AS (
  SELECT run_id, model, min(scored_at) AS run_time,
    count(*) FILTER (WHERE prediction = label)::DOUBLE / count(*) AS accuracy
  FROM ({HELDOUT_SQL}) GROUP BY run_id, model)
SELECT run_id, model, run_time,
  (row_number() OVER (PARTITION BY model ORDER BY run_time, run_id))::INTEGER AS seq,
  accuracy,
  lag(accuracy) OVER (PARTITION BY model ORDER BY run_time, run_id) AS previous_accuracy,
  accuracy - lag(accuracy) OVER (PARTITION BY model ORDER BY run_time, run_id) AS change
FROM g
"""

DAILY_QUALITY_TREND_SQL = f"""
SELECT (scored_at AT TIME ZONE 'UTC')::DATE AS day, model, count(*) AS n_rows,
  avg((prediction = label)::INTEGER) AS accuracy,
  avg((prediction = 1)::INTEGER) AS fake_rate,
  avg((label = 1)::INTEGER) AS true_fake_rate
FROM ({HELDOUT_SQL}) GROUP BY ALL
"""

PREVIEW_ROWS_SQL = """
SELECT DISTINCT ON (run_id, model, origin) run_id, model, origin, label, prediction,
  probability[2] AS p_fake
FROM image_scores ORDER BY run_id, model, origin LIMIT 5
"""

METRICS_READBACK_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, model, origin) * FROM image_scores WHERE label IN (0, 1)),
c AS (
  SELECT run_id, model,
    count(*) FILTER (WHERE split = 'test' AND label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE split = 'test' AND label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE split = 'test' AND label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE split = 'test' AND label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE split = 'train') AS train_samples,
    count(*) FILTER (WHERE split = 'test') AS n
  FROM s GROUP BY run_id, model)
SELECT run_id, model,
  (tp + tn)::DOUBLE / n AS accuracy,
  (tn + fp)::DOUBLE / n * coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0)
    + (tp + fn)::DOUBLE / n * coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  (tn + fp)::DOUBLE / n * coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0)
    + (tp + fn)::DOUBLE / n * coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
  (tn + fp)::DOUBLE / n * coalesce(2 * tn::DOUBLE / nullif(2 * tn + fp + fn, 0), 0)
    + (tp + fn)::DOUBLE / n * coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
  tp AS true_positive, tn AS true_negative, fp AS false_positive, fn AS false_negative,
  train_samples, n AS test_samples
FROM c WHERE n > 0
"""

PREDICTIONS_SINK_SQL = """
SELECT DISTINCT ON (run_id, model, origin) run_id, model, origin, label, prediction,
  probability[1] AS p_real, probability[2] AS p_fake
FROM image_scores
"""

APPROX_ORIGINS_PER_RUN_EXACT_SQL = """
SELECT run_id, count(*) AS n_rows, count(DISTINCT origin) AS approx_images,
  count(DISTINCT model) AS n_models
FROM image_scores GROUP BY run_id
"""

SCORING_COVERAGE_SQL = f"""
WITH s AS ({HELDOUT_SQL}),
u AS (SELECT DISTINCT origin FROM image_features
      WHERE len(embedding) = 1280 AND split = 'test' AND label IN (0, 1)),
k AS (SELECT DISTINCT origin FROM image_features)
SELECT run_id, model, count(*) AS scored_test, count(u.origin) AS covered,
  (SELECT count(*) FROM u) AS featured_test,
  count(u.origin)::DOUBLE / nullif((SELECT count(*) FROM u), 0) AS coverage,
  count(*) FILTER (WHERE k.origin IS NULL) AS unknown_origins
FROM s LEFT JOIN u ON s.origin = u.origin LEFT JOIN k ON s.origin = k.origin
GROUP BY run_id, model
"""

ROC_AUC_SQL = f"""
WITH s AS ({HELDOUT_SQL}),
r AS (
  SELECT run_id, model, label,
    rank() OVER (PARTITION BY run_id, model ORDER BY probability[2])
      + (count(*) OVER (PARTITION BY run_id, model, probability[2]) - 1) / 2.0 AS avg_rank
  FROM s),
c AS (
  SELECT run_id, model, count(*) FILTER (WHERE label = 1) AS n_fake, count(*) FILTER (WHERE label = 0) AS n_real,
    coalesce(sum(avg_rank) FILTER (WHERE label = 1), 0) AS rank_sum
  FROM r GROUP BY ALL)
SELECT run_id, model, n_fake, n_real,
  (rank_sum - n_fake * (n_fake + 1) / 2.0) / nullif(n_fake * n_real, 0) AS auc
FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({HELDOUT_SQL}),
t AS (SELECT round(0.05 * k, 2) AS threshold FROM range(1, 20) r(k))
SELECT run_id, model, threshold,
  count(*) FILTER (WHERE probability[2] >= threshold) AS predicted_fake,
  count(*) FILTER (WHERE probability[2] >= threshold AND label = 1) AS true_positive,
  (count(*) FILTER (WHERE probability[2] >= threshold AND label = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE probability[2] >= threshold), 0) AS precision,
  (count(*) FILTER (WHERE probability[2] >= threshold AND label = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall,
  (count(*) FILTER (WHERE probability[2] >= threshold))::DOUBLE / count(*) AS fake_rate
FROM s, t GROUP BY run_id, model, threshold
"""

CALIBRATION_TABLE_SQL = f"""
SELECT model, least(floor(probability[2] * 10), 9)::INTEGER AS bin, count(*) AS n_rows,
  avg(probability[2]) AS mean_p_fake, avg((label = 1)::INTEGER) AS fake_share
FROM ({HELDOUT_SQL}) GROUP BY ALL
"""

DRIFT_ALERTS_SQL = f"""
WITH d AS (
  SELECT (scored_at AT TIME ZONE 'UTC')::DATE AS day, model, count(*) AS n_rows,
    avg((prediction = label)::INTEGER) AS accuracy
  FROM ({HELDOUT_SQL}) GROUP BY ALL),
w AS (
  SELECT day, model, n_rows, accuracy,
    avg(accuracy) OVER t AS trailing_accuracy, (count(*) OVER t)::INTEGER AS trailing_days
  FROM d WINDOW t AS (PARTITION BY model ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING
                                                           AND INTERVAL 1 DAY PRECEDING))
SELECT *, coalesce(accuracy < trailing_accuracy - 0.05, false) AS alert FROM w
"""

MODEL_AGREEMENT_SQL = f"""
WITH s AS ({HELDOUT_SQL}),
p AS (
  SELECT a.run_id, a.model AS model_a, b.model AS model_b, a.label, a.prediction AS pa, b.prediction AS pb
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.origin = b.origin AND a.model < b.model),
g AS (
  SELECT run_id, model_a, model_b, count(*) AS n_both, count(*) FILTER (WHERE pa = pb) AS n_agree,
    count(*) FILTER (WHERE pa = pb AND pa = label) AS agree_correct,
    count(*) FILTER (WHERE pa <> pb AND pa = label) AS a_right_when_disagree,
    count(*) FILTER (WHERE pa <> pb AND pb = label) AS b_right_when_disagree,
    count(*) FILTER (WHERE pa = label) AS correct_a, count(*) FILTER (WHERE pb = label) AS correct_b
  FROM p GROUP BY ALL)
SELECT run_id, model_a, model_b, n_both, n_agree / n_both AS agreement, correct_a / n_both AS accuracy_a,
  correct_b / n_both AS accuracy_b, agree_correct / nullif(n_agree, 0) AS accuracy_when_agree,
  n_both - n_agree AS n_disagree, a_right_when_disagree, b_right_when_disagree
FROM g
"""

PER_BATCH_QUALITY_SQL = f"""
WITH u AS (
  SELECT DISTINCT origin, regexp_extract(upload_path, '(?s)^((?:.*?/)??batch-[^/]*)/', 1) AS batch_folder
  FROM image_uploads WHERE origin IS NOT NULL)
SELECT batch_folder, model, count(DISTINCT origin) AS n_images, count(*) AS n_scores,
  avg((prediction = label)::INTEGER) AS accuracy
FROM u JOIN ({HELDOUT_SQL}) USING (origin) WHERE batch_folder <> '' GROUP BY ALL
"""

LEAKAGE_ADJUSTED_QUALITY_SQL = f"""
WITH i AS (SELECT image.origin AS origin, image.data AS data, image.height AS h, image.width AS w, image.nChannels AS c
           FROM scanned_images WHERE octet_length(image.data) > 0),
l AS (SELECT DISTINCT a.origin FROM i a JOIN (SELECT DISTINCT data, h, w, c FROM i WHERE contains(origin, '/train/')) b
      ON a.data = b.data AND a.h IS NOT DISTINCT FROM b.h AND a.w IS NOT DISTINCT FROM b.w AND a.c IS NOT DISTINCT FROM b.c),
s AS (SELECT run_id, model, (prediction = label)::INTEGER AS correct,
             origin IN (SELECT origin FROM l WHERE origin IS NOT NULL) AS leaked FROM ({HELDOUT_SQL}))
SELECT run_id, model, count(*) AS n_test, count(*) FILTER (WHERE leaked) AS n_leaked, avg(correct) AS accuracy,
  avg(correct) FILTER (WHERE NOT leaked) AS clean_accuracy,
  avg(correct) - avg(correct) FILTER (WHERE NOT leaked) AS inflation
FROM s GROUP BY ALL
"""
