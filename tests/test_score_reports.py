"""Score reports against their reference SQL, on the shared and the odd tables."""

from __future__ import annotations

import pytest

from pixelsieve.plans import score_reports as R
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (R.confusion_matrix, R.CONFUSION_MATRIX_SQL),
    (R.outcome_counts, R.OUTCOME_COUNTS_SQL),
    (R.accuracy, R.ACCURACY_SQL),
    (R.weighted_precision, R.WEIGHTED_PRECISION_SQL),
    (R.weighted_recall, R.WEIGHTED_RECALL_SQL),
    (R.weighted_f1, R.WEIGHTED_F1_SQL),
    (R.per_class_metrics, R.PER_CLASS_METRICS_SQL),
    (R.compare_models, R.COMPARE_MODELS_SQL),
    (R.accuracy_verdict, R.ACCURACY_VERDICT_SQL),
    (R.holdout_quality_report, R.HOLDOUT_QUALITY_REPORT_SQL),
    (R.format_metrics, R.FORMAT_METRICS_SQL),
    (R.generalization_gap, R.GENERALIZATION_GAP_SQL),
    (R.confident_errors, R.CONFIDENT_ERRORS_SQL),
    (R.score_histogram, R.SCORE_HISTOGRAM_SQL),
    (R.run_to_run_changes, R.RUN_TO_RUN_CHANGES_SQL),
    (R.daily_quality_trend, R.DAILY_QUALITY_TREND_SQL),
    (R.metrics_readback, R.METRICS_READBACK_SQL),
    (R.predictions_sink, R.PREDICTIONS_SINK_SQL),
    (R.scoring_coverage, R.SCORING_COVERAGE_SQL),
    (R.roc_auc, R.ROC_AUC_SQL),
    (R.threshold_sweep, R.THRESHOLD_SWEEP_SQL),
    (R.calibration_table, R.CALIBRATION_TABLE_SQL),
    (R.drift_alerts, R.DRIFT_ALERTS_SQL),
    (R.model_agreement, R.MODEL_AGREEMENT_SQL),
    (R.per_batch_quality, R.PER_BATCH_QUALITY_SQL),
    (R.leakage_adjusted_quality, R.LEAKAGE_ADJUSTED_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_preview_is_ordered(spark):
    base = sf_dir("sf0.01")
    assert_same_rows(R.preview_rows(spark, base), duck(base), R.PREVIEW_ROWS_SQL, ordered=True)


def test_approximate_counts_within_bound(spark):
    base = sf_dir("sf0.01")
    con = duck(base)
    exact = {r[0]: r for r in con.sql(R.APPROX_ORIGINS_PER_RUN_EXACT_SQL).fetchall()}
    got = R.approx_origins_per_run(spark, base).collect()
    assert {r.run_id for r in got} == set(exact)
    for r in got:
        e = exact[r.run_id]
        assert r.n_rows == e[1] and r.n_models == e[3]
        assert abs(r.approx_images - e[2]) <= 0.05 * e[2]


def test_quantile_ranks_within_one_percent(spark):
    base = sf_dir("sf0.01")
    con = duck(base)
    got = R.approx_score_quantiles(spark, base).collect()
    assert got
    for r in got:
        values = sorted(v[0] for v in con.execute(
            "SELECT DISTINCT ON (run_id, model, origin) probability[2] FROM image_scores "
            "WHERE split = 'test' AND model = ? AND label = ?", [r.model, r.label]).fetchall())
        n = len(values)
        assert r.n_rows == n
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), (r.p05, r.p25, r.p50, r.p75, r.p95)):
            import math
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or abs(lo - target) <= max(1, 0.01 * n)
