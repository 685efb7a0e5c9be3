"""Confidence intervals of classification metrics, by resampling.

A redraw of a group's rows with replacement changes its metrics only through how many rows
fall into each of the four confusion cells. These four counts follow a multinomial
distribution, so they are drawn directly: one aggregation over the predictions is enough, and the
work after it does not depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixelsieve.operators.evaluation import outcome_cells
from pixelsieve.session import ship_package

METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score")
DRAWS = 4000


def weighted_metrics(cells: np.ndarray) -> np.ndarray:
    """The four metrics of each row of cells: true positives, true negatives, false positives, false negatives."""
    tp, tn, fp, fn = cells.astype(float).T
    n = cells.sum(1)
    share = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    precision = recall = f1 = 0
    for hits, labelled, predicted in ((tp, tp + fn, tp + fp), (tn, tn + fp, tn + fn)):
        precision = precision + labelled / n * share(hits, predicted)
        recall = recall + labelled / n * share(hits, labelled)
        f1 = f1 + labelled / n * share(2 * hits, labelled + predicted)
    return np.minimum(np.stack([(tp + tn) / n, precision, recall, f1], axis=1), 1.0)


def metric_intervals(scored: DataFrame, level: float = 0.95, draws: int = DRAWS) -> DataFrame:
    """``value``, ``lower`` and ``upper`` of each metric for each run and model, with ``n_test`` rows.

    The draws depend on the run's and model's names, so neither row order nor storage changes a result.
    """
    ship_package(scored.sparkSession)
    tails = [(1 - level) / 2, (1 + level) / 2]

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run, model, *cells, n in zip(*(column.to_pylist() for column in batch.columns)):
                random = np.random.default_rng(crc32(f"{run}\n{model}".encode()))
                drawn = weighted_metrics(random.multinomial(n, np.array(cells) / n, size=draws))
                lower, upper = np.quantile(drawn, tails, axis=0)
                values = weighted_metrics(np.array([cells]))[0]
                rows += [(run, model, name, n, *row) for name, *row in zip(METRIC_NAMES, values, lower, upper)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*rows)], ["run_id", "model", "metric", "n_test", "value", "lower", "upper"])

    return outcome_cells(scored).select("run_id", "model", "true_positive", "true_negative", "false_positive", "false_negative", "n_rows") \
        .mapInArrow(resample, "run_id string, model string, metric string, n_test long, value double, lower double, upper double")
