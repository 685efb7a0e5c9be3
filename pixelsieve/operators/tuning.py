"""Choosing a forest's size by cross-validation on training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelsieve.operators.models import Forest, ForestParams, fit_forests, fit_random_forest, forest_rows


@dataclass(frozen=True)
class Choice:
    """The mean accuracy of each candidate, the best of them, and its forest fitted on all rows."""
    accuracies: dict[tuple[int, int], float]
    best: tuple[int, int]
    model: Forest


def fold_of(key: str, folds: int, seed: int) -> Column:
    """A fold number that depends on the row's key alone, however the rows are stored."""
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col(key)))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")


def held_out_accuracies(rows: DataFrame, forests: Sequence[Forest]) -> list[float]:
    """The share of ``rows`` that each forest classifies correctly, in one pass."""
    names = [f"_right_{i}" for i in range(len(forests))]
    for name, forest in zip(names, forests):
        right = (F.col("prediction") == F.col("label_d")).cast("double")
        rows = forest.transform(rows).withColumn(name, right).drop("probability", "prediction")
    return list(rows.agg(*(F.avg(name) for name in names)).first())


def choose_forest(train: DataFrame, candidates: Sequence[tuple[int, int]], folds: int = 3,
                  params: ForestParams = ForestParams()) -> Choice:
    """Compare forests of (trees, depth) by their mean accuracy over the folds; ties go to the smaller forest.

    ``train`` has ``origin``, ``embedding`` and a 0/1 ``label``. The forests of all folds are fitted side by side, the
    largest first, so that each needs few partitions and no core waits for the end of a fold. Every fold needs a row.
    """
    ordered = sorted(set(candidates))
    sized = {size: replace(params, num_trees=size[0], max_depth=size[1]) for size in ordered}
    largest_first = sorted(ordered, key=lambda size: size[0] * size[1], reverse=True)
    rows = forest_rows(train, sized[largest_first[0]]).withColumn("fold", fold_of("origin", folds, params.seed)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = [(size, fold) for size in largest_first for fold in range(folds)]
        fitted = dict(zip(tasks, fit_forests([(rows.where(F.col("fold") != fold), sized[size]) for size, fold in tasks], rows.count())))
        found = [held_out_accuracies(rows.where(F.col("fold") == fold), [fitted[size, fold] for size in ordered]) for fold in range(folds)]
    finally:
        rows.unpersist()
    accuracies = dict(zip(ordered, map(fmean, zip(*found))))
    best = max(ordered, key=accuracies.__getitem__)
    return Choice(accuracies, best, fit_random_forest(train, sized[best]))
