"""Classification metrics as aggregate and column expressions.

All metrics derive from four confusion cells counted in a single aggregation,
so one pass over the predictions yields every metric (and one partial
aggregate per task keeps hot groups cheap). For class ``k``: ``n_k`` rows are
labelled ``k``, ``m_k`` predicted ``k`` and ``tp_k`` both. Weighted metrics use
weight ``n_k/N``; a class never predicted has precision 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade boundaries on unrounded held-out accuracy.
HIGH_ACCURACY = 0.9
FAIR_ACCURACY = 0.8


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def cell_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """tp, tn, fp, fn and n with FAKE (1) as the positive class."""
    lab, pred = F.col(label), F.col(prediction)
    return [
        _count_if((lab == 1) & (pred == 1)).alias("true_positive"),
        _count_if((lab == 0) & (pred == 0)).alias("true_negative"),
        _count_if((lab == 0) & (pred == 1)).alias("false_positive"),
        _count_if((lab == 1) & (pred == 0)).alias("false_negative"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def class_counts(tp="true_positive", tn="true_negative", fp="false_positive",
                 fn="false_negative") -> dict[str, Column]:
    tp_, tn_, fp_, fn_ = F.col(tp), F.col(tn), F.col(fp), F.col(fn)
    return {
        "n1": tp_ + fn_, "n0": tn_ + fp_,
        "m1": tp_ + fp_, "m0": tn_ + fn_,
        "tp1": tp_, "tp0": tn_,
    }


def accuracy(n: str = "n_rows") -> Column:
    return _div(F.col("true_positive") + F.col("true_negative"), F.col(n))


def _weighted(per_class) -> Column:
    c = class_counts()
    n = c["n0"] + c["n1"]
    total = None
    for k in ("0", "1"):
        term = _div(c["n" + k], n) * per_class(c, k)
        total = term if total is None else total + term
    return total


def weighted_precision() -> Column:
    return _weighted(lambda c, k: F.coalesce(_div(c["tp" + k], c["m" + k]), F.lit(0.0)))


def weighted_recall() -> Column:
    return _weighted(lambda c, k: F.coalesce(_div(c["tp" + k], c["n" + k]), F.lit(0.0)))


def weighted_f1() -> Column:
    return _weighted(lambda c, k: F.coalesce(
        _div(2 * c["tp" + k], c["n" + k] + c["m" + k]), F.lit(0.0)))


def fake_precision() -> Column:
    return _div(F.col("true_positive"), F.col("true_positive") + F.col("false_positive"))


def fake_recall() -> Column:
    return _div(F.col("true_positive"), F.col("true_positive") + F.col("false_negative"))


def verdict(acc: str | Column = "accuracy") -> Column:
    a = F.col(acc) if isinstance(acc, str) else acc
    return (F.when(a >= HIGH_ACCURACY, F.lit("high"))
            .when(a >= FAIR_ACCURACY, F.lit("fair"))
            .otherwise(F.lit("insufficient")))


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on a decimal)."""
    return F.round(value.cast("decimal(38,18)"), digits)


def fixed_text(value: Column, digits: int) -> Column:
    """Rounded half away from zero and written with exactly ``digits`` decimals."""
    return round_half_up(value, digits).cast(f"decimal(38,{digits})").cast("string")
