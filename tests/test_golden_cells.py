"""Golden confusion cells from a planted label and a rule-based predictor on `embeddings`."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pixelsieve.functions.paths import label_from_path, split_from_path
from pixelsieve.operators import evaluation as E
from pixelsieve.operators import features as FT
from pixelsieve.operators import models as ML
from tests.conftest import sf_dir

# Test-split cells (TN, FP, FN, TP) of the rule "FAKE when embedding[0] > 0" against the planted
# label "FAKE when embedding[0] + embedding[1] > 0", test rows being vec_id % 5 == 0.
GOLDEN = {"sf0.001": (41, 11, 13, 35), "sf0.01": (30, 12, 15, 43), "sf0.1": (141, 57, 47, 155)}


def planted(spark, folder):
    e = spark.read.parquet(f"{sf_dir(folder)}/embeddings.parquet")
    label = ((F.col("embedding")[0].cast("double") + F.col("embedding")[1].cast("double")) > 0).cast("int")
    split = F.when(F.col("vec_id") % 5 == 0, "test").otherwise("train")
    origin = F.concat(F.lit("file:///corpus/"), split, F.lit("/"),
                      F.when(label == 1, "FAKE").otherwise("REAL"), F.lit("/"), F.col("vec_id").cast("string"),
                      F.lit(".png"))
    return e.select(origin.alias("origin"), "embedding", "vec_id")


@pytest.mark.parametrize("folder", sorted(GOLDEN))
def test_rule_cells_match(spark, folder):
    rows = planted(spark, folder)
    o = F.col("origin")
    pred = (F.col("embedding")[0] > 0).cast("double")
    scored = rows.select(F.lit("rule").alias("run_id"), F.lit("rule").alias("model"), o,
                         split_from_path(o).alias("split"), label_from_path(o).alias("label"),
                         pred.alias("prediction"), F.array(1 - pred, pred).alias("probability"))
    cells = E.outcome_counts(E.scored_set(scored)).first()
    assert (cells.true_negative, cells.false_positive, cells.false_negative, cells.true_positive) == GOLDEN[folder]


def test_forest_learns_the_planted_label(spark):
    rows = planted(spark, "sf0.1")
    o = F.col("origin")
    fset = rows.select(o, "embedding", label_from_path(o).alias("label"), split_from_path(o).alias("split"))
    model = ML.fit_random_forest(FT.split_by_column(fset, "train"))
    scored = ML.score(model, FT.split_by_column(fset, "test"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8
