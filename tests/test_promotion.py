import os

from pixelsieve.operators.models import load_forest
from pixelsieve.plans.promotion import promote
from pixelsieve.schemas import FEATURES
from tests.test_model_selection import made_up_features


def test_only_a_better_candidate_serves(spark, tmp_path):
    """Made-up features: early rows of one label fit no detector; equal rows give equal detectors, and the serving one stays."""
    train, test = made_up_features(1, 80, "train"), made_up_features(2, 30, "test")
    gathered = spark.createDataFrame(train + test, FEATURES)
    for name, known in (("candidate", gathered.where("label = 0")), ("serving", gathered)):
        rows = {r.detector: r for r in promote(spark, known, gathered, f"{tmp_path}/{name}").collect()}
        assert [r.detector for r in rows.values() if r.serves_next] == [name]
        assert rows["candidate"].train_samples == 80 and rows["serving"].test_samples == 30
        assert (rows["serving"].accuracy is None) == (name == "candidate")
        assert os.listdir(f"{tmp_path}/{name}") == [name]
        assert load_forest(f"{tmp_path}/{name}/{name}").getNumTrees == 100
