"""Training, scoring and persistence of the detector's MLlib classifiers.

Training input is the feature set (latest usable extraction per origin with
a 0/1 label), widened to vectors only here. Before fitting it is
hash-partitioned and sorted by origin: a seeded forest depends on the
partitioning and row order of its input, so fixing both makes a refit
reproducible. Deep forests keep node ids cached and checkpoint them in the
shared checkpoint folder, so a lost executor does not restart the fit.

Every partition sends its own statistics of every tree node, which is most of
the work of a deep forest. Its trees are therefore fitted in parts, at the same
time, on fewer partitions than there are cores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelsieve.session import ensure_checkpoint_dir

#: So many parts of forests are fitted at the same time.
PARTS = 4
#: A forest that can't have more nodes than this on a level stays in one part.
NODES_IN_PART = 200_000
#: Most training rows of a partition, about 1.3 GB as MLlib keeps them.
ROWS_IN_PARTITION = 250_000


@dataclass(frozen=True)
class ForestParams:
    """The detector's forest: 100 Gini trees of depth up to 15 on sqrt feature subsets."""
    num_trees: int = 100
    max_depth: int = 15
    min_instances_per_node: int = 2
    feature_subset_strategy: str = "sqrt"
    impurity: str = "gini"
    max_bins: int = 32
    bootstrap: bool = True
    seed: int = 42
    cache_node_ids: bool = True
    checkpoint_interval: int = 10
    max_memory_mb: int = 256


@dataclass(frozen=True)
class LogisticParams:
    reg_param: float = 0.01
    elastic_net_param: float = 0.0
    max_iter: int = 100
    extra: dict = field(default_factory=dict)


def to_training_rows(feature_set: DataFrame) -> DataFrame:
    """origin, label (as double for MLlib), features vector."""
    return feature_set.select("origin", "label", F.col("label").cast("double").alias("label_d"),
                              array_to_vector("embedding").alias("features"))


def stable_order(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Partition by a hash of the origin and sort, so that a seeded fit always sees the same input.

    By default there are two partitions for each core at most: every partition sends its own statistics of
    every tree node, so more of them multiply the work of a deep forest.
    """
    spark = rows.sparkSession
    n = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return rows.repartition(n, "origin").sortWithinPartitions("origin")


def forest_estimator(params: ForestParams = ForestParams()) -> RandomForestClassifier:
    """The unfitted MLlib forest over the columns of ``to_training_rows``."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label_d", numTrees=params.num_trees,
        maxDepth=params.max_depth, minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy=params.feature_subset_strategy, impurity=params.impurity,
        maxBins=params.max_bins, bootstrap=params.bootstrap, seed=params.seed,
        cacheNodeIds=params.cache_node_ids, checkpointInterval=params.checkpoint_interval,
        maxMemoryInMB=params.max_memory_mb)


class Forest:
    """A random forest whose trees come from several MLlib models; each tree has one vote."""

    def __init__(self, parts: Sequence[RandomForestClassificationModel]):
        self.parts = list(parts)
        self.numFeatures = self.parts[0].numFeatures
        self.numClasses = self.parts[0].numClasses

    @property
    def trees(self) -> list:
        return [tree for part in self.parts for tree in part.trees]

    @property
    def getNumTrees(self) -> int:
        return sum(part.getNumTrees for part in self.parts)

    @property
    def toDebugString(self) -> str:
        return "\n".join(part.toDebugString for part in self.parts)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability``, the mean vote of all trees, and ``prediction``, the likeliest class."""
        names = [f"_votes_{i}" for i in range(len(self.parts))]
        for name, part in zip(names, self.parts):
            rows = part.transform(rows, {part.rawPredictionCol: name, part.probabilityCol: "", part.predictionCol: ""})
        votes = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), (vector_to_array(name) for name in names))
        shares = rows.withColumn("_shares", F.transform(votes, lambda x: x / self.getNumTrees))
        return shares.withColumn("probability", array_to_vector("_shares")).withColumn(
            "prediction", (F.array_position("_shares", F.array_max("_shares")) - 1).cast("double")).drop("_shares", *names)

    def write(self):
        return PipelineModel(self.parts).write()


def forest_parts(params: ForestParams, n_rows: int) -> list[ForestParams]:
    """The forests that are fitted for one of ``params``, with its trees dealt out and a seed each."""
    nodes = params.num_trees * min(2 ** params.max_depth, n_rows)
    n = max(1, min(PARTS, params.num_trees, nodes // NODES_IN_PART))
    return [replace(params, num_trees=len(range(i, params.num_trees, n)), seed=params.seed + 100_003 * i) for i in range(n)]


def forest_rows(train: DataFrame, params: ForestParams, partitions: int | None = None) -> DataFrame:
    """Training rows in a fixed order; for a forest in parts, on as few partitions as keep all cores busy."""
    n_rows = train.count()
    if partitions is None and len(forest_parts(params, n_rows)) > 1:
        cores = train.sparkSession.sparkContext.defaultParallelism
        partitions = max(2, -(-cores // PARTS), -(-n_rows // ROWS_IN_PARTITION))
    return stable_order(to_training_rows(train), partitions)


def fit_forests(wanted: Sequence[tuple[DataFrame, ForestParams]], n_rows: int) -> list[Forest]:
    """A forest for each pair of training rows, about ``n_rows``, and parameters; ``PARTS`` fits run at a time.

    Forests are split into parts only when there are too few of them to keep the cores busy.
    """
    spark = wanted[0][0].sparkSession
    ensure_checkpoint_dir(spark)
    parts = [(i, rows, part) for i, (rows, params) in enumerate(wanted)
             for part in (forest_parts(params, n_rows) if len(wanted) < PARTS else [params])]
    with ThreadPool(PARTS) as pool:
        fitted = pool.map(inheritable_thread_target(spark)(lambda part: forest_estimator(part[2]).fit(part[1])), parts, chunksize=1)
    return [Forest([model for (of, _, _), model in zip(parts, fitted) if of == i]) for i in range(len(wanted))]


def fit_random_forest(train: DataFrame, params: ForestParams = ForestParams(), partitions: int | None = None) -> Forest:
    """Fit the random forest on the feature set in a fixed order."""
    rows = forest_rows(train, params, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_forests([(rows, params)], rows.count())[0]
    finally:
        rows.unpersist()


def fit_logistic_regression(train: DataFrame, params: LogisticParams = LogisticParams(),
                            partitions: int | None = None) -> LogisticRegressionModel:
    """Fit MLlib logistic regression on the feature set in a fixed order."""
    rows = stable_order(to_training_rows(train), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=params.reg_param,
                                elasticNetParam=params.elastic_net_param, maxIter=params.max_iter,
                                **params.extra)
        return lr.fit(rows)
    finally:
        rows.unpersist()


def score(model, rows: DataFrame, keep: tuple[str, ...] = ("origin", "label")) -> DataFrame:
    """Classify rows with an ``embedding`` column: prediction, p_real, p_fake."""
    vectors = rows.select(*keep, array_to_vector("embedding").alias("features"))
    scored = model.transform(vectors)
    probs = vector_to_array(F.col("probability"))
    return scored.select(*keep, "prediction", probs[0].alias("p_real"), probs[1].alias("p_fake"))


def train_accuracy(model, rows: DataFrame) -> float:
    """Share of ``rows`` the model predicts correctly (one aggregate)."""
    scored = score(model, rows, keep=("label",))
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def save_model(model, path: str) -> None:
    """Save a fitted model, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_forest(path: str) -> Forest:
    """Load a saved random forest, also one that was saved as a single MLlib model."""
    model = DefaultParamsReader.loadParamsInstance(path, SparkSession.active())
    return Forest(model.stages if isinstance(model, PipelineModel) else [model])


def load_logistic(path: str) -> LogisticRegressionModel:
    """Load a saved logistic regression model."""
    return LogisticRegressionModel.load(path)


def forest_summary(spark: SparkSession, model: Forest, n_train: int,
                   accuracy: float) -> DataFrame:
    """One row describing a fitted forest and its training fit."""
    depth = max(tree.depth for tree in model.trees)
    return spark.createDataFrame(
        [(len(model.trees), model.numFeatures, model.numClasses, n_train, depth, accuracy)],
        "n_trees int, n_features int, n_classes int, train_rows bigint, max_depth int, train_accuracy double")


def logistic_summary(spark: SparkSession, model: LogisticRegressionModel, n_train: int,
                     accuracy: float) -> DataFrame:
    """One row describing a fitted logistic regression and its training fit."""
    return spark.createDataFrame(
        [(model.coefficients.size, n_train, float(model.intercept), accuracy)],
        "n_coefficients int, train_rows bigint, intercept double, train_accuracy double")
