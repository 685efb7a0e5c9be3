"""Feature-table operators: usable rows, latest extraction, vectors, splits."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.schemas import EMBEDDING_SIZE


def n_values(embedding: str = "embedding") -> Column:
    """Embedding length, NULL for a NULL embedding (0 for an empty one)."""
    e = F.col(embedding)
    return F.when(e.isNotNull(), F.size(e)).cast("int")


def is_usable(embedding: str = "embedding", size: int = EMBEDDING_SIZE) -> Column:
    """True when the embedding is non-NULL with exactly ``size`` values."""
    e = F.col(embedding)
    return F.coalesce(e.isNotNull() & (F.size(e) == size), F.lit(False))


def latest_per_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order``.

    A ``row_number() = 1`` filter lets Spark keep only each task's best row
    per key before the shuffle, so repeated keys add no shuffle volume.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_features(features: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Per origin, the latest extraction, a usable one winning ties.

    Usability is computed before the shuffle as a flag, so a caller that
    needs only keys lets Catalyst drop the embedding from the exchange.
    """
    ranked = features.withColumn("_usable", is_usable())
    latest = latest_per_key(ranked, "origin", [F.col("extracted_at").desc(), F.col("_usable").desc()])
    return latest if keep_flag else latest.drop("_usable")


def feature_set(features: DataFrame) -> DataFrame:
    """Training and test rows: latest extraction per origin, usable, labelled 0/1."""
    latest = latest_features(features, keep_flag=True)
    return latest.where(F.col("_usable") & F.col("label").isin(0, 1)).drop("_usable")


def embedding_to_vector(features: DataFrame, embedding: str = "embedding",
                        out: str = "features") -> DataFrame:
    """Widen float embeddings to dense double vectors; NULL embeddings are dropped."""
    return features.where(F.col(embedding).isNotNull()).withColumn(out, array_to_vector(F.col(embedding)))


def split_by_column(features: DataFrame, value: str, column: str = "split") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (NULL and other values excluded)."""
    return features.where(F.col(column) == F.lit(value))


def drop_failed_features(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejects): rows with an embedding, and the NULL ones with a reason."""
    kept = features.where(F.col("embedding").isNotNull())
    rejects = features.where(F.col("embedding").isNull()).withColumn("reason", F.lit("null_embedding"))
    return kept, rejects


def hash_unit(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an integer, over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def hash_split(rows: DataFrame, key: str = "origin", seed: int = 42,
               train_weight: float = 0.8) -> DataFrame:
    """Partitioning-independent split: a seeded hash of the key decides."""
    u = hash_unit(F.col(key), seed)
    return rows.select(key, u.alias("u")).withColumn(
        "split", F.when(F.col("u") < train_weight, "train").otherwise("test"))


def random_split(rows: DataFrame, key: str = "origin", seed: int = 42,
                 train_weight: float = 0.8) -> DataFrame:
    """Seeded uniform draw per row; stable for a fixed partitioning and row order."""
    return rows.select(key, F.when(F.rand(seed) < train_weight, "train").otherwise("test").alias("split"))


def stratified_split(rows: DataFrame, key: str = "origin", label: str = "label", seed: int = 42, percent: int = 80) -> DataFrame:
    """``key``, ``label`` and ``split``: exactly ``percent`` percent of each class, rounded, go to 'train'.

    They are the rows with the smallest seeded hashes, ties by key. Counts of hash prefixes tell which prefix
    holds the last row that a class gives; only rows with that prefix are ranked, so no task sorts a class.
    """
    hashed = rows.select(key, label, F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)).cast("binary")).alias("digest")) \
        .withColumn("prefix", F.substring("digest", 1, 4))
    in_class = Window.partitionBy(label)
    up_to = in_class.orderBy("prefix")
    borders = hashed.groupBy(label, "prefix").agg(F.count("*").alias("n")) \
        .withColumn("wanted", F.floor((F.sum("n").over(in_class) * percent + 50) / 100)) \
        .withColumn("through", F.sum("n").over(up_to)) \
        .where("through >= wanted and through - n < wanted") \
        .select(F.col(label).alias("class"), F.col("prefix").alias("border"), (F.col("wanted") - F.col("through") + F.col("n")).alias("left"))
    # one row for each class
    placed = hashed.join(F.broadcast(borders), F.col(label) == F.col("class"), "left")
    ranked = placed.where("prefix = border").withColumn(
        "rank", F.row_number().over(Window.partitionBy(label).orderBy("digest", key)))
    train = lambda condition: F.when(condition, "train").otherwise("test").alias("split")
    return placed.where("border is null or prefix <> border").select(key, label, train(F.col("prefix") < F.col("border"))) \
        .unionAll(ranked.select(key, label, train(F.col("rank") <= F.col("left"))))
