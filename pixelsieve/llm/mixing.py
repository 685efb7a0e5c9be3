"""Mix sources of documents to target weights, with every document taken a whole number of times.

A source whose target is 1.4 times its size takes each of its documents once and, with
a chance of 0.4, once more. Independent draws would miss the target by chance. Pivotal
rounding keeps it: of two documents with undecided chances, one gives words to the
other until the chance of one is 0 or 1, which leaves the expected words and their sum
as they are. One undecided document remains of each group; the groups' remainders meet
in larger groups, as in a reduction tree, until one document of each source is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import text_slices, word_bounds
from pixelsieve.session import ship_package, work_path

GROUP = 4096


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(word_bounds(part.data, part.offsets)[2]) for part in text_slices(batch.column("text"))]
        sizes = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "source")), pa.array(sizes, pa.int64())],
                                         ["id", "source", "size"])


def with_word_counts(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``id``, ``source`` and ``size``: the runs of anything but ASCII white space; none in a null text."""
    ship_package(documents.sparkSession)
    kinds = dict(documents.dtypes)
    return documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                            F.col(text_column).alias("text")).mapInArrow(
        _count_words, f"id {kinds[id_column]}, source {kinds[source_column]}, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """The words that the mix should take of each source.

    ``sizes`` has ``source``, ``source_size`` and ``n_documents``. The sources in order, null
    last, take the ``weights`` in turn. They share the words of all sources by weight; no
    target exceeds ``most`` times its source's size, and the others share what is left over.
    """
    # one row for each source: these windows see the list of sources, not the documents
    ranked = sizes.withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("at") % len(weights) + 1).cast("int")).cast("double")) \
        .withColumn("cap", F.col("source_size") * float(most))
    # the sources that fill up first come first; the level at which the others stand is the highest that occurs
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "at")
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything)) \
        .select("source", "source_size", "n_documents", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def settle(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> int:
    """Round ``chances`` in place, pair by pair; returns the row left undecided, or -1.

    The sum of sizes times chances stays as it is. ``draws`` are uniform numbers, one for each row.
    """
    held = -1
    for i in np.flatnonzero((chances > 0) & (chances < 1)).tolist():
        if held < 0:
            held = i
            continue
        a, b = chances[held] * sizes[held], chances[i] * sizes[i]
        up = min(sizes[held] - a, b)    # words that ``held`` can take from ``i``
        down = min(a, sizes[i] - b)     # words that it can give
        moved = up if draws[i] * (up + down) < down else -down
        full_held, full_i = sizes[held] - a <= moved or a <= -moved, b <= moved or sizes[i] - b <= -moved
        chances[held] = float(moved > 0) if full_held else (a + moved) / sizes[held]
        chances[i] = float(moved < 0) if full_i else (b - moved) / sizes[i]
        if full_held:
            held = -1 if full_i else i
    return held


def _settle_group(last: bool):
    def run(table: pa.Table) -> pa.Table:
        order = np.lexsort((table.column("size").to_numpy(), table.column("draw").to_numpy()))
        table = table.take(pa.array(order))
        chances = np.array(table.column("chance").to_numpy())
        draws = np.random.default_rng(int(table.column("draw")[0].as_py() * (1 << 53))).random(len(chances) + 1)
        left = settle(table.column("size").to_numpy().astype(float), chances, draws)
        if last and left >= 0:
            chances[left] = float(draws[-1] < chances[left])
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))
    return run


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: ``copies``, with its id, ``source``, ``size``, ``source_size`` and ``target``.

    Sizes and targets are words. The words taken of a source miss its target by less than
    one document. No document is taken more than ``most`` times, rounded up. Null sources form a
    source of their own. Documents without words are taken as often as others are at least.
    The draws come from ``seed``, the id and the size, so another run gives the same mix; rows
    that repeat an id are separate documents.
    """
    spark = documents.sparkSession
    folder = work_path(spark, "mixing")
    with_word_counts(documents, id_column, text_column, source_column).write.parquet(f"{folder}/sizes")
    counted = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(counted.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), "id", "size")
    counted.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own") \
        .withColumn("whole", F.floor(rate)).withColumn("chance", F.when(F.col("size") > 0, rate - F.col("whole")).otherwise(0.0)) \
        .withColumn("draw", F.pmod(F.xxhash64(F.lit(seed + 1), "id", "size"), F.lit(1 << 53)) / float(1 << 53)) \
        .withColumn("n_groups", F.ceil(F.col("n_documents") / GROUP)) \
        .withColumn("part", F.pmod(key, "n_groups")).write.parquet(f"{folder}/0")
    level, done = 0, []
    while True:
        now = spark.read.parquet(f"{folder}/{level}")
        groups = now.agg(F.max("n_groups")).first()[0] or 1
        settled = now.groupBy("source", "part").applyInArrow(_settle_group(groups == 1), now.schema)
        settled.write.parquet(f"{folder}/settled-{level}")
        settled = spark.read.parquet(f"{folder}/settled-{level}")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~open_))
        if groups == 1:
            break
        level += 1
        settled.where(open_).withColumn("n_groups", F.ceil(F.col("n_groups") / GROUP)) \
            .withColumn("part", F.pmod("part", "n_groups")).write.parquet(f"{folder}/{level}")
    result = done[0]
    for more in done[1:]:
        result = result.unionAll(more)
    return result.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size",
                         "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
