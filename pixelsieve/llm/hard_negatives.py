"""Mine hard negatives: for an anchor and a like-labelled positive, the best rows of other labels just below it.

Scores are inner products of whole-number vectors. Few of them need working out, because
one-bit codes bound the others:

* A fixed rotation spreads each vector over all its components. Its signs are the first
  code; the signs of what that code leaves over, at half the weight, are the second, and so on. The codes
  together are one code vector, stored with its alignment: the factor that brings it closest to the vector.
* The inner product of two coded vectors follows from counts of differing bits. What
  the codes leave over of both vectors bounds the error by the Cauchy-Schwarz inequality, so the
  true score always lies in a known interval.
* Only rows whose interval can reach the best few are scored, in whole numbers.

Rows and anchors meet in blocks of bounded size, dealt by hashes of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.session import ship_package, work_path

SCALE = 256
N_CODES = 6
#: The weight of the first code, in standard deviations of a component; the codes reach up to twice as far.
FIRST_WEIGHT = 1.5
ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 1024
CODED = "id long, label long, anchor boolean, width int, vector binary, bits binary, alignment double, rest double, length double"
MATCHES = "anchor_id long, of long, other_id long, score long"


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


class Codes(NamedTuple):
    """Coded vectors, with ``N_CODES`` bit strings each, in 64-bit words."""

    bits: np.ndarray       # codes x words x vectors
    alignment: np.ndarray
    rest: np.ndarray       # the length of what the aligned code vector leaves over
    length: np.ndarray     # the length of the coded vector


def encode(vectors: np.ndarray) -> Codes:
    n, width = vectors.shape
    turned = vectors @ rotation(width)
    length = np.sqrt((turned ** 2).sum(1))
    unit = FIRST_WEIGHT * length[:, None] / np.sqrt(width)
    code_vector = np.zeros((n, width))
    bits = np.zeros((N_CODES, n, -(-width // 64) * 8), dtype=np.uint8)
    for code in range(N_CODES):
        signs = turned >= code_vector * unit
        code_vector += np.where(signs, 0.5 ** code, -0.5 ** code)
        bits[code, :, :-(-width // 8)] = np.packbits(signs, axis=1)
    alignment = (turned * code_vector).sum(1) / (code_vector ** 2).sum(1)
    rest = np.sqrt(((turned - alignment[:, None] * code_vector) ** 2).sum(1))
    return Codes(np.ascontiguousarray(bits.view(np.uint64).transpose(0, 2, 1)), alignment, rest, length)


def score_bounds(anchors: Codes, i: int, rows: Codes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each row can have with the ``i``-th anchor."""
    weights = 0.5 ** np.arange(N_CODES)
    estimate = np.full(len(rows.rest), width * weights.sum() ** 2)
    for code, weight in enumerate(weights):
        differing = np.bitwise_count(rows.bits ^ anchors.bits[code, None, :, i:i + 1]).sum(1, dtype=np.uint16 if width < 1 << 16 else np.int64)
        estimate -= 2 * weight * (weights @ differing)
    estimate *= anchors.alignment[i] * rows.alignment
    # <q, v> - <q', v'> = <q, v - v'> + <q - q', v'>, and the aligned v' is never longer than v
    error = anchors.length[i] * rows.rest + anchors.rest[i] * rows.length + 1e-9 * anchors.length[i] * rows.length
    return estimate - error, estimate + error


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths).tolist():
            part = batch.filter(pa.array(widths == width))
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.floor(SCALE * values).reshape(len(part), width)
            codes = encode(whole)
            as_bytes = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "label", "anchor", "width")), as_bytes(whole.astype(np.int64)),
                 as_bytes(codes.bits.transpose(2, 0, 1)), *map(pa.array, codes[1:])],
                ["id", "label", "anchor", "width", "vector", "bits", "alignment", "rest", "length"])


class Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes


def _block(table: pa.Table, width: int) -> Block:
    joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    n = len(table)
    return Block(table.column("id").to_numpy(), table.column("label").to_numpy(), joined("vector", np.int64).reshape(n, width),
                 Codes(np.ascontiguousarray(joined("bits", np.uint64).reshape(n, N_CODES, -1).transpose(1, 2, 0)),
                       *(table.column(name).to_numpy() for name in ("alignment", "rest", "length"))))


def best_rows(rows: Block, vector: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, least: float,
              most: float, k: int) -> list[tuple[int, int]]:
    """Ids and scores of the ``k`` best ``wanted`` rows that score from ``least`` to ``most``; ties by smaller id.

    ``low`` and ``high`` bound the scores; only rows that can be among the best are scored.
    """
    possible = wanted & (high >= least) & (low <= most)
    sure = low[possible & (low >= least) & (high <= most)]
    if len(sure) > k:
        possible &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
    at = np.flatnonzero(possible)
    scores = rows.vectors[at] @ vector
    inside = (scores >= least) & (scores <= most)
    at, scores = at[inside], scores[inside]
    order = np.lexsort((rows.ids[at], -scores))[:k]
    return list(zip(rows.ids[at[order]].tolist(), scores[order].tolist()))


def _match(k: int, percent: int | None):
    """Best rows of one block for the anchors of another: of the same label, or below each positive of other labels."""
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, int | None, int, int]] = []
        if len(rows) and len(anchors):
            width = rows.column("width")[0].as_py()
            ours, theirs = _block(rows, width), _block(anchors, width)
            positives = anchors.column("positives").to_pylist() if percent else [None] * len(anchors)
            for i, (anchor, label, vector) in enumerate(zip(theirs.ids.tolist(), theirs.labels, theirs.vectors)):
                low, high = score_bounds(theirs.codes, i, ours.codes, width)
                if not percent:
                    wanted = (ours.labels == label) & (ours.ids != anchor)
                    found += [(anchor, None, *hit) for hit in best_rows(ours, vector, wanted, low, high, -np.inf, np.inf, k)]
                    continue
                for positive in positives[i]:
                    top = positive["score"]
                    found += [(anchor, positive["id"], *hit) for hit in best_rows(
                        ours, vector, ours.labels != label, low, high, -(-percent * top // 100), top, k)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "of", "other_id", "score"])
    return run


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80,
                        id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition on ``vectors``. Components x count as floor(256 x), and a score is the inner
    product with the anchor; scores must fit 64 bits. The positives are the anchor's best ``n_positives`` other rows of its
    label. The negatives of each are the best ``n_negatives`` rows of other labels with at least
    ``percent`` percent of its score and at most all of it. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Vectors of
    different lengths never meet. Of rows that repeat an id, the one with the smallest label and vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_path(spark, "hard-negatives")
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors.select(F.col(id_column).alias("id"), F.struct(
        F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"),
        anchors.alias("anchor")).alias("row")) \
        .where("id is not null").select("id", "row", F.col("row.vector").alias("vector")) \
        .where(F.col("row.label").isNotNull() & (F.size("vector") > 0) & ~broken) \
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").withColumn("width", F.size("vector")) \
        .mapInArrow(_encode, CODED).write.parquet(f"{folder}/coded")
    coded, asking = spark.read.parquet(f"{folder}/coded"), spark.read.parquet(f"{folder}/coded").where("anchor")
    n_rows, n_anchors = coded.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = -(-n_rows // ROWS_PER_BLOCK) or 1, -(-n_anchors // ANCHORS_PER_BLOCK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    in_blocks = coded.withColumn("row_block", dealt(row_blocks)).withColumn("anchor_block", every(anchor_blocks))

    def best(asked: DataFrame, k: int, percent: int | None) -> DataFrame:
        """The best rows of all blocks for each anchor, or for each of its positives, with their ranks."""
        asked = asked.withColumn("anchor_block", dealt(anchor_blocks)).withColumn("row_block", every(row_blocks))
        keys = ["row_block", "anchor_block", "width"]
        order = Window.partitionBy("anchor_id", "of").orderBy(F.col("score").desc(), "other_id")
        return in_blocks.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_match(k, percent), MATCHES) \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    best(asking, n_positives, None).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives")
    negatives = best(asking.join(positives, "id"), n_negatives, percent)
    scores = positives.select(F.col("id").alias("anchor_id"), F.inline("positives").alias("of", "positive_score"))
    return negatives.join(scores, ["anchor_id", "of"]).select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
