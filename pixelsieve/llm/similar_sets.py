"""Group documents whose sets of word shingles are alike, by an exact Jaccard join.

A document of n shingles that is alike to another misses at most a tenth of them
(for a similarity of 0.9). With all shingles in one global order, rare ones first, two
such documents therefore meet within a prefix of each. The join indexes signatures of
those prefixes:

* A rare shingle is a signature by itself.
* Frequent shingles fall into classes, and only pairs of one class are signatures. The
  prefix grows to make up for it: each class may hide one shared shingle.
* A small set can run out of shingles before that. Two such sets meet by the first
  shingles that they share, as many as any two different sets must share to be alike.

How frequent a shingle is comes from a count sketch of fixed size over all documents.
Its errors change the order, and so the speed, but never the result.

Documents with equal sets are one node. The nodes under a signature are first
compared with the one that has the fewest rare shingles, so a group of thousands of
copies needs as many comparisons as it has nodes. Nodes that are still apart from it are
then compared with the others.

Texts move only for pairs that can be alike, and only texts of such pairs: a bitmap of fixed size leaves out most others. Each set has a parity sketch: a bit for each
bucket of its hashes, set if the bucket holds an odd number of them. What two sets share
cancels out, so the bits in which their sketches differ never outnumber the shingles in
which the sets differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import LOWER, gram_hashes, mix, text_slices, words_of
from pixelsieve.llm.components import connected_components
from pixelsieve.session import ship_package, work_path

SLOTS = 1 << 21
BLOCKS = 64
CLASSES = 8
#: Bits of the bitmap of wanted ids; in a corpus with far more wanted ids than this, it lets more of the others pass.
FILTER_BITS = 1 << 24
COUNTED = ["id", "node", "size", "sketch", "block", "counts"]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; A-Z count as a-z.

    A text of fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    for part in text_slices(column):
        words = words_of(LOWER[part.data], part.offsets)
        grams = gram_hashes(words.hashes, width)
        for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if last - first >= width:
                yield np.unique(grams[first:last - width + 1])
            elif last > first:
                yield gram_hashes(words.hashes[first:last], last - first) + np.uint64(last - first)
            else:
                yield grams[:0]


def parity_sketch(found: np.ndarray) -> bytes:
    """A bit for each bucket, set if an odd number of hashes fall into it; about a bucket for each hash."""
    buckets = 1 << max(6, len(found).bit_length())
    odd = np.bincount((found & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """At least how many hashes are in only one of the two sets; the longer sketch is folded to the shorter."""
    long, short = sorted((np.frombuffer(x, np.uint8) for x in (one, other)), key=len, reverse=True)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(long ^ short).sum())


def _count_shingles(width: int):
    """One row for each document, then the task's count sketch in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.uint32)
        for batch in batches:
            nodes, sizes, sketches = [], [], []
            for found in shingle_sets(batch.column("text"), width):
                np.add.at(counts, found & np.uint64(SLOTS - 1), 1)
                nodes.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
                sizes.append(len(found))
                sketches.append(parity_sketch(found))
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], COUNTED)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(BLOCKS, pa.int64()) for _ in range(3)), pa.nulls(BLOCKS, pa.binary()),
                 pa.array(range(BLOCKS), pa.int32()),
                 pa.array([x.tobytes() for x in np.split(counts.astype(np.min_scalar_type(counts.max())), BLOCKS)], pa.binary())], COUNTED)
    return run


def _sum_block(table: pa.Table) -> pa.Table:
    """Add up the counts of all tasks; each task stored them as narrowly as they fit."""
    total = sum(np.frombuffer(x.as_py(), f"u{len(x.as_py()) * BLOCKS // SLOTS}").astype(np.uint64) for x in table.column("counts"))
    return pa.table({"block": table.column("block").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for counts that chance explains in a sketch this full, then one level for each doubling."""
    load = counts.mean()
    above = np.maximum(0, counts - (load + 4 * np.sqrt(load) + 4))
    return np.ceil(np.log2(above + 1)).astype(np.uint8)


def signatures(found: np.ndarray, levels: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Signatures of a set, each with the most shingles it can share with a set first met there."""
    n = len(found)
    missing = n - -(-percent * n // 100)
    level = levels[found & np.uint64(len(levels) - 1)]
    order = np.lexsort((found, level))
    rare = int((level == 0).sum())
    singles = found[order[:min(rare, missing + 1)]].view(np.int64).tolist()
    bounds = list(range(n, n - len(singles), -1))
    need = missing + 1 - len(singles)
    classes: dict[int, list[int]] = {}
    if need > 0:
        for shingle in found[order[rare:]].tolist():
            mates = classes.setdefault((shingle >> 7) % CLASSES, [])
            need -= bool(mates)
            mates.append(shingle)
            if not need:
                break
    pairs = [pair for mates in classes.values() for pair in combinations(mates, 2)]
    if pairs:
        both = np.array(pairs, dtype=np.uint64)
        singles += mix(both[:, 0] + mix(both[:, 1])).view(np.int64).tolist()
        bounds += [n - rare] * len(pairs)
    if need > 0:
        least = -(-percent // max(1, 100 - percent))
        mixed = mix(found[order[:missing + least]])
        for places in combinations(range(len(mixed)), least):
            singles.append(int(mixed[list(places)].sum(dtype=np.uint64).view(np.int64)))
            bounds.append(n - (places[-1] + 1 - least))
    return singles, bounds


def _sign(width: int, percent: int, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows: list[list] = [[], [], [], []]
            for found in shingle_sets(batch.column("text"), width):
                node = int(mix(found).sum(dtype=np.uint64).view(np.int64))
                if len(found) and node not in seen:
                    seen.add(node)
                    own, bounds = signatures(found, levels.value, percent)
                    for held, new in zip(rows, (own, [node] * len(own), [len(found)] * len(own), bounds)):
                        held += new
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows],
                                             ["signature", "node", "size", "most"])
    return run


def only_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``wanted``, and a few others. It spares a shuffle of all rows before an exact join."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()  # FILTER_BITS in all
    bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in parts:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    bitmap = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_wanted(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((bitmap.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return rows.where("id is not null").where(is_wanted(slot))


def _can_differ_so_little(percent: int):
    """Keep the pairs whose sketches allow that their sets are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = (batch.column(name).to_pylist() for name in ("sketch_a", "sketch_b", "size_a", "size_b"))
            kept = [(100 + percent) * least_difference(x, y) <= (100 - percent) * (m + n) for x, y, m, n in zip(*both)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _compare(width: int, percent: int):
    """Keep the pairs whose sets are alike; the two texts of a pair come together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width)):
                common = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return run


def _can_be_alike(x: str, y: str, percent: int) -> str:
    """Whether two sets can share enough shingles, by their sizes and by what each can share at most."""
    return f"least({x}most, {y}most) * {100 + percent} >= {percent} * ({x}size + {y}size)"


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each document's id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Two documents link when their sets of ``width``-word shingles share at least
    ``percent`` percent of their union. Words are runs of anything but ASCII white
    space, and A-Z count as a-z. A text without words, or null, links with nothing and is
    its own component; so is a row with a null id. Ids are whole numbers. Rows that repeat an
    id are returned as often and count as one if their texts are equal.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    folder = work_path(spark, "similar-sets")
    texts.mapInArrow(_count_shingles(width), "id long, node long, size long, sketch binary, block int, counts binary") \
        .write.option("compression", "zstd").parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    nodes = counted.where("block is null").select("id", "node", "size")
    blocks = counted.where("block is not null").select("block", "counts").groupBy("block") \
        .applyInArrow(_sum_block, "block int, counts binary").collect()  # one sketch of fixed size
    counts = np.zeros(SLOTS)
    for row in blocks:
        counts[row.block * (SLOTS // BLOCKS):][:SLOTS // BLOCKS] = np.frombuffer(row.counts, np.uint64)
    levels = spark.sparkContext.broadcast(frequency_levels(counts))

    # the nodes of each signature that several share, with the one that lacks least beside them
    alike = Window.partitionBy("signature")
    texts.where("id is not null").mapInArrow(
        _sign(width, percent, levels), "signature long not null, node long, size long, most long"
    ).repartition("signature").withColumns({
        "lead": F.min(F.struct((F.col("size") - F.col("most")).alias("lacks"), "node", "size", "most")).over(alike),
        "low": F.min("node").over(alike), "high": F.max("node").over(alike),
    }).where("low < high").drop("low", "high").write.option("compression", "zstd").parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    heads = nodes.where("size > 0 and id is not null").groupBy("node").agg(F.min("id").alias("head"))

    sketches = counted.where("size > 0 and id is not null").select("id", "sketch", "size")

    def write_links(pairs: DataFrame, name: str) -> DataFrame:
        """Compare pairs of nodes by the texts of their heads; write and return the links between heads."""
        pairs.distinct().join(heads.toDF("x", "a"), "x").join(heads.toDF("y", "b"), "y").select("a", "b") \
            .join(sketches.toDF("a", "sketch_a", "size_a"), "a").join(sketches.toDF("b", "sketch_b", "size_b"), "b") \
            .mapInArrow(_can_differ_so_little(percent), "a long, b long").write.parquet(f"{folder}/{name}-close")
        close = spark.read.parquet(f"{folder}/{name}-close")
        by_id = only_wanted(texts, close.select(F.explode(F.array("a", "b")).alias("id"))).repartition("id")
        close.join(by_id.toDF("a", "text_a"), "a").join(by_id.toDF("b", "text_b"), "b") \
            .mapInArrow(_compare(width, percent), "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def grouped(links: DataFrame) -> DataFrame:
        """Each node with its component."""
        return heads.join(connected_components(links).toDF("head", "component"), "head", "left") \
            .select("node", F.coalesce("component", "head").alias("component"))

    links = write_links(signed.where(f"node <> lead.node and {_can_be_alike('', 'lead.', percent)}")
                        .select(F.col("node").alias("x"), F.col("lead.node").alias("y")), "led")
    # nodes that share a signature share its lead; those that the lead did not link meet the others under it
    found = grouped(links)
    under = signed.where("node <> lead.node").groupBy(F.col("lead.node").alias("lead"), "node").agg(
        F.max("size").alias("size"), F.max("most").alias("most")).join(found, "node") \
        .join(found.toDF("lead", "led"), "lead")
    links = links.union(write_links(
        under.where("component <> led").alias("p").join(under.alias("q"), F.expr(
            f"p.lead = q.lead and p.component <> q.component and (q.component = q.led or p.component < q.component)"
            f" and {_can_be_alike('p.', 'q.', percent)}"))
        .select(F.col("p.node").alias("x"), F.col("q.node").alias("y")), "apart"))
    return nodes.join(grouped(links), "node", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"))
