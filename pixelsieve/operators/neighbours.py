"""Images that are probably filed under the wrong class: most of the images like them carry the other label.

The index cuts the embeddings into cells around pivots, embeddings picked by their hashes. An image looks for its
neighbours in the few cells whose pivots are most like it. There are never more than ``MOST_PIVOTS`` pivots,
so they fit every task; a cell that grows large is searched in blocks by as many tasks.

Equal embeddings are one point of the index with its first few origins, so a picture that a third of the corpus
repeats does not fill a cell.

Each image travels to all cells it looks into, so its embedding is compressed once, without loss, before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.session import ship_package, work_path
from pixelsieve.sources.sinks import write_and_read_back

CELL_SIZE = 2000
MOST_PIVOTS = 4096
PROBES = 12
BLOCK = 4096


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Embeddings scaled to length 1; zeros stay."""
    length = np.sqrt((values.astype(np.float64) ** 2).sum(1, keepdims=True))
    return np.divide(values, length, out=np.zeros_like(values), where=length > 0, casting="same_kind")


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long embeddings as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def packed(values: np.ndarray) -> pa.Array:
    """Each row of a float matrix compressed, with the first bytes of all its values together, then the second ones, and so on."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1, 4).transpose(0, 2, 1))
    codec = pa.Codec("zstd")
    return pa.array([codec.compress(row.tobytes(), asbytes=True) for row in planes], pa.binary())


def unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The matrix, ``width`` values wide, that ``packed`` compressed."""
    codec = pa.Codec("zstd")
    data = b"".join(codec.decompress(row, 4 * width, asbytes=True) for row in column.to_pylist())
    planes = np.frombuffer(data, np.uint8).reshape(len(column), 4, width)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.float32).reshape(len(column), width)


def _find_cells(pivots, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = matrix(batch.column("embedding"))
                cells = np.argsort(-(unit_vectors(values) @ pivots.value.T), axis=1, kind="stable")[:, :probes]
                yield pa.RecordBatch.from_arrays([batch.column("point"), packed(values), pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                                 ["point", "packed", "cells"])
    return run


def _nearest(k: int, width: int):
    def run(asking: pa.Table, known: pa.Table) -> pa.Table:
        rows: list = []
        if len(asking) and len(known):
            ours, theirs = asking.column("point").to_numpy(), known.column("point").to_numpy()
            vectors, others = (unit_vectors(unpacked(t.column("packed"), width)) for t in (asking, known))
            for start in range(0, len(ours), 256):
                alike = vectors[start:start + 256] @ others.T
                alike[ours[start:start + 256, None] == theirs] = -np.inf
                best = np.argpartition(-alike, min(k, len(theirs)) - 1, axis=1)[:, :k]
                rows += [(int(ours[start + i]), int(theirs[j]), float(alike[i, j])) for i, js in enumerate(best) for j in js if alike[i, j] > -np.inf]
        columns = list(zip(*rows)) or [()] * 3
        return pa.table({"point": pa.array(columns[0], pa.int64()), "other": pa.array(columns[1], pa.int64()), "alike": pa.array(columns[2], pa.float64())})
    return run


def nearest_points(points: DataFrame, k: int = 10, cell_size: int = CELL_SIZE, probes: int = PROBES) -> DataFrame:
    """``point``, ``other`` and ``alike``, the cosine similarity, for the ``k`` nearest others of each point.

    ``points`` are stored rows with a distinct ``point`` number and an ``embedding`` of equal length.
    """
    spark = points.sparkSession
    folder = work_path(spark, "neighbours")
    n_pivots = min(MOST_PIVOTS, -(-points.count() // cell_size)) or 1
    picked = points.orderBy(F.xxhash64("point")).limit(n_pivots).select("embedding").toArrow()
    directions = unit_vectors(matrix(picked.column(0).combine_chunks())) if len(picked) else np.zeros((0, 0), np.float32)
    pivots, width = spark.sparkContext.broadcast(directions), directions.shape[1]
    placed = lambda: points.select("point", "embedding").mapInArrow(
        _find_cells(pivots, probes), "point long, packed binary, cells array<int>")
    stored = write_and_read_back(spark, placed(), f"{folder}/cells")
    sizes = stored.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # each block of a cell's points meets each part of those that look into the cell; one row for each pivot is broadcast
    known = stored.withColumn("cell", F.col("cells")[0]).join(F.broadcast(sizes), "cell") \
        .withColumn("block", part).withColumn("part", every).select("cell", "block", "part", "point", "packed")
    asking = spark.read.parquet(f"{folder}/cells").select("point", "packed", F.explode("cells").alias("cell")).join(F.broadcast(sizes), "cell") \
        .withColumn("part", part).withColumn("block", every).select("cell", "block", "part", "point", "packed")
    keys = ["cell", "block", "part"]
    found = asking.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(_nearest(k, width), "point long, other long, alike double")
    order = Window.partitionBy("point").orderBy(F.col("alike").desc(), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def suspect_labels(features: DataFrame, k: int = 10, cell_size: int = CELL_SIZE, probes: int = PROBES) -> DataFrame:
    """``origin``, ``label``, ``neighbours``, ``other_share`` and ``suspect`` for each row with a distinct origin.

    ``neighbours`` are the ``k`` origins with the most similar embeddings, the most similar first; ``other_share``
    is the share of them with another label, null without any. Above one half, the row is suspect.
    """
    spark = features.sparkSession
    ship_package(spark)
    folder = work_path(spark, "suspect-labels")
    rows = write_and_read_back(spark, features.select("origin", "label", "embedding", F.xxhash64("embedding").alias("point")), f"{folder}/rows")
    points = write_and_read_back(spark, rows.select("point", "embedding").dropDuplicates(["point"]), f"{folder}/points")
    first = Window.partitionBy("point").orderBy("origin")
    members = rows.select("point", "origin", "label").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1) \
        .groupBy("point").agg(F.array_sort(F.collect_list(F.struct("origin", "label"))).alias("members"))
    others = nearest_points(points, k, cell_size, probes).join(members.withColumnRenamed("point", "other"), "other").groupBy("point").agg(
        F.sort_array(F.collect_list(F.struct("alike", "other", "members")), asc=False).alias("found"))
    lists = members.join(others, "point", "left").select("point", F.slice(F.concat(
        "members", F.coalesce(F.flatten("found.members"), F.array().cast("array<struct<origin:string,label:int>>"))), 1, 2 * k + 1).alias("near"))
    near = F.slice(F.filter("near", lambda x: x["origin"] != F.col("origin")), 1, k)
    differ = F.size(F.filter("near", lambda x: x["label"] != F.col("label")))
    return rows.select("origin", "label", "point").join(lists, "point").withColumn("near", near).select(
        "origin", "label", F.col("near.origin").alias("neighbours"),
        F.when(F.size("near") > 0, differ / F.size("near")).alias("other_share")).withColumn("suspect", F.coalesce(F.col("other_share") > 0.5, F.lit(False)))
