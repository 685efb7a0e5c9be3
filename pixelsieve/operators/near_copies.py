"""Held-out pictures that are nearly training pictures, such as enlarged or recompressed copies.

Pictures are compared by thumbnails of 8x8 cells with a mean of red, green and blue each. Two are near if no
value differs by more than a tolerance. A few of the values, cut into intervals, name a bucket.
Training thumbnails lie in one bucket, and each held-out one looks into all that its tolerance reaches, so no near
pair is missed. Equal thumbnails are compared once, however many pictures have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelsieve.functions import tensors
from pixelsieve.operators.pixels import binary_parts, shape_groups, stack_rows
from pixelsieve.session import ship_package, work_path
from pixelsieve.sources.sinks import write_and_read_back

SIDE = 8
#: Values of a thumbnail that name its bucket: cells spread over the picture, of changing colour.
BUCKET_VALUES = tuple(3 * cell + colour for cell, colour in ((9, 0), (14, 1), (27, 2), (28, 0), (35, 1), (36, 2), (49, 0), (54, 1)))
INTERVAL = 24
#: Thumbnails whose buckets go out together, and values of pictures that are summed at once: both bound a task's memory.
ROWS_AT_ONCE, VALUES_AT_ONCE = 1000, 1 << 21


def thumbnail(stack: np.ndarray) -> np.ndarray:
    """Mean colours of 8x8 cells, rounded with halves up, for pictures of one shape with sides of 8 at least."""
    rgb = tensors.to_rgb(stack, "rgb").astype(np.int64)
    _, height, width, _ = rgb.shape
    rows, columns = (np.arange(SIDE + 1) * side // SIDE for side in (height, width))
    sums = np.add.reduceat(np.add.reduceat(rgb, rows[:-1], axis=1), columns[:-1], axis=2)
    n = np.diff(rows)[:, None, None] * np.diff(columns)[None, :, None]
    return ((2 * sums + n) // (2 * n)).astype(np.uint8).reshape(len(stack), -1)


def _thumbnails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list = [None] * len(batch)
        offsets, values = binary_parts(batch.column("data"))
        for height, width, channels, rows in shape_groups(*(batch.column(c).to_numpy().astype(np.int64) for c in ("height", "width", "n_channels"))):
            step = max(1, VALUES_AT_ONCE // (3 * height * width))
            for start in range(0, len(rows), step):
                some = rows[start:start + step]
                stack = stack_rows(offsets, values, some, height * width * channels).reshape(-1, height, width, channels)
                for at, row in zip(some, thumbnail(stack)):
                    found[at] = row.tobytes()
        yield pa.RecordBatch.from_arrays([batch.column("origin"), batch.column("is_train"), pa.array(found, pa.binary())],
                                         ["origin", "is_train", "thumbnail"])


def _with_buckets(tolerance: int):
    """The bucket of each thumbnail, or all buckets that the tolerance reaches."""
    weights = 11 ** np.arange(len(BUCKET_VALUES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, ROWS_AT_ONCE) for b in batches for start in range(0, len(b), ROWS_AT_ONCE)):
            rows, buckets = [], []
            for i, row in enumerate(batch.column("thumbnail").to_pylist()):
                values = np.frombuffer(row, np.uint8)[list(BUCKET_VALUES)].astype(int)
                reached = [range(max(v - tolerance, 0) // INTERVAL, (v + tolerance) // INTERVAL + 1) for v in values]
                own = [int(weights @ x) for x in product(*reached)]
                rows += [i] * len(own)
                buckets += own
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns, pa.array(buckets, pa.int64())],
                                             ["id", "thumbnail", "bucket"])
    return run


def _compare(tolerance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.int16)
                          for c in ("thumbnail", "other"))
            distance = np.abs(one - other).max(axis=1).astype(np.int32) if len(batch) else np.zeros(0, np.int32)
            near = pa.array(distance <= tolerance)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("train_id"), pa.array(distance)],
                                             ["id", "train_id", "distance"]).filter(near)
    return run


def near_copies(pictures: DataFrame, tolerance: int = 4) -> DataFrame:
    """``origin``, ``n_train``, ``distance`` and ``nearest_train`` of each held-out picture near a training picture.

    ``pictures`` are valid images with flat columns and ``is_train``; those with a side below 8 pixels or
    without an origin take no part. ``n_train`` counts distinct training origins, ``distance`` is the smallest
    largest difference of two thumbnails, and ``nearest_train`` the first training origin at that distance.
    """
    spark = pictures.sparkSession
    ship_package(spark)
    folder = work_path(spark, "near-copies")
    usable = pictures.where(f"origin is not null and height >= {SIDE} and width >= {SIDE}")
    pictured = write_and_read_back(spark, usable.select("origin", "is_train", "height", "width", "n_channels", "data").mapInArrow(
        _thumbnails, "origin string, is_train boolean, thumbnail binary").withColumn("id", F.xxhash64("thumbnail"))
        .dropDuplicates(["origin", "is_train", "id"]), f"{folder}/thumbnails")
    train, held_out = pictured.where("is_train"), pictured.where("not is_train")

    distinct = lambda rows: rows.select("id", "thumbnail").dropDuplicates(["id"])
    with_buckets = "id long, thumbnail binary, bucket long"
    asked = distinct(held_out).mapInArrow(_with_buckets(tolerance), with_buckets)
    known = distinct(train).mapInArrow(_with_buckets(0), with_buckets).toDF("train_id", "other", "bucket")
    near = write_and_read_back(spark, asked.join(known, "bucket").mapInArrow(
        _compare(tolerance), "id long, train_id long, distance int"), f"{folder}/near")

    # most origins have one picture, so their numbers add up; the few with several are counted one by one
    several = train.groupBy("origin").agg(F.count("*").alias("n")).where("n > 1").select("origin", F.lit(1).alias("several"))
    holders = train.join(several, "origin", "left").groupBy(F.col("id").alias("train_id")).agg(
        F.count_if(F.col("several").isNull()).alias("n"), F.min("origin").alias("first"))
    # two pictures of one origin can be near the same thumbnail
    matched = held_out.select("origin", "id").join(near, "id").groupBy("origin", "train_id").agg(F.min("distance").alias("distance"))
    found = matched.join(holders, "train_id").groupBy("origin").agg(
        F.sum("n").alias("n"), F.min(F.struct("distance", "first")).alias("best"))
    repeated = train.join(several, "origin", "left_semi").select(F.col("id").alias("train_id"), F.col("origin").alias("train_origin"))
    more = matched.join(repeated, "train_id").groupBy("origin").agg(
        F.count_distinct("train_origin").alias("more"))
    return found.join(more, "origin", "left").select(
        "origin", (F.col("n") + F.coalesce("more", F.lit(0))).cast("long").alias("n_train"), "best.distance",
        F.col("best.first").alias("nearest_train"))
