"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelsieve.session import ensure_checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it reaches: columns ``node``, ``component``.

    ``links`` has two columns, ``a`` and ``b``, of comparable ids without nulls. Each
    round hangs the neighbours of a node on the smallest of them; the rounds grow with
    the logarithm of the longest chain. Only aggregates and joins on a node are used,
    so a node may have any number of links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    before, after = None, _state(now)
    while before != after:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        now = hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least).distinct().checkpoint()
        before, after = after, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(now.select("b", "b")).distinct()
