"""Rebuild conversations from messages that quote each other.

A message is its own text and, behind ``>`` marks, what it answers. Every message offers
hashes of its whole body, of its body down to each quote level, and of each paragraph of its
own text, alone and with the paragraph that it answers. A reply looks up the passages that it
quotes, the outermost level first, and so finds the message that it answers. Many messages can
hold the same passage, such as a greeting; the latest before the reply counts, and a common
paragraph by itself counts only where nothing else is found. Following the answers to their
first message gives the conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.session import ensure_checkpoint_dir, ship_package

MARKS = re.compile(r"[ \t]*((?:>[ \t]?)*)(.*)", re.S)
#: The line that mail programs put before a quotation, in the languages of the corpus.
INTRODUCTION = re.compile(r".{0,200}\b(wrote|schrieb|a écrit|escribió)[^:]{0,80}:\s*")

#: Ranks of a quote level: whole body, body without its deeper quotations, answering paragraph, paragraph alone.
KINDS, ALONE = 4, 3
#: Stretches of ids over which the holders of a common passage are spread.
STRETCHES = 64


def quote_levels(text: str) -> list[tuple[int, str]]:
    """The stretches of one quote level as (level, text); lines that introduce a quotation are left out."""
    found: list[tuple[int, list[str]]] = []
    for line in text.splitlines():
        marks, rest = MARKS.fullmatch(line).groups()
        level = marks.count(">")
        if found and found[-1][0] == level:
            found[-1][1].append(rest)
        else:
            if found and level > found[-1][0]:
                while found[-1][1] and not found[-1][1][-1].strip():
                    found[-1][1].pop()
                if found[-1][1] and INTRODUCTION.fullmatch(found[-1][1][-1]):
                    found[-1][1].pop()
            found.append((level, [rest]))
    return [(level, "\n".join(lines).strip()) for level, lines in found if any(x.strip() for x in lines)]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(text.lower().split())) - (1 << 63)


def body_hash(levels: list[tuple[int, str]], outer: int, deepest: int | None = None) -> int:
    """The hash of what stands at quote level ``outer`` or deeper, as the message that wrote it there.

    With ``deepest``, it is the hash of a body whose deeper quotations were left out.
    """
    return _hash("\n".join([*(["cut"] if deepest is not None else []), *(
        f"{level - outer} {text}" for level, text in levels if level >= outer and (deepest is None or level <= deepest))]))


def _paragraphs(levels: list[tuple[int, str]], level: int) -> list[str]:
    return [p for k, text in levels if k == level for p in re.split(r"\n\s*\n", text)]


def passages(levels: list[tuple[int, str]], level: int) -> list[tuple[int, int]]:
    """What identifies the message at a quote level, as (kind, hash): its body, then each paragraph with what it answers, then alone."""
    own, answered = _paragraphs(levels, level), _paragraphs(levels, level + 1)
    return [(0, body_hash(levels, level)), *((2, _hash(f"{p}\n> {answered[0]}")) for p in own if answered), *((ALONE, _hash(p)) for p in own)]


def _read_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, offers, quotes = [], [], []
        for text in batch.column("text").to_pylist():
            levels = quote_levels(text or "")
            depths = sorted({level for level, _ in levels})
            own.append("\n\n".join(x for level, x in levels if level == 0))
            offers.append(list({*(h for _, h in passages(levels, 0)), *(body_hash(levels, 0, k) for k in depths[:-1])})
                          if 0 in depths else [])
            quotes.append([(KINDS * level + kind, h) for level in depths if level
                           for kind, h in [*passages(levels, level), (1, body_hash(levels, level, depths[-1]))]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(own, pa.string()), pa.array(offers, pa.list_(pa.int64())),
             pa.array([[{"rank": r, "hash": h} for r, h in x] for x in quotes],
                      pa.list_(pa.struct([("rank", pa.int32()), ("hash", pa.int64())])))], ["id", "own", "offers", "quotes"])


def _latest_before(asked: DataFrame, offers: DataFrame, bounds: list[int]) -> DataFrame:
    """``asked`` with ``source``, the latest message before ``id`` that offers ``hash``.

    ``bounds`` cut the ids into stretches, so that a passage of very many messages is spread over tasks.
    """
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x <= F.col("id")))
    rows = asked.withColumn("source", F.lit(None).cast("long")).unionByName(
        offers.withColumn("source", F.col("id")), allowMissingColumns=True).withColumn("part", part).repartition("hash", "part")
    inside = Window.partitionBy("hash", "part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("hash", "part").agg(F.max("source").alias("latest")) \
        .select("hash", "part", F.max("latest").over(before).alias("carried"))
    return rows.withColumn("near", F.max("source").over(inside)).where("rank is not null").join(carried, ["hash", "part"]) \
        .select(*asked.columns, F.coalesce("near", "carried").alias("source"))


def link_quotations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Each message's id, ``thread_id``, ``parent_id``, ``depth`` and ``text`` without quotations.

    Ids are whole numbers that grow with time, so a conversation in the order of its ids
    has every reply after the message it answers. A reply answers an earlier message: the one
    whose whole body it quotes, else one that shares a paragraph. Of messages that share the same
    passage with it, it answers the latest before it. Without a quotation that is found, a message starts a thread and has no
    parent. Null texts are empty; rows with a null id are returned without a thread; rows
    that repeat an id are returned as often and count as one message.
    """
    spark = messages.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    read = messages.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _read_messages, "id long, own string, offers array<long>, quotes array<struct<rank: int, hash: long>>").checkpoint()
    offers = read.where("id is not null").select("id", F.explode("offers").alias("hash"))
    holders = offers.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    asked = read.select("id", F.inline("quotes")).join(holders, "hash").where("first < id").checkpoint()
    found = asked.where("last < id").withColumn("source", F.col("last"))
    between = asked.where("last >= id and first < last")
    if between.limit(1).count():
        bounds = read.approxQuantile("id", [k / STRETCHES for k in range(1, STRETCHES)], 0.002)
        shared = between.select("hash").distinct()
        found = found.unionByName(_latest_before(between, offers.join(shared, "hash", "left_semi"), sorted({int(x) for x in bounds})))
    common = (F.pmod("rank", F.lit(KINDS)) == ALONE) & (F.col("first") < F.col("last"))
    answers = found.groupBy("id").agg(F.min(F.struct(common.alias("common"), "rank", F.when(common, F.col("n")).alias("n"),
                                                     (-F.col("source")).alias("late"))).alias("best")) \
        .select("id", (-F.col("best.late")).alias("parent_id"))
    parents = answers.checkpoint()
    # each round doubles how far a message sees towards the start of its thread; those that see it are settled
    moving = parents.select("id", F.col("parent_id").alias("thread_id"), F.lit(1).alias("depth"))
    settled = moving.limit(0)
    while True:
        ahead = settled.union(moving).toDF("thread_id", "further", "more")
        stepped = moving.join(ahead, "thread_id", "left").select(
            "id", F.coalesce("further", "thread_id").alias("thread_id"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("further").isNotNull().alias("moved")).checkpoint()
        settled = settled.union(stepped.where("not moved").drop("moved"))
        moving = stepped.where("moved").drop("moved")
        if not moving.limit(1).count():
            break
    places = parents.join(settled, "id")
    return read.join(places, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("thread_id", "id").alias("thread_id"), "parent_id",
        F.when(F.col("id").isNotNull(), F.coalesce("depth", F.lit(0))).alias("depth"), F.col("own").alias("text"))
