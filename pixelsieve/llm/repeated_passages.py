"""Remove passages that an earlier document already holds, word for word.

Matching statistics against a suffix automaton of all earlier documents would tell,
for each word, how long a run that ends there is already known. One automaton of a
whole corpus fits nowhere, so the reference text is dealt out in shards:

1. Every run of ``window`` words holds an anchor, a short gram chosen by its hash
   alone. Anchors of a single document can start no repeat and are dropped. The first
   document that holds an anchor owns it.
2. Documents send the text around their shared anchors to the shards of the owners.
   Equal stretches of one batch travel once, with the places where they stand.
3. Each shard streams its stretches in document order through its automaton, notes
   the windows that it knows, and adds those that it does not. A shard's automaton
   so holds each passage once.

A shard's automaton stays with the task that reads the shard. Sending every automaton
to every document would cost the square of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import anchors, gram_hashes, text_slices, words_of
from pixelsieve.llm.suffix_automaton import SuffixAutomaton
from pixelsieve.session import ship_package

#: Stands for a null id in joins.
NO_ID = -1 << 63


def _gram(window: int) -> int:
    return max(1, window // 4)


def _list_anchors(window: int):
    gram = _gram(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for part in text_slices(batch.column("text")):
                words = words_of(part.data, part.offsets)
                grams = gram_hashes(words.hashes, gram)
                at = anchors(grams, words.offsets, gram, window)
                if len(at):
                    row = np.searchsorted(words.offsets, at, "right") - 1
                    pairs = np.unique(np.stack((row, grams[at].view(np.int64)), axis=1), axis=0)
                    yield pa.RecordBatch.from_pydict(
                        {"gram": pairs[:, 1], "id": ids[part.first:part.last][pairs[:, 0]]})
    return run


def _cut_stretches(window: int, n_shards: int):
    gram = _gram(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            shared = batch.column("shared")
            fields = shared.flatten()
            known, owners = fields.field(0).to_numpy(), fields.field(1).to_numpy()
            ends = np.concatenate(([0], np.cumsum(np.asarray(shared.value_lengths()))))
            places: dict[tuple[int, bytes], list[int]] = {}
            for part in text_slices(batch.column("text")):
                words = words_of(part.data, part.offsets)
                grams = gram_hashes(words.hashes, gram)
                at = anchors(grams, words.offsets, gram, window)
                row = np.searchsorted(words.offsets, at, "right") - 1
                bounds = np.searchsorted(row, np.arange(part.last - part.first + 1))
                data = part.data.tobytes()
                for i in range(part.last - part.first):
                    mine = slice(ends[part.first + i], ends[part.first + i + 1])
                    order = np.argsort(known[mine])
                    grams_in, owners_in = known[mine][order], owners[mine][order]
                    spots = at[bounds[i]:bounds[i + 1]]
                    keys = grams[spots].view(np.int64)
                    slot = np.minimum(np.searchsorted(grams_in, keys), len(grams_in) - 1)
                    hit = grams_in[slot] == keys
                    shards = owners_in[slot][hit] % n_shards
                    first, last = words.offsets[i], words.offsets[i + 1]
                    stretches: dict[int, list[list[int]]] = {}
                    for spot, shard in zip(spots[hit].tolist(), shards.tolist()):
                        start, end = max(first, spot - window + gram), min(last, spot + window)
                        runs = stretches.setdefault(shard, [])
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = end
                        else:
                            runs.append([start, end])
                    for shard, runs in stretches.items():
                        for start, end in runs:
                            text = data[words.starts[start]:words.ends[end - 1]]
                            places.setdefault((shard, text), []).extend((ids[part.first + i], int(start - first)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in places], pa.int64()), pa.array([k[1] for k in places], pa.binary()),
                 pa.array(list(places.values()), pa.list_(pa.int64()))], ["shard", "stretch", "places"])
    return run


def known_windows(stretches: list[tuple[bytes, list[tuple[int, int]]]], window: int) -> Iterator[tuple[int, int, int]]:
    """(document, first word, end) of the runs that smaller documents hold too.

    ``stretches`` are texts with the (document, first word) of each place where they stand.
    """
    automaton = SuffixAutomaton()
    waiting: list[list[bytes]] = []
    now = None
    for text, places in sorted(((text, sorted(places)) for text, places in stretches), key=lambda x: x[1][0]):
        if places[0][0] != now:
            for new in waiting:
                automaton.add(new)
            waiting, now = [], places[0][0]
        words = text.split()
        runs: list[list[int]] = []
        fresh: list[list[int]] = []
        for end, length in enumerate(automaton.matches(words), 1):
            if end >= window:
                into = runs if length >= window else fresh
                if into and end - window <= into[-1][1]:
                    into[-1][1] = end
                else:
                    into.append([end - window, end])
        waiting += [words[a:b] for a, b in fresh]
        for document, at in places:
            if document == now:
                yield from ((document, at + a, at + b) for a, b in runs)
            elif len(words) >= window:
                yield document, at, at + len(words)


def _read_shard(window: int):
    def run(table: pa.Table) -> pa.Table:
        stretches = [(text, list(zip(places[::2], places[1::2])))
                     for text, places in zip(table.column("stretch").to_pylist(), table.column("places").to_pylist())]
        found = np.array(list(known_windows(stretches, window)), dtype=np.int64).reshape(-1, 3)
        return pa.table({"key": found[:, 0], "start": found[:, 1], "end": found[:, 2]})
    return run


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            words = (text or "").encode().split()
            rest, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at:
                    rest += words[at:start]
                at = max(at, end)
            rest += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.string())], ["id", "text", "n_words", "n_removed", "kept"])


def cut_known_passages(documents: DataFrame, window: int = 50, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Each document without the words that a run of ``window`` words covers which a smaller id holds too.

    Words are runs of anything but ASCII white space and are compared unchanged. The
    first document with a passage keeps it. Returns the id, ``text``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space. Ids are whole
    numbers; a document with a null id loses nothing and is no reference. A null or
    empty text has no words. Rows that share an id count as one document. Other
    columns are not carried.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .withColumn("key", F.coalesce("id", F.lit(NO_ID)))
    n_shards = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    same = Window.partitionBy("gram")
    shared = texts.where("id is not null").mapInArrow(_list_anchors(window), "gram long not null, id long not null") \
        .repartition("gram").withColumns({"owner": F.min("id").over(same), "last": F.max("id").over(same)}) \
        .where("owner < last").groupBy(F.col("id").alias("key")).agg(
            F.collect_list(F.struct("gram", "owner")).alias("shared"))
    # both joins need all columns of the texts, so that they read one exchange
    by_key = texts.repartition("key")
    found = by_key.join(shared, "key").mapInArrow(
        _cut_stretches(window, n_shards), "shard long, stretch binary, places array<long>"
    ).groupBy("shard").applyInArrow(_read_shard(window), "key long not null, start long, end long")
    spans = found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return by_key.join(spans, "key", "left").mapInArrow(
        _keep_rest, "id long, text string, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
