"""Find and cut every long byte string that occurs more than once in a corpus.

A suffix array of the whole corpus would show each repeat as two neighbours with a
long common prefix. Sorting a suffix for every byte is not needed: any string of
``min_bytes`` bytes holds an anchor, a short gram chosen by its hash alone, and equal
strings hold it at equal places. So only the suffixes that start at anchors are
sorted, and the bytes before each anchor travel with them.

1. Every document lists its anchors, with a hash of the text around each.
2. Anchors that occur once are dropped. Equal surroundings are kept once.
3. Tasks sort their suffixes, front-code them and exchange them as runs, which
   loser trees merge. The merge yields the common prefix of neighbours.
4. Suffixes that agree far enough to the right, and in the bytes before the anchor,
   mark a repeated string. The marks go back to all places with those surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import BYTE_VALUES, anchors, gram_hashes, mix, prefix_sums, stretch_hashes, text_slices
from pixelsieve.llm.suffix_runs import encode_run, merge_runs
from pixelsieve.session import ship_package

RUN_KEYS = 50_000
#: A place packs an anchor's position and, where its surroundings repeat at once, the distance to the last repeat.
PLACE_BITS = 31


def _gram(min_bytes: int) -> int:
    return max(1, min_bytes // 4)


def _list_anchors(min_bytes: int):
    gram = _gram(min_bytes)
    before = min_bytes - gram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for part in text_slices(batch.column("text")):
                values = BYTE_VALUES[part.data]
                grams = gram_hashes(values, gram)
                at = anchors(grams, part.offsets, gram, min_bytes)
                if not len(at):
                    continue
                row = np.searchsorted(part.offsets, at, "right") - 1
                start = np.maximum(part.offsets[row], at - before)
                end = np.minimum(part.offsets[row + 1], at + min_bytes)
                around = stretch_hashes(prefix_sums(values), start, end) ^ mix((at - start).astype(np.uint64))
                # text that repeats itself gives the same surroundings again and again: one row for each stretch
                order = np.lexsort((at, around, row))
                at, row, around = at[order], row[order], around[order]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (around[1:] != around[:-1]) | (at[1:] - at[:-1] > gram)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at)) - 1
                offset = part.offsets[row[first]]
                yield pa.RecordBatch.from_pydict({
                    "gram": grams[at[first]].view(np.int64), "around": around[first].view(np.int64),
                    "row_key": keys[part.first:part.last][row[first]],
                    "place": (at[first] - offset) << PLACE_BITS | (at[last] - at[first])})
    return run


def _sort_suffixes(min_bytes: int, n_ranges: int):
    """Front-coded runs of the suffixes at the given places, one run for each range of grams."""
    before = min_bytes - _gram(min_bytes)

    def flush(held: dict[int, list]) -> pa.RecordBatch:
        parts, runs, lefts, sizes, infos = [], [], [], [], []
        for part, rows in held.items():
            rows.sort(key=lambda x: x[0])
            parts.append(part)
            runs.append(encode_run([x[0] for x in rows]))
            lefts.append(b"".join(x[1] for x in rows))
            sizes.append(np.array([len(x[1]) for x in rows], "<u2").tobytes())
            infos.append(np.array([x[2:] for x in rows], "<i8").tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), *(pa.array(x, pa.binary()) for x in (runs, lefts, sizes, infos))],
            ["part", "run", "lefts", "left_sizes", "infos"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        n = 0
        for batch in batches:
            places = batch.column("places")
            fields = places.flatten()
            ends = np.cumsum(np.asarray(places.value_lengths().fill_null(0)))
            grams, arounds, ats, counts = (fields.field(k).to_numpy() for k in range(4))
            texts = batch.column("text")
            begin = 0
            for i, end in enumerate(ends.tolist()):
                text = (texts[i].as_py() or "").encode()
                for j in range(begin, end):
                    at = int(ats[j])
                    held.setdefault(int(grams[j]) % n_ranges, []).append(
                        (text[at:at + min_bytes], text[max(0, at - before):at], grams[j], arounds[j], counts[j]))
                n += end - begin
                begin = end
                if n >= RUN_KEYS:
                    yield flush(held)
                    held, n = {}, 0
        if held:
            yield flush(held)
    return run


def repeated_reach(shared: np.ndarray, rights: np.ndarray, lefts: list[bytes], counts: np.ndarray,
                   min_bytes: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest number of bytes before its anchor at which a repeated string starts.

    The suffixes come sorted; ``shared`` is the common prefix of each with the one
    before, ``rights`` their lengths, ``lefts`` the bytes before each anchor. The
    result is -1 where no string around the anchor repeats.
    """
    n, before = len(shared), min_bytes - gram
    least, most = np.full(n, -1), np.full(n, -1)
    left_sizes = np.fromiter(map(len, lefts), np.int64, n)
    many = counts > 1
    fits = np.maximum(0, min_bytes - rights) <= np.minimum(before, left_sizes)
    least[many & fits] = np.maximum(0, min_bytes - rights)[many & fits]
    most[many & fits] = np.minimum(before, left_sizes)[many & fits]
    # only suffixes that share at least the gram with a neighbour can repeat
    close = shared >= gram
    near = close.copy()
    near[:-1] |= close[1:]
    rows = np.flatnonzero(near)
    if not len(rows):
        return least, most
    ends = np.cumsum(left_sizes)
    joined = BYTE_VALUES[np.frombuffer(b"".join(lefts) or b"\0", np.uint8)]
    hashes = np.zeros(len(rows), dtype=np.uint64)
    for back in range(before + 1):
        if back:
            rows_in = left_sizes[rows] >= back
            rows, hashes = rows[rows_in], hashes[rows_in]
            if len(rows) < 2:
                break
            hashes = mix(hashes + joined[ends[rows] - back])
        need = min_bytes - back
        alike = np.cumsum(shared < need)[rows]
        able = rights[rows] >= need
        key = mix(hashes ^ mix(alike.astype(np.uint64) + np.uint64(1)))[able]
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(key), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        found = rows[able][twice]
        least[found] = np.where(least[found] < 0, back, np.minimum(least[found], back))
        most[found] = np.maximum(most[found], back)
    return least, most


def _merge_suffixes(min_bytes: int):
    gram = _gram(min_bytes)

    def run(batch: pa.Table) -> pa.Table:
        runs = batch.column("run").to_pylist()
        lefts, infos = [], []
        for joined, sizes, info in zip(*(batch.column(c).to_pylist() for c in ("lefts", "left_sizes", "infos"))):
            ends = np.cumsum(np.frombuffer(sizes, "<u2").astype(np.int64)).tolist()
            lefts.append([joined[a:b] for a, b in zip([0, *ends], ends)])
            infos.append(np.frombuffer(info, "<i8").reshape(-1, 3))
        taken = [0] * len(runs)
        shared, rights, left, source = [], [], [], []
        starts = np.cumsum([0, *map(len, infos)]).tolist()
        for key, i, known in merge_runs(runs):
            shared.append(known)
            rights.append(len(key))
            left.append(lefts[i][taken[i]])
            source.append(starts[i] + taken[i])
            taken[i] += 1
        info = np.concatenate(infos)[source]
        least, most = repeated_reach(np.array(shared), np.array(rights), left, info[:, 2], min_bytes, gram)
        hit = least >= 0
        return pa.table({"gram": info[hit, 0], "around": info[hit, 1], "least": least[hit], "most": most[hit]})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("found")
        sizes, kept, cuts = [], [], []
        for i in range(len(batch)):
            text = (texts[i].as_py() or "").encode()
            merged: list[list[int]] = []
            if spans[i].is_valid:
                pairs = spans[i].values
                for start, end in sorted(zip(pairs.field(0).to_pylist(), pairs.field(1).to_pylist())):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
            sizes.append(len(text))
            cuts.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *(b for _, b in merged)],
                                                           [*(a for a, _ in merged), len(text)])))
        names = [c for c in batch.schema.names if c not in ("found", "row_key")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(sizes, pa.int64()),
             pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], [*names, "n_bytes", "cuts", "kept"])


def cut_repeated_bytes(documents: DataFrame, min_bytes: int = 200, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Each document without the bytes that any repeated string of ``min_bytes`` bytes covers.

    All occurrences go, the first included, and also those within one document; no
    string crosses documents. Returns the id, ``text``, ``n_bytes``, ``cuts`` (the
    removed runs as start and end) and ``kept`` (the other bytes, which may end or
    begin inside a character), beside the other columns; one that has the name of a
    result is replaced. A null or empty text gives no bytes and no cuts; a null id is
    kept; rows that are alike count as copies of each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    others = [c for c in documents.columns if c not in (id_column, text_column, "text", "n_bytes", "cuts", "kept")]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.struct(*others).alias("others")
                             if others else F.lit(None).cast("int").alias("others")) \
        .withColumn("row_key", F.xxhash64("id", "text"))
    n_ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_at = F.shiftright("place", PLACE_BITS)
    last_at = first_at + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    n = F.when(first_at == last_at, 1).otherwise(2)
    # both uses below need all columns, so that they read one exchange
    repeated = texts.mapInArrow(
        _list_anchors(min_bytes), "gram long not null, around long not null, row_key long not null, place long not null"
    ).repartition("gram").withColumn("in_all", F.sum(n).over(Window.partitionBy("gram"))).where("in_all > 1")
    chosen = repeated.groupBy("gram", "around").agg(
        F.min(F.struct("row_key", "place")).alias("first"), F.sum(n).alias("n")
    ).groupBy(F.col("first.row_key").alias("row_key")).agg(F.collect_list(F.struct(
        "gram", "around", F.shiftright("first.place", PLACE_BITS).alias("at"), "n")).alias("places"))
    by_row = texts.repartition("row_key")
    runs = by_row.join(chosen, "row_key").mapInArrow(
        _sort_suffixes(min_bytes, n_ranges), "part int, run binary, lefts binary, left_sizes binary, infos binary")
    marks = runs.groupBy("part").applyInArrow(
        _merge_suffixes(min_bytes), "gram long not null, around long not null, least long, most long")
    found = repeated.join(marks, ["gram", "around"]).groupBy("row_key").agg(F.collect_list(F.struct(
        (first_at - F.col("most")).alias("start"), (last_at - F.col("least") + min_bytes).alias("end"))).alias("found"))
    kinds = dict(texts.dtypes)
    return by_row.join(found, "row_key", "left").mapInArrow(
        _cut, f"id {kinds['id']}, text string, others {kinds['others']}, n_bytes long, "
              "cuts array<struct<start: long, end: long>>, kept binary") \
        .select(F.col("id").alias(id_column), "text", *(F.col("others")[c].alias(c) for c in others), "n_bytes", "cuts", "kept")
