"""Find documents that contain items of a benchmark.

Each document is cut into overlapping passages, longer than twice any item, so that
every item that a document holds lies whole in one of them. A passage is a query to a
BM25 index of the items. Scores are shares of what an item scores against itself, so
one threshold serves long and short items. The search is a block-max WAND: items are
kept in blocks, and a word knows the most it can add within each block that holds it. Only an item's rare
words, which make up at least ``LEADING`` of its score, lead to its block. What they add, with all that the common
words could, must reach the threshold; all other blocks are skipped unseen. Items found are then verified by
their word n-grams, the question's and the answer's.

The index is sent to all tasks. Items are therefore read in parts of bounded size,
and every part meets all documents. How common a word is, and how long an item is on average,
is counted over all items, so the parts do not change a result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import LOWER, prefix_sums, stretch_hashes, text_slices, word_bounds, BYTE_VALUES
from pixelsieve.session import ship_package, work_path

PART_BYTES = 16 << 20
BLOCK = 4
LEADING = 0.6
#: Pairs of a passage and a block that are scored at once.
PAIRS = 20_000
K1, B = 1.2, 0.75


def words_of_text(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _grams(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


class Ranges:
    """Lists of numbers end to end, to look up many at once."""

    def __init__(self, owner: np.ndarray, n: int):
        """``owner`` tells, in order, which of ``n`` lists each entry belongs to."""
        self.starts = np.searchsorted(owner, np.arange(n + 1))

    def entries(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of the lists, one list after the other, and which place in ``lists`` each comes from."""
        lengths = self.starts[lists + 1] - self.starts[lists]
        source = np.repeat(np.arange(len(lists)), lengths)
        return np.arange(len(source)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + self.starts[lists][source], source


class Item(NamedTuple):
    id: int
    question: str | None
    answer: str | None
    held_by: dict[bytes, int]   # how many of all items hold each of its words


class ItemIndex:
    """An inverted index of benchmark items in blocks, with the most that each leading word adds in a block."""

    def __init__(self, items: list[Item], n_items: int, mean: float, width: int, least_score: float):
        texts = [words_of_text(item.question) + words_of_text(item.answer) for item in items]
        # items that share their commonest word, and so most likely their language, share a block
        order = sorted(range(len(items)), key=lambda i: (max(texts[i], key=lambda w: (items[i].held_by[w], w)), len(texts[i])))
        self.ids = [items[i].id for i in order]
        self.questions = [_grams(words_of_text(items[i].question), width) for i in order]
        self.answers = [_grams(words_of_text(items[i].answer), width) for i in order]
        self.longest = max(map(len, texts), default=0)
        self.width = width
        common = min(1 - LEADING, least_score / 2)  # no item reaches the threshold by its common words alone
        words = sorted(set().union(*texts))
        number = {word: i for i, word in enumerate(words)}
        n_blocks = -(-len(items) // BLOCK)
        scores: dict[tuple[int, int], np.ndarray] = {}
        leading: dict[tuple[int, int], float] = {}
        self.rest = np.zeros(n_blocks)          # the most that the other words of an item in the block add
        for i, j in enumerate(order):
            held_by, n_words = items[j].held_by, len(texts[j])
            own = {w: np.log1p((n_items - held_by[w] + 0.5) / (held_by[w] + 0.5)) * n * (K1 + 1)
                   / (n + K1 * (1 - B + B * n_words / mean)) for w, n in Counter(texts[j]).items()}
            left = total = sum(own.values())
            for w in sorted(own, key=lambda w: (held_by[w], w)):
                key = i // BLOCK, number[w]
                scores.setdefault(key, np.zeros(BLOCK, dtype=np.float32))[i % BLOCK] = own[w] / total
                if left > common * total:
                    leading[key] = max(leading.get(key, 0.0), own[w] / total)
                    left -= own[w]
            self.rest[i // BLOCK] = max(self.rest[i // BLOCK], left / total)
        keys = sorted(scores)
        self.block_words, self.scores = np.array([w for _, w in keys], dtype=np.int64), np.array([scores[k] for k in keys]).reshape(-1, BLOCK)
        self.of_block = Ranges(np.array([block for block, _ in keys], dtype=np.int64), n_blocks)
        keys = sorted(leading, key=lambda k: (k[1], k[0]))
        self.led_blocks, self.most = np.array([block for block, _ in keys], dtype=np.int64), np.array([leading[k] for k in keys])
        self.of_word = Ranges(np.array([w for _, w in keys], dtype=np.int64), len(words))
        hashes = np.array([stretch_hashes(prefix_sums(BYTE_VALUES[np.frombuffer(w, np.uint8)]), np.array([0]), np.array([len(w)]))[0]
                           for w in words], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the index, or -1."""
        at = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[at] == hashes, np.append(self.order, -1)[at], -1)

    def search(self, keys: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Passages and the items that score at least ``least`` against them.

        ``keys`` are the passages' distinct words, in order: a passage's number times the number of words, plus the word's.
        """
        n_words, n_blocks = len(self.order), len(self.rest)
        passage, word = keys // n_words, keys % n_words
        at, source = self.of_word.entries(word)
        if not len(at):
            return
        pairs, place = np.unique(passage[source] * n_blocks + self.led_blocks[at], return_inverse=True)
        bound = np.bincount(place, self.most[at]) + self.rest[pairs % n_blocks]
        pairs = pairs[bound >= least - 1e-6]
        for start in range(0, len(pairs), PAIRS):
            passages, blocks = np.divmod(pairs[start:start + PAIRS], n_blocks)
            at, source = self.of_block.entries(blocks)
            wanted = passages[source] * n_words + self.block_words[at]
            held = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
            reached = np.stack([np.bincount(source[held], self.scores[at[held], i], len(blocks)) for i in range(BLOCK)], axis=1)
            pair, item = np.nonzero(reached >= least - 1e-6)
            yield passages[pair], blocks[pair] * BLOCK + item

    def overlap(self, item: int, grams: set[tuple[bytes, ...]], words: set[bytes]) -> tuple[float, float]:
        """Shares of the question's and of the answer's n-grams that a text holds; 1 for a part without words."""
        def share(own: set[tuple[bytes, ...]]) -> float:
            if not own:
                return 1.0
            short = len(next(iter(own))) < self.width
            held = sum(all(w in words for w in gram) for gram in own) if short else len(own & grams)
            return held / len(own)
        return share(self.questions[item]), share(self.answers[item])


def _find(index, least_score: float, least_overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        half = max(64, items.longest)
        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), batch.column("text")
            rows: list[tuple] = []
            for part in text_slices(texts):
                data = LOWER[part.data]
                starts, ends, firsts = word_bounds(data, part.offsets)
                known = items.lookup(stretch_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends))
                row = np.repeat(np.arange(part.last - part.first), np.diff(firsts))
                place = (np.arange(len(starts)) - firsts[row]) // half
                # passage k of a row covers its half passages k - 1 and k
                stride = np.int64(place.max(initial=0) + 2)
                hit = known >= 0
                passage = row[hit] * stride + place[hit]
                keys = np.sort(np.concatenate((passage + 1, passage)) * np.int64(len(items.order)) + np.tile(known[hit], 2))
                keys = keys[np.diff(keys, prepend=-1) > 0]
                found: dict[int, set[int]] = defaultdict(set)
                for passages, hits in items.search(keys, least_score):
                    for i, item in zip((passages // stride).tolist(), hits.tolist()):
                        found[i].add(item)
                for i, candidates in found.items():
                    words = words_of_text(texts[part.first + i].as_py())
                    grams, single = _grams(words, items.width), set(words)
                    for item in candidates:
                        question, answer = items.overlap(item, grams, single)
                        if min(question, answer) >= least_overlap:
                            rows.append((ids[part.first + i], items.ids[item], question, answer))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["id", "item_id", "question_overlap", "answer_overlap"])
    return run


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct words, with the number of its words."""
    for batch in batches:
        rows = []
        for item, *texts in zip(*(batch.column(c).to_pylist() for c in ("item", "question", "answer"))):
            words = [w for text in texts for w in words_of_text(text)]
            rows += [(item, len(words), word) for word in set(words)]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                                         ["item", "length", "word"])


def benchmark_leaks(documents: DataFrame, items: DataFrame, width: int = 5, least_overlap: float = 0.8,
                    least_score: float = 0.7, id_column: str = "doc_id", text_column: str = "text",
                    part_bytes: int = PART_BYTES) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``. A passage must reach
    ``least_score`` of the item's own BM25 score, and the document must hold
    ``least_overlap`` of the ``width``-word n-grams of the question and of the answer; a part
    that is null or empty holds nothing to find and agrees. A part shorter than an n-gram is
    one gram, whose words must all occur. Items without words match nothing, as do null
    texts. A-Z count as a-z. Repeated rows give repeated pairs. Ids are whole numbers.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "question", "answer"))
    folder = work_path(spark, "benchmark-items")
    items.mapInArrow(_item_words, "item long, length long, word binary").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    held_by = words.join(words.groupBy("word").agg(F.count("*").alias("n")), "word").groupBy("item").agg(
        F.collect_list(F.struct("word", "n")).alias("held_by"))
    items.join(held_by, "item").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    n_items, mean = words.groupBy("item").agg(F.first("length").alias("length")).agg(F.count("*"), F.avg("length")).first()
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    n_parts = 1 + size // part_bytes
    found = []
    for part in range(n_parts):
        own = items.where(F.pmod("item", F.lit(n_parts)) == part).select("item_id", "question", "answer", "held_by").collect()
        index = ItemIndex([Item(*row[:3], {bytes(w): n for w, n in row.held_by}) for row in sorted(own, key=str)], n_items, mean, width, least_score)
        found.append(texts.mapInArrow(_find(spark.sparkContext.broadcast(index), least_score, least_overlap),
                                      "id long, item_id long, question_overlap double, answer_overlap double"))
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_column)
