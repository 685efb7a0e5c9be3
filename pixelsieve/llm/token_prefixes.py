"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

No token crosses from a word into the white space after it. So the count at any place is
the count at the last such border plus that of the piece since: one running sum over a
text's pieces answers for all of its prefixes. Within a piece, a table over its bytes
holds the last token of each prefix. A token may follow another if the two stay as they
are when encoded together, which determines the table. Pieces recur, and are kept.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pixelsieve.session import ship_package

#: Unicode's White_Space characters, as they stand in a character class.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
KEPT_PIECES = 400_000


class PrefixCounter:
    """Token counts of texts and of their prefixes, as ``Tokenizer.encode`` gives them without added tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.totals: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        if len(self.totals) + len(pieces) > KEPT_PIECES:
            self.totals.clear()
        self.totals.update(zip(pieces, map(len, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))))

    def _sections(self, text: str) -> list[tuple[str, bool]]:
        """The stretches of ordinary text and the special tokens between them."""
        if self.special is None or not self.special.search(text):
            return [(text, False)]
        return [(x, i % 2 == 1) for i, x in enumerate(self.special.split(text)) if x]

    def count_all(self, texts: list[str]) -> list[int]:
        """The tokens of each text: the last entry of its running sum."""
        split = [[(PIECES.findall(x), 0) if not special else ([], 1) for x, special in self._sections(text)] for text in texts]
        new = {piece for sections in split for pieces, _ in sections for piece in pieces}.difference(self.totals)
        if len(self.totals) + len(new) > KEPT_PIECES:
            new = {piece for sections in split for pieces, _ in sections for piece in pieces}
        if new:
            self._learn(list(new))
        return [sum(sum(map(self.totals.__getitem__, pieces)) + one for pieces, one in sections) for sections in split]

    def borders(self, text: str) -> tuple[list[int], list[int], list[str]]:
        """Places between pieces, the token count up to each, and the pieces."""
        pieces, counts = [], []
        for section, special in self._sections(text):
            own = [section] if special else PIECES.findall(section)
            pieces += own
            if special:
                counts.append(1)
            else:
                missing = [x for x in dict.fromkeys(own) if x not in self.totals]
                found = dict(zip(missing, map(len, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False))))
                counts += [found[x] if x in found else self.totals[x] for x in own]
        return [0, *accumulate(map(len, pieces))], [0, *accumulate(counts)], pieces

    @cached_property
    def _words(self):
        return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    @cached_property
    def _vocabulary(self) -> dict[str, int]:
        return self.tokenizer.get_vocab(with_added_tokens=False)

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._vocabulary))

    @lru_cache(maxsize=1 << 16)
    def _stays(self, *tokens: str) -> bool:
        return tuple(t.value for t in self.tokenizer.model.tokenize("".join(tokens))) == tokens

    @lru_cache(maxsize=1 << 14)
    def word_table(self, word: str) -> tuple[int, ...]:
        """Token counts of all prefixes of a word given as byte characters."""
        last: list[str] = [""]
        counts = [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self._longest), end):
                token = word[start:end]
                if token in self._vocabulary and self._stays(token) and (not start or self._stays(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return tuple(counts)

    @lru_cache(maxsize=1 << 14)
    def piece_table(self, piece: str) -> tuple[int, ...]:
        """Token counts of all prefixes of a piece, by characters."""
        counts = [0] * (len(piece) + 1)
        before = 0
        for word, (start, end) in self._words.pre_tokenize_str(piece):
            table = self.word_table(word)
            cut_differs = piece[start] == "'" and end - start > 1  # a cut contraction is a quote and letters
            size = 0
            for at in range(start, end):
                size += len(piece[at].encode())
                counts[at + 1] = before + table[size]
                if cut_differs and at + 1 < end:
                    counts[at + 1] = before + sum(self.word_table(w)[-1] for w, _ in self._words.pre_tokenize_str(piece[start:at + 1]))
            before += table[-1]
        white = len(piece) - len(piece.lstrip(self._white))
        if white > 1:  # white space at the end of a text is one word
            table, size = self.word_table("".join(w for w, _ in self._words.pre_tokenize_str(piece[:white]))), 0
            for at in range(white):
                size += len(piece[at].encode())
                counts[at + 1] = table[size]
        return tuple(counts)

    @cached_property
    def _white(self) -> str:
        return "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c))

    def count_prefix(self, text: str, end: int) -> int:
        """The tokens of ``text[:end]``, from the tables of ``text``."""
        places, counts, pieces = self.borders(text)
        i = bisect_right(places, end) - 1
        return counts[i] + (self.piece_table(pieces[i])[end - places[i]] if end > places[i] else 0)

    def longest_prefix(self, text: str, budget: int) -> int:
        """The greatest number of characters from the start that encode to at most ``budget`` tokens."""
        places, counts, pieces = self.borders(text)
        i = bisect_right(counts, budget) - 1
        if i == len(pieces):
            return len(text)
        if self.special is not None and self.special.fullmatch(pieces[i]):
            return places[i]
        table = self.piece_table(pieces[i])
        return places[i] + max(n for n, count in enumerate(table) if counts[i] + count <= budget)


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def _count(tokenizer_json, budget: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = _counter(tokenizer_json.value)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                texts = [x or "" for x in part.column("text").to_pylist()]
                columns = [part.column("id"), pa.array([len(x.encode()) for x in texts], pa.int64()),
                           pa.array(counter.count_all(texts), pa.int64())]
                if budget is not None:
                    columns.append(pa.array([x if n <= budget else x[:counter.longest_prefix(x, budget)]
                                             for x, n in zip(texts, columns[2].to_pylist())], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "within"][:len(columns)])
    return run


def count_tokens(documents: DataFrame, tokenizer_path: str, budget: int | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each document's id, ``n_bytes`` and ``n_tokens``; with a budget also ``within``, its longest prefix of so many tokens.

    ``tokenizer_path`` names a ``tokenizers`` file of a byte-level BPE on the driver. Counts leave out
    added special tokens; special strings inside a text count as one token each. A null text is empty.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = dict(documents.dtypes)[id_column]
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _count(shared, budget), f"id {kind}, n_bytes long, n_tokens long" + ", within string" * (budget is not None)) \
        .withColumnRenamed("id", id_column)
