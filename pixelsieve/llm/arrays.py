"""NumPy views of Arrow text batches: words, hashes and content-chosen anchors.

Everything here works on slices of a batch: runs of whole rows of about a
hundred kilobytes, so the working arrays stay small whatever the batch holds. A row longer
than that is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of one odd 64-bit base, extended on demand."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            grown = np.full(max(n, SLICE_BYTES + 1), self.base, dtype=np.uint64)
            grown[0] = 1
            self.known = np.multiply.accumulate(grown)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes end to end, and where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that what is made of a part can go before the next one is read."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices; a null row counts as empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any stretch follows."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end) of the sequence that ``prefix_sums`` saw."""
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(sums))[starts])


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    sums = prefix_sums(values)
    return mix((sums[width:] - sums[:-width]) * _DOWN.upto(len(sums) - width))


class Words(NamedTuple):
    """Words of a slice: byte ranges, hashes, and the index of each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the index of each row's first word; no word crosses rows."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    white = WHITE[data]
    before = np.concatenate(([True], white[:-1]))
    after = np.concatenate((white[1:], [True]))
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = True
    after[edges[edges > 0] - 1] = True
    starts = np.flatnonzero(~white & before)
    ends = np.flatnonzero(~white & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    starts, ends, firsts = word_bounds(data, offsets)
    return Words(starts, ends, stretch_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends), firsts)


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every run of ``width`` values, by doubling."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def anchors(grams: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Positions of the grams that are least, by hash, in some whole window of a row.

    Every run of ``window`` values inside one row holds such a gram, and equal runs
    hold theirs at equal places. Two rows that share a window therefore share an anchor.
    """
    if not len(grams):
        return np.zeros(0, dtype=np.int64)
    rank = (grams >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    reach = window - gram + 1
    least = sliding(np.minimum, rank, reach)
    if not len(least):
        return np.zeros(0, dtype=np.int64)
    lengths = np.diff(offsets)
    whole = lengths >= window
    inside = np.zeros(len(least) + 1, dtype=np.int32)
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - window + 1, -1)
    least[np.cumsum(inside[:-1]) == 0] = 0
    around = np.zeros(reach - 1, dtype=np.uint32)
    return np.flatnonzero(sliding(np.maximum, np.concatenate((around, least, around)), reach) == rank)
