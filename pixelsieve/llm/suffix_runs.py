"""Sorted, front-coded runs of text suffixes, and their merge by a loser tree.

A run stores each key as the length of the prefix it shares with the key before
it, plus the rest. Merging keeps, for every waiting key, how much it shares with
the key written last; two keys are only compared beyond what is known to be equal.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two keys whose first ``known`` bytes are equal."""
    n = min(len(a), len(b))
    rest_a, rest_b = a[known:n], b[known:n]
    if rest_a == rest_b:
        return n
    differ = int.from_bytes(rest_a, "big") ^ int.from_bytes(rest_b, "big")
    return n - (differ.bit_length() + 7) // 8


def encode_run(keys: Sequence[bytes]) -> bytes:
    """Front-code sorted keys of less than 65,536 bytes each."""
    shared, sizes, rests, last = [], [], [], b""
    for key in keys:
        n = common_prefix(last, key)
        shared.append(n)
        sizes.append(len(key) - n)
        rests.append(key[n:])
        last = key
    return b"".join([struct.pack("<I", len(shared)), np.array(shared, "<u2").tobytes(),
                     np.array(sizes, "<u2").tobytes(), *rests])


def decode_run(run: bytes) -> Iterator[tuple[bytes, int]]:
    """Each key of a run with the length of the prefix it shares with the key before it."""
    (n,) = struct.unpack_from("<I", run)
    shared = np.frombuffer(run, "<u2", n, 4).tolist()
    sizes = np.frombuffer(run, "<u2", n, 4 + 2 * n).tolist()
    at, key = 4 + 4 * n, b""
    for known, size in zip(shared, sizes):
        key = key[:known] + run[at:at + size]
        at += size
        yield key, known


def merge_runs(runs: Sequence[bytes]) -> Iterator[tuple[bytes, int, int]]:
    """Merge runs into one sorted sequence of (key, run number, prefix shared with the key before).

    Equal keys of several runs follow each other.
    """
    if not runs:
        return
    size = 1 << max(0, len(runs) - 1).bit_length()
    streams = [decode_run(run) for run in runs]
    keys: list[bytes | None] = [None] * size
    known = [-1] * size
    for i, stream in enumerate(streams):
        head = next(stream, None)
        if head:
            keys[i], known[i] = head[0], 0

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two streams; the loser keeps its shared length with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        key_a, key_b = keys[a], keys[b]
        shared = common_prefix(key_a, key_b, known[a])
        if shared == len(key_a) or (shared < len(key_b) and key_a[shared] < key_b[shared]):
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while known[best] >= 0:
        yield keys[best], best, known[best]
        head = next(streams[best], None)
        keys[best], known[best] = head if head else (None, -1)
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
