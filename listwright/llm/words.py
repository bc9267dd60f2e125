"""Hashes of words and word shingles for whole Arrow batches of texts.

Texts are read from their UTF-8 buffers, so there is no Python object per word.
A word is a run of bytes outside the ASCII white space (space, tab to carriage
return); every part of the work is a handful of numpy passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5

# Multipliers of the rolling hash and of the word positions in a shingle: any
# odd 64-bit numbers do.
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
     0x589965CC75374CC3], dtype=np.uint64)

# Byte classes: what each byte turns into before words are cut. 32 separates.
_EXACT = np.arange(256, dtype=np.uint8)
_EXACT[9:14] = 32
LOWER = _EXACT.copy()
LOWER[65:91] += 32
# The same, with ASCII punctuation separating words too.
LETTERS = LOWER.copy()
for _b in range(128):
    if not chr(_b).isalnum():
        LETTERS[_b] = 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of some texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray   # index of each text's first word; one more entry than texts


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets) of a string column; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about `size` bytes; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j
        i = j


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _powers.append(np.multiply.accumulate(p))
    return _powers[0][:n], _powers[1][:n]


def cut_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = LOWER) -> Words:
    """Words of the texts `offsets` delimits in `data`, folded by a byte table."""
    data = table[data[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.concatenate(([False], data != 32, [False]))
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hashes of the runs of `size` words; a shorter text is one run, an empty one none."""
    w, first = words
    counts = np.diff(first)
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_first = np.concatenate(([0], np.cumsum(out_counts)))
    out = np.zeros(out_first[-1], np.uint64)
    if not len(out):
        return Words(out, out_first)
    at = np.arange(len(out)) + np.repeat(first[:-1] - out_first[:-1], out_counts)
    width = np.repeat(np.minimum(counts, size), out_counts)
    padded = np.concatenate((w, np.zeros(size, np.uint64)))
    for k in range(size):
        out += np.where(k < width, padded[at + k] * _PLACES[k], np.uint64(0))
    return Words(mix(out + width.astype(np.uint64)), out_first)


def distinct(items: Words) -> Words:
    """Each text's hashes sorted and without repeats."""
    h, first = items.hashes.copy(), items.first
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        h[a:b].sort()
    keep = np.ones(len(h), bool)
    if len(h):
        keep[1:] = h[1:] != h[:-1]
        keep[first[:-1][first[:-1] < len(h)]] = True
    return Words(h[keep], np.concatenate(([0], np.cumsum(keep)))[first])
