"""Whole texts as flat byte arrays, so that numpy handles many documents at once.

A column of texts becomes one byte array plus document offsets.  Words are
maximal runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return, with A-Z lower-cased; every substring hash is a
polynomial hash over random byte values, read off one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][: n + 1], _POWERS["down"][: n + 1]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sum; with ``span_hash`` it gives the hash of any byte range."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), equal for equal contents."""
    _, down = powers(len(running) - 1)
    return mix((running[ends] - running[starts]) * down[starts])


def window_hashes(running: np.ndarray, width: int) -> np.ndarray:
    """``span_hash`` of every run of ``width`` bytes."""
    _, down = powers(len(running) - 1)
    out = running[width:] - running[:-width]
    out *= down[: len(out)]
    return mix(out)


def slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``max_bytes``.

    Yields (first row, last row + 1, bytes, offsets).  NULL counts as empty
    text; a longer document forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


class Words:
    """Word boundaries and hashes of a run of documents.

    ``first[d]:first[d + 1]`` are the words of document ``d``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        self.data = data
        before, after = np.ones(len(data) + 1, dtype=bool), np.ones(len(data) + 1, dtype=bool)
        gap = SPACE[data]
        before[1:] = gap
        before[offsets] = True
        after[:-1] = gap
        after[offsets] = True
        self.starts = np.flatnonzero(~gap & before[:-1])
        self.ends = np.flatnonzero(~gap & after[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hash(running_hash(self.data), self.starts, self.ends)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the number per document.

    A document with fewer words, but at least one, has its whole word
    sequence as its only shingle.
    """
    counts = np.diff(first)
    per_doc = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.repeat(first[:-1], per_doc) + np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    length = np.repeat(np.minimum(counts, size), per_doc)
    total = length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    up, _ = powers(size)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for i in range(size):
        total += np.where(i < length, padded[begin + i], np.uint64(0)) * up[i + 1]
    return mix(total), per_doc


def sorted_sets(values: np.ndarray, per_doc: np.ndarray) -> list[np.ndarray]:
    """Each document's distinct values in ascending order."""
    ends = np.cumsum(per_doc)
    out = []
    for lo, hi in zip((ends - per_doc).tolist(), ends.tolist(), strict=True):
        part = np.sort(values[lo:hi])
        if len(part) > 1:
            keep = np.empty(len(part), dtype=bool)
            keep[0] = True
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            part = part[keep]
        out.append(part)
    return out
