"""Removal of lines that other documents hold too.

Documents are dealt into chunks of bounded size.  Each chunk names the hashes of
its lines once, so a line found everywhere costs one row a chunk.  The hashes are
dealt to pairs of Bloom filters, one for hashes seen once and one for those seen
again.  Only what the second filter holds is suspected of repeating: those lines
alone are shuffled as text, which confirms them exactly and finds the document with
the smallest id that holds each.  Filters grow in number with the text, never in size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from factorlake.llm.textarrays import LOWER, SPACE, mix, running_hash, slices, span_hash

CHUNK_BYTES = 16 << 20  # text handled at once
FILTER_BYTES = 64 << 20  # text whose lines share one pair of filters
SLOTS = 8  # filter slots for each hash
PROBES = 3

# What the report on ``documents`` holds, in the SQL of DuckDB.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), held AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS lost FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT lost), '')) AS kept_sha256
FROM held GROUP BY doc_id
"""


class Lines:
    """The lines of a run of documents; ``first[d]:first[d + 1]`` are those of document ``d``.

    A line's key is the line in lower case (A-Z) without white space at both ends.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 0x0A)
        self.begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        self.end = np.sort(np.concatenate([breaks, offsets[1:]]))
        self.first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
        self.lowered = LOWER[data]
        solid = np.append(np.flatnonzero(~SPACE[data]), len(data))
        low, high = np.searchsorted(solid, self.begin), np.searchsorted(solid, self.end)
        held = high > low
        self.key_begin = np.where(held, solid[low], self.begin)
        self.key_end = np.where(held, solid[high - 1] + 1, self.begin)

    def lengths(self) -> np.ndarray:
        """Code points of every key."""
        points = np.concatenate([[0], np.cumsum((self.lowered & 0xC0) != 0x80)])
        return points[self.key_end] - points[self.key_begin]

    def hashes(self) -> np.ndarray:
        return span_hash(running_hash(self.lowered), self.key_begin, self.key_end).view(np.int64)

    def key(self, line: int) -> bytes:
        return self.lowered[self.key_begin[line] : self.key_end[line]].tobytes()


class BloomFilter:
    """Set of 64-bit hashes that may claim members it does not have, but misses none."""

    def __init__(self, members: int):
        self.slots = np.zeros(max(64, SLOTS * members), dtype=bool)

    def _at(self, hashes: np.ndarray) -> np.ndarray:
        steps = np.arange(PROBES, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        return (mix(hashes.view(np.uint64)[None, :] + steps) % np.uint64(len(self.slots))).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        self.slots[self._at(hashes)] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots[self._at(hashes)].all(axis=0)


def suspected(hashes: np.ndarray, again: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """Which hashes occur more than once, or are marked ``again``; a few others may be named too."""
    once, twice = BloomFilter(len(hashes)), BloomFilter(len(hashes))
    for lo in range(0, len(hashes), block):
        part, which, count = np.unique(hashes[lo : lo + block], return_inverse=True, return_counts=True)
        marked = np.bincount(which, weights=again[lo : lo + block], minlength=len(part)) > 0
        twice.add(part[marked | (count > 1) | once.has(part)])
        once.add(part)
    return twice.has(hashes)


def _chunk_hashes(least: int):
    def run(docs: pa.Table) -> pa.Table:
        docs = docs.filter(pc.is_valid(docs.column("id")))
        ids, owners, found = docs.column("id").to_numpy(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lo, hi, data, offsets in slices(docs.column("text")):
            lines = Lines(data, offsets)
            long = lines.lengths() >= least
            found.append(lines.hashes()[long])
            owners.append(np.repeat(ids[lo:hi], np.diff(lines.first))[long])
        owners, found = np.concatenate(owners), np.concatenate(found)
        order = np.lexsort((owners, found))
        owners, found = owners[order], found[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(found)) - 1 if len(found) else starts
        chunk = docs.column("chunk")[0].as_py() if len(docs) else 0
        return pa.table({"chunk": np.full(len(starts), chunk, np.int64), "hash": found[starts], "again": owners[starts] != owners[ends]})

    return run


def _suspects(table: pa.Table) -> pa.Table:
    hit = suspected(table.column("hash").to_numpy(), table.column("again").to_numpy())
    return table.select(["chunk", "hash"]).filter(pa.array(hit))


def _first_holders(least: int):
    """For each suspected line of a chunk, the smallest and largest id of its documents there."""

    def run(docs: pa.Table, suspects: pa.Table) -> pa.Table:
        docs = docs.filter(pc.is_valid(docs.column("id")))
        wanted = np.sort(suspects.column("hash").to_numpy())
        ids, owners, keys, hashes = docs.column("id").to_numpy(), [], [], []
        for lo, hi, data, offsets in slices(docs.column("text")) if len(wanted) else ():
            lines = Lines(data, offsets)
            found = lines.hashes()
            at = np.flatnonzero(_member(found, wanted) & (lines.lengths() >= least))
            owners.append(np.repeat(ids[lo:hi], np.diff(lines.first))[at])
            hashes.append(found[at])
            keys.extend(lines.key(i) for i in at.tolist())
        table = pa.table(
            {
                "key": pa.array(keys, pa.binary()),
                "hash": np.concatenate([np.zeros(0, np.int64), *hashes]),
                "id": np.concatenate([np.zeros(0, np.int64), *owners]),
            }
        )
        held = table.group_by(["key", "hash"]).aggregate([("id", "min"), ("id", "max")])
        chunk = docs.column("chunk")[0].as_py() if len(docs) else 0
        return pa.table(
            {
                "chunk": np.full(len(held), chunk, np.int64),
                "key": held.column("key"),
                "hash": held.column("hash"),
                "least": held.column("id_min"),
                "most": held.column("id_max"),
            }
        )

    return run


def _member(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ranked, values), max(len(ranked) - 1, 0))
    return ranked[at] == values if len(ranked) else np.zeros(len(values), dtype=bool)


def _without(docs: pa.Table, repeated: pa.Table) -> pa.Table:
    """The documents of a chunk without the lines whose first holder is another document."""
    first = dict(zip(repeated.column("key").to_pylist(), repeated.column("owner").to_pylist(), strict=True))
    wanted = np.sort(repeated.column("hash").to_numpy())
    ids, texts, counts, dropped = docs.column("id").to_pylist(), [], [], []
    for lo, hi, data, offsets in slices(docs.column("text")):
        lines = Lines(data, offsets)
        lost = np.zeros(len(lines.begin), dtype=bool)
        owner = np.repeat(np.arange(lo, hi), np.diff(lines.first))
        for i in np.flatnonzero(_member(lines.hashes(), wanted)).tolist() if len(wanted) else ():
            holder = first.get(lines.key(i))
            lost[i] = holder is not None and ids[owner[i]] is not None and ids[owner[i]] != holder
        gone = np.concatenate([[0], np.cumsum(lost)])[lines.first]
        raw = data.tobytes()
        for d, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            if gone[d + 1] == gone[d]:
                texts.append(raw[begin:end])
                continue
            stay = [i for i in range(lines.first[d], lines.first[d + 1]) if not lost[i]]
            texts.append(b"\n".join(raw[lines.begin[i] : lines.end[i]] for i in stay))
        counts.append(np.diff(lines.first))
        dropped.append(np.diff(gone))
    empty = np.zeros(0, np.int64)
    return pa.table(
        {
            "id": docs.column("id"),
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_lines": np.concatenate([empty, *counts]).astype(np.int64),
            "n_dropped": np.concatenate([empty, *dropped]).astype(np.int64),
        }
    )


def without_repeated_lines(docs: DataFrame, least: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped): every document without the lines that it shares with an earlier one.

    Lines end at a newline and are compared without case (A-Z) and without white
    space at both ends.  A line whose key has at least ``least`` code points and that
    at least two documents hold stays only in the one with the smallest id, there each
    time it occurs.  ``n_lines`` counts lines before, ``n_dropped`` those lost.

    A NULL or empty text is one empty line.  A document with a NULL id keeps all its
    lines and makes nobody else lose any.  Rows with the same id count as one document.
    No rows give no rows; other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, filters = (n_bytes // size + 1 for size in (CHUNK_BYTES, FILTER_BYTES))
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(chunks)))

    seen = dealt.groupBy("chunk").applyInArrow(_chunk_hashes(least), "chunk long, hash long, again boolean")
    seen = seen.withColumn("filter", F.pmod(F.xxhash64("hash"), F.lit(filters)))
    suspects = seen.groupBy("filter").applyInArrow(_suspects, "chunk long, hash long")

    held = dealt.groupBy("chunk").cogroup(suspects.groupBy("chunk")).applyInArrow(
        _first_holders(least), "chunk long, key binary, hash long, least long, most long"
    )
    everywhere = W.partitionBy("key")
    repeated = held.withColumns({"owner": F.min("least").over(everywhere), "last": F.max("most").over(everywhere)})
    repeated = repeated.where("owner < last").select("chunk", "key", "hash", "owner")

    kept = dealt.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(_without, "id long, text string, n_lines long, n_dropped long")
    return kept.withColumnRenamed("id", id_column)
