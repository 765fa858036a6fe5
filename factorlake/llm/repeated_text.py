"""Removal of text that already occurs in an earlier document, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  The suffixes of all documents are sorted for
that, by induced sorting spread over the cluster:

1. Only sample suffixes are sorted outright.  A position is a sample when its
   first q bytes hash lowest among its neighbours, so every string of
   ``length`` bytes contains one, and equal strings contain it at the same
   place.  (Local minima play the part that they play in suffix-array induction.)
2. Map tasks sort the samples of the documents they hold and merge equal ones;
   the runs are shuffled through Spark's external, disk-backed sort, and each
   reduce task ranks one range of sample keys.
3. Samples whose surrounding strings are equal as a whole share a common prefix
   long enough to settle all their positions at once.
4. Only where neighbouring suffixes differ within the span is the order induced
   one level down, for every position of the span, by the same two steps.

No stage holds more than one range of keys, and text moves only to the tasks
that cut it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.buckets import bucket_count, by_bucket, byte_planes, from_byte_planes, split_by_bucket
from factorlake.llm.textarrays import mix, running_hash, slices, span_hash, window_hashes
from factorlake.session import materialize

PLACE_BITS = 26
PACKED = "bucket int, keys binary, spans binary, owners binary, starts binary, sizes binary, ids binary, marks binary"
FOUND = "id long, place long, settled boolean"
MAX_DOCS = 1 << 16
# Samples that a task sorts at once; each takes some 100 bytes of working memory.
SORTED_AT_ONCE = 200_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values."""
    out, have = values, 1
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return np.minimum(out[: len(out) - (width - have)], out[width - have :]) if have < width else out


def sample_spans(running: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of a run of documents, as (hash of the sample, start, end of its span).

    The span of a sample is the union of all strings of ``length`` bytes that
    have it as their lowest position.
    """
    n = len(running) - 1
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sample = max(1, 2 * length // 5)
    grams = window_hashes(running, sample)
    place = np.uint64((1 << PLACE_BITS) - 1)
    marked = grams & ~place
    marked |= np.arange(len(grams), dtype=np.uint64) & place
    lowest = sliding_minimum(marked, length - sample + 1)
    del marked
    valid = np.ones(n + length, dtype=bool)
    ends = offsets[1:]
    for k in range(1, length):
        valid[np.maximum(ends - k, 0)] = False
    valid = valid[: len(lowest)]
    where = lowest & place
    opens = valid.copy()
    opens[1:] &= (where[1:] != where[:-1]) | ~valid[:-1]
    closes = valid.copy()
    closes[:-1] &= (where[1:] != where[:-1]) | ~valid[1:]
    starts, lasts = np.flatnonzero(opens), np.flatnonzero(closes)
    anchor = starts + ((where[starts].astype(np.int64) - starts) & int(place))
    return grams[anchor], starts, lasts + length


def merged_run(n_buckets, key, span, owner, start, size, ids, marks) -> pa.RecordBatch | None:
    """One packed row per bucket; repeats within the run are settled here.

    Of the documents of this run that hold one span, only the one with the
    smallest id can matter to others, so only its samples travel by key.
    The other documents' repeats are known and travel spread evenly.
    Samples come in order of ``owner``, so one bit tells where the next owner begins.
    """
    if not len(key):
        return None
    order = np.argsort(span, kind="stable")
    ranked = span[order]
    opens = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    held = np.diff(np.append(opens, len(ranked)))
    smallest = np.empty(len(span), dtype=np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(ids[owner[order]], opens), held)
    known = ids[owner] > smallest
    bucket = ((key >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    bucket = np.where(known, mix(marks[owner].astype(np.uint64)) % np.uint64(n_buckets), bucket)
    order, bounds = split_by_bucket(bucket, n_buckets)
    key, span = np.where(known, np.uint64(0), key), np.where(known, np.uint64(0), span)
    columns = [x[order] for x in (key.astype(np.uint32), span, owner.astype(np.uint16), start.astype(np.uint32), size.astype(np.uint16))]
    rows = []
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        lo, hi = bounds[b], bounds[b + 1]
        keys, spans, owners, starts, sizes = (x[lo:hi] for x in columns)
        next_owner, used = np.diff(owners, prepend=owners[:1]) != 0, np.unique(owners)
        steps = np.diff(ids[used], prepend=np.int64(0))
        rows.append((b, keys.tobytes(), spans.tobytes(), np.packbits(next_owner).tobytes(), *map(byte_planes, (starts, sizes, steps, marks[used]))))
    bucket, *parts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), *(pa.array(x, pa.binary()) for x in parts)],
        names=["bucket", "keys", "spans", "owners", "starts", "sizes", "ids", "marks"],
    )


def _runs(ids: pa.Array, text: pa.Array, max_bytes: int = 500_000):
    """(first row, ids, usable, bytes, offsets, running hash, text marks) of runs of whole documents."""
    usable = np.asarray(ids.is_valid())
    numbers = np.asarray(ids.fill_null(0))
    for lo, hi, data, offsets in slices(text, max_bytes):
        for a in range(0, hi - lo, MAX_DOCS):
            b = min(a + MAX_DOCS, hi - lo)
            part, cut = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            running = running_hash(part)
            marks = (span_hash(running, cut[:-1], cut[1:]) >> np.uint64(41)).astype(np.uint32)
            yield lo + a, numbers[lo + a : lo + b], usable[lo + a : lo + b], part, cut, running, marks


def _sampler(n_buckets: int, length: int):
    def emit(batches):
        for batch in batches:
            for _, ids, usable, _, offsets, running, marks in _runs(batch.column(0), batch.column(1)):
                key, start, end = sample_spans(running, offsets, length)
                owner = np.searchsorted(offsets, start, "right") - 1
                fine = usable[owner]
                key, start, end, owner = key[fine], start[fine], end[fine], owner[fine]
                out = merged_run(n_buckets, key, span_hash(running, start, end), owner, start - offsets[owner], end - start, ids, marks)
                if out is not None:
                    yield out

    return emit


def _position_sampler(n_buckets: int, length: int):
    """Every string of ``length`` bytes within the open spans of a document, as samples of their own."""

    def emit(batches):
        for batch in batches:
            places = batch.column(2)
            flat, cuts = places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(np.asarray(places.value_lengths()))])
            for lo, ids, _, _, offsets, running, marks in _runs(batch.column(0), batch.column(1)):
                owner, start, end = unpack_places(flat, cuts, lo, offsets, marks)
                count = end - start - length + 1
                at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
                at, first = np.unique(at, return_index=True)
                owner = np.repeat(owner, count)[first]
                span = span_hash(running, at, at + length)
                key = span & ~np.uint64(0xFFFFFFFF)  # the span alone tells such samples apart
                out = merged_run(n_buckets, key, span, owner, at - offsets[owner], np.full(len(at), length), ids, marks)
                if out is not None:
                    yield out

    return emit


def unpack_places(flat, cuts, lo, offsets, marks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) in a run's bytes of the places found for its texts."""
    n = len(marks)
    own = flat[cuts[lo] : cuts[lo + n]].astype(np.uint64)
    owner = np.repeat(np.arange(n), np.diff(cuts[lo : lo + n + 1]))
    mine = (own >> np.uint64(41)).astype(np.uint32) == (marks[owner] & np.uint32(0x7FFFFF))
    own, owner = own[mine], owner[mine]
    start = ((own >> np.uint64(9)) & np.uint64(0xFFFFFFFF)).astype(np.int64) + offsets[owner]
    return owner, start, start + (own & np.uint64(511)).astype(np.int64)


def unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """(key, span, start, size, id, mark) of each sample that ``merged_run`` packed."""
    key, span = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table.column(c)]) for c, t in (("keys", np.uint32), ("spans", np.uint64)))
    start, size = (np.concatenate([from_byte_planes(x.as_buffer(), t) for x in table.column(c)]) for c, t in (("starts", np.uint32), ("sizes", np.uint16)))
    ids, marks = [], []
    for spans, owners, steps, mark in zip(*(table.column(c) for c in ("spans", "owners", "ids", "marks")), strict=True):
        owner = np.cumsum(np.unpackbits(np.frombuffer(owners.as_buffer(), np.uint8), count=len(spans.as_buffer()) // 8), dtype=np.int32)
        ids.append(np.cumsum(from_byte_planes(steps.as_buffer(), np.int64))[owner])
        marks.append(from_byte_planes(mark.as_buffer(), np.uint32)[owner])
    return key, span, start, size, np.concatenate(ids), np.concatenate(marks)


def settle(key: np.ndarray, span: np.ndarray, ids: np.ndarray, induce: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which samples a smaller document holds with the same span, and which to look into."""
    known = span == 0
    order = np.lexsort((span, key))
    order = order[~known[order]]
    k, s, d = key[order], span[order], ids[order]
    if not len(d):
        return np.flatnonzero(known), order
    opens = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (s[1:] != s[:-1])]))
    smallest = np.repeat(np.minimum.reduceat(d, opens), np.diff(np.append(opens, len(d))))
    covered = d > smallest
    settled, unsettled = np.concatenate([np.flatnonzero(known), order[covered]]), order[:0]
    if induce:
        groups = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
        low, high = np.minimum.reduceat(smallest, groups), np.maximum.reduceat(smallest, groups)
        unsettled = order[~covered & np.repeat(low < high, np.diff(np.append(groups, len(k))))]
    return settled, unsettled


def _ranker(induce: bool):
    """Settle the spans of one range of sample keys, a bounded number of samples at a time.

    Gives the spans that a smaller document holds too and, with ``induce``, the
    spans to look into: those of samples that occur with different surroundings.
    """

    def rank(table: pa.Table) -> pa.Table:
        key, span, start, size, ids, marks = unpacked(table)
        pieces = 1 + len(key) // SORTED_AT_ONCE
        # equal samples stay together; those already settled go anywhere
        piece = np.where(span == 0, np.arange(len(span)) % pieces, (key if induce else span) % pieces).astype(np.uint16)
        found = []
        for i in range(pieces):
            mine = np.flatnonzero(piece == i)
            settled, unsettled = settle(key[mine], span[mine], ids[mine], induce)
            at = mine[np.concatenate([settled, unsettled])]
            place = (marks[at].astype(np.uint64) & np.uint64(0x7FFFFF)) << np.uint64(41) | start[at].astype(np.uint64) << np.uint64(9) | size[at].astype(np.uint64)
            columns = [pa.array(ids[at], pa.int64()), pa.array(place.view(np.int64), pa.int64()), pa.array(np.arange(len(at)) < len(settled))]
            found.append(pa.table(columns, names=["id", "place", "settled"]))
        return pa.concat_tables(found)

    return rank


def _cut(batch: pa.RecordBatch):
    """(first row, offsets, bytes removed, runs removed, texts left) for each run of a batch (id, text, places, ...)."""
    places = batch.column(2)
    flat, cuts = places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(np.asarray(places.value_lengths()))])
    for lo, _, _, data, offsets, _, marks in _runs(batch.column(0), batch.column(1)):
        _, start, end = unpack_places(flat, cuts, lo, offsets, marks)
        depth = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))
        gone = depth[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = offsets[:-1][np.diff(offsets) > 0]
        opens[first] |= gone[first]
        total, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
        kept, bounds = data[~gone].tobytes(), (offsets - total).tolist()
        yield lo, offsets, np.diff(total), np.diff(spans), [kept[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def _report(batches):
    for batch in batches:
        for lo, offsets, removed, spans, texts in _cut(batch):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(lo, len(texts)),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                ],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )


def _rewriter(at: int):
    def rewrite(batches):
        for batch in batches:
            texts = [x.decode("utf-8", "ignore") for part in _cut(batch) for x in part[4]]
            given = batch.column(1)
            texts = pa.array([t if known else None for t, known in zip(texts, given.is_valid().to_pylist(), strict=True)], pa.string())
            columns, names = batch.columns[3:], batch.schema.names[3:]
            columns[at] = texts
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rewrite


def repeated_places(docs: DataFrame, length: int) -> DataFrame:
    """(id, places) of what an earlier document holds too, for ``docs`` (id, text)."""
    if not 2 <= length <= 255:
        raise ValueError("length must be 2 to 255 bytes")
    n = bucket_count(docs.sparkSession, 3)
    found = materialize(by_bucket(docs.mapInArrow(_sampler(n, length), PACKED), _ranker(True), FOUND), "places")
    unsettled = found.where("NOT settled").groupBy("id").agg(F.collect_list("place").alias("places"))
    deeper = docs.join(unsettled, "id").mapInArrow(_position_sampler(n, length), PACKED)
    deeper = by_bucket(deeper, _ranker(False), FOUND)
    return found.where("settled").unionAll(deeper).groupBy("id").agg(F.collect_list("place").alias("places"))


def removal_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs``.

    ``n_spans`` counts the runs removed, ``kept_sha256`` digests the bytes left.
    NULL text counts as empty.  A row with a NULL id loses nothing and takes nothing
    from others; rows with equal ids do not affect each other.  ``length`` is 2 to 255.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # with NULL ids apart, both joins with the texts need the same rows, and Spark shuffles them once
    nothing = F.expr("cast(array() AS array<long>)")
    known = docs.where("id IS NOT NULL").join(repeated_places(docs, length), "id", "left").select("id", "text", F.coalesce("places", nothing))
    unknown = docs.where("id IS NULL").select("id", "text", nothing)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return known.mapInArrow(_report, schema).unionAll(unknown.mapInArrow(_report, schema)).withColumnRenamed("id", id_column)


def without_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with the repeated parts cut out of their texts; characters cut through go whole."""
    key, text = F.col(id_column).cast("long").alias("_key"), F.col(text_column).alias("_text")
    places = repeated_places(docs.select(key.alias("id"), text.alias("text")), length).withColumnRenamed("id", "_key")
    cut = docs.select(key, text, "*").join(places, "_key", "left")
    cut = cut.select("_key", "_text", F.expr("coalesce(places, cast(array() AS array<long>))").alias("_places"), *docs.columns)
    return cut.mapInArrow(_rewriter(docs.columns.index(text_column)), docs.schema)
