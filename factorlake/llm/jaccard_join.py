"""Near-duplicate documents: an exact set-similarity self-join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 3/4.  Sets of size a and b that link differ in at most
(a + b) / 7 shingles.  The universe of shingles is cut into m segments, with
m chosen by size band; by the pigeonhole principle two linked sets agree on
some segment exactly, or within one shingle on some segment whose one-deletion
neighbourhood is indexed too.  How many segments of each kind a band gets is
decided by cost: the expected number of signatures, subject to a wide margin
against segments that are empty and so say nothing.

Sets of fewer than 32 shingles would leave too many segments empty.  Two of them
that link have the three smallest of their common shingles near the start of both
ordered sets, so all triples of each set's start are indexed instead.

A sentence that thousands of texts share would bring them all together in one
group.  So the index leaves out the shingles that a sample shows to be common:
linked sets differ no more without them.  Only sets that the rest tells too little
about are indexed with all their shingles as well, and meet each other there.
Triples take common shingles last.  The sample thus affects the cost, never the links.

Steps: equal sets collapse to one; sets that share a signature become
candidates of the group's smallest member; candidates are verified exactly on
their full shingle sets; links are joined to components.  Groups with the same
smallest member are then taken as one, since members of a large family share
most of their signatures.  Those that still span several components have all
their remaining cross-component pairs screened by a parity bitmap, a true lower
bound of the set difference, and the survivors verified, so no link is lost.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.buckets import bucket_count, by_bucket, split_by_bucket
from factorlake.llm.components import component_labels
from factorlake.llm.textarrays import Words, mix, shingle_hashes, slices
from factorlake.session import materialize

SHINGLE_WORDS = 5
MAX_DOCS = 4096  # documents handled at once; their number shares 64 bits with a shingle hash
ELEMENT_BITS = 52
MARGIN = 5.0  # standard deviations kept between expected and needed segments
SMALL_BANDS = 5  # sets below 2**5 shingles are indexed by triples of shingles
BLOCK = 2048  # members of one group compared in one piece
FEW = 64  # groups of at most so many members are compared in full at once
SAMPLED = 64  # one text in so many is searched for common shingles
COMMON_TEXTS = 8  # sampled texts that hold a common shingle, at least
MOST_COMMON = 1 << 16  # common shingles told apart from others, at most
SLOT_BITS = 22  # common shingles are known by their last bits


def max_difference(a, b):
    """Most shingles in which linked sets of sizes ``a`` and ``b`` can differ."""
    return (a + b) // 7


def allocate(band: int) -> tuple[int, int]:
    """(segments, how many of them get one-deletion neighbourhoods) for sizes 2**band to 2**(band + 1) - 1."""
    low, high = 1 << band, (1 << (band + 1)) - 1
    best = (math.inf, 1, 1)
    sizes = sorted({low, (low + high) // 2, high})
    smallest = max(1, max_difference(high, high) // 2)
    for step in range(64):
        m = math.ceil(smallest * 1.06**step) + (step if smallest < 16 else 0)
        for eighths in (0, 1, 2, 4, 8):
            near = m * eighths // 8
            if m + near <= max_difference(high, high):  # linked sets could differ in every segment
                continue
            cost = 0.0
            for n in sizes:
                need = max_difference(n, min(4 * n // 3, high)) + 1
                x = n / m
                filled, paired = 1 - math.exp(-x), 1 - math.exp(-x) * (1 + x)
                weight = (m - near) * filled + 2 * near * paired
                spread = math.sqrt((m - near) * filled * (1 - filled) + 4 * near * paired * (1 - paired))
                cost += (m - near) * filled + near * (x + 1) + 50 * max(0.0, need + MARGIN * spread - weight)
            if cost < best[0]:
                best = (cost, m, near)
    return best[1], best[2]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, element) of all distinct shingles, in order, and the set size per document."""
    words = Words(data, offsets)
    values, per_doc = shingle_hashes(words.hashes(), words.first, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(per_doc), dtype=np.uint64), per_doc) << np.uint64(ELEMENT_BITS)
    keys = np.sort(owner | (values >> np.uint64(64 - ELEMENT_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    doc = (keys >> np.uint64(ELEMENT_BITS)).astype(np.int64)
    return doc, keys & np.uint64((1 << ELEMENT_BITS) - 1), np.bincount(doc, minlength=len(per_doc))


def set_ids(doc: np.ndarray, element: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One 64-bit identifier per document, equal for equal sets; 0 for empty sets."""
    out = np.zeros(len(size), dtype=np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        starts = (np.cumsum(size) - size)[filled]
        out[filled] = mix(np.add.reduceat(mix(element), starts) + size[filled].astype(np.uint64)) | np.uint64(1)
    return out.view(np.int64)


def runs(column: pa.Array, max_bytes: int = 4_000_000):
    """Runs of whole documents, bounded in bytes and in number."""
    for lo, hi, data, offsets in slices(column, max_bytes):
        for a in range(0, hi - lo, MAX_DOCS):
            b = min(a + MAX_DOCS, hi - lo)
            yield lo + a, lo + b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def triples(doc, element, size, common) -> tuple[np.ndarray, np.ndarray]:
    """(document, signature) for the triples of shingles that index each small set.

    Linked sets share at least three quarters of either one, so a set of size n has
    at most n // 4 shingles of its own before the third one that both have, in any order
    of all shingles.  Here ``common`` ones come last.
    """
    element = element[np.lexsort((common, doc))]
    docs, sigs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    starts = np.cumsum(size) - size
    value = mix(element ^ np.uint64(0x2545F4914F6CDD1D))
    for own in range(1 << (SMALL_BANDS - 2)):
        at = np.flatnonzero((size > 2) & (size // 4 == own))
        chosen = np.array(list(combinations(range(own + 3), 3)))
        docs.append(np.repeat(at, len(chosen)))
        sigs.append(mix(value[starts[at][:, None, None] + chosen].sum(axis=2, dtype=np.uint64)).ravel())
    return np.concatenate(docs), np.concatenate(sigs)


def signatures(doc, element, size, plan, common) -> tuple[np.ndarray, np.ndarray]:
    """(document, signature) for every indexed triple, segment and one-deletion neighbour.

    A larger set is indexed in its own size band, and in the next one when a larger
    partner can lie there.  There it needs only as many segments as
    outweigh the largest possible difference, since the partner has all of its.
    Segments are first filled without the ``common`` shingles.  Sets left with too few
    telling segments are indexed again with all shingles, and if these are too few as
    well, under their empty segments too.
    """
    small = size < 1 << SMALL_BANDS
    of_small = small[doc]
    docs, sigs = ([x] for x in triples(doc[of_small], element[of_small], np.where(small, size, 0), common[of_small]))
    own = np.frexp(size.astype(np.float64))[1].astype(np.int64) - 1
    m_of, near_of = plan
    value = mix(element ^ np.uint64(0x5851F42D4C957F2D))
    for guest in (0, 1):
        band = own + guest
        takes = band >= SMALL_BANDS
        if guest:
            takes &= (4 * size // 3) >= (1 << np.maximum(band, 0))
        for whole in (False, True):
            at = np.flatnonzero(takes[doc] & (whole | ~common))
            if not len(at):
                continue
            d, m = doc[at], m_of[band[doc[at]]].astype(np.uint64)
            segment = (((element[at] >> np.uint64(ELEMENT_BITS - 32)) * m) >> np.uint64(32)).astype(np.int64)
            bounds = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (segment[1:] != segment[:-1])]))
            held = np.diff(np.append(bounds, len(at)))
            sums = np.add.reduceat(value[at], bounds)
            sd, ss = d[bounds], segment[bounds]
            near = ss < near_of[band[sd]]
            weight = np.where(near, 2 * (held >= 2), 1)
            limit = np.minimum(4 * size // 3, np.where(guest, 4 * size, (2 << np.maximum(own, 0)) - 1))
            need = max_difference(size, limit) + 1
            before = np.cumsum(weight) - weight
            opening = np.flatnonzero(np.concatenate([[True], sd[1:] != sd[:-1]]))
            reached = before - np.repeat(before[opening], np.diff(np.append(opening, len(sd))))
            total = np.bincount(sd, weights=weight, minlength=len(size)).astype(np.int64)
            poor = takes & (total < need)
            keep = (reached < need[sd]) | poor[sd] if guest else np.ones(len(sd), dtype=bool)
            place = mix((band[sd].astype(np.uint64) << np.uint64(40)) + ss.astype(np.uint64))
            docs.append(sd[keep])
            sigs.append(mix(sums + place)[keep])
            inside = np.repeat(near & (held >= 2) & keep, held)
            which = np.repeat(np.arange(len(sd)), held)[inside]
            docs.append(sd[which])
            sigs.append(mix(sums[which] - value[at][inside] + place[which]))
            takes = poor
            for p in np.flatnonzero(poor & whole).tolist():
                b = band[p]
                blank = np.setdiff1d(np.arange(m_of[b]), ss[(sd == p) & (weight > 0)])
                docs.append(np.full(len(blank), p))
                sigs.append(mix(mix((np.uint64(b) << np.uint64(40)) + blank.astype(np.uint64))))
    return np.concatenate(docs), np.concatenate(sigs)


def parity_bits(doc, element, size) -> list[bytes]:
    """A bitmap per set, of at least four bits for each element, in which each element flips one.

    Two bitmaps differ in at most as many bits as their sets differ in
    elements.  Folding a bitmap in half gives the one of half the length.
    """
    bits = np.maximum(64, 4 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    slot = (element & (bits[doc] - 1).astype(np.uint64)).astype(np.int64) + (ends - bits)[doc]
    flipped = np.packbits(np.bincount(slot, minlength=int(ends[-1]) if len(ends) else 0) & 1, bitorder="little").tobytes()
    return [flipped[(hi - n) // 8 : hi // 8] for n, hi in zip(bits.tolist(), ends.tolist(), strict=True)]


def fold(bitmap: np.ndarray, words: int) -> np.ndarray:
    while len(bitmap) > words:
        half = len(bitmap) // 2
        bitmap = bitmap[:half] ^ bitmap[half:]
    return bitmap


def _digests(batches):
    for batch in batches:
        for lo, hi, data, offsets in runs(batch.column(1)):
            doc, element, size = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(lo, hi - lo),
                    pa.array(size, pa.int64()),
                    pa.array(set_ids(doc, element, size)),
                    pa.array(parity_bits(doc, element, size), pa.binary()),
                ],
                names=["id", "n_shingles", "set_id", "bits"],
            )


def slots(element: np.ndarray) -> np.ndarray:
    return (element & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _shingles(batches):
    for batch in batches:
        for _, _, data, offsets in runs(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, offsets)[1].view(np.int64))], names=["element"])


def common_shingles(docs: DataFrame) -> bytes:
    """Bitmap over the slots of the shingles that many different texts hold, as far as a sample tells."""
    sample = docs.where(F.xxhash64("text") % SAMPLED == 0).select("text").distinct()
    counts = sample.mapInArrow(_shingles, "element long").groupBy("element").count().where(F.col("count") >= COMMON_TEXTS)
    found = counts.orderBy(F.desc("count"), "element").limit(MOST_COMMON).select("element").toArrow().column(0).to_numpy()
    bitmap = np.zeros(1 << SLOT_BITS, dtype=bool)
    bitmap[slots(found.view(np.uint64))] = True
    return np.packbits(bitmap).tobytes()


def _emitter(n_buckets: int, plan, common: bytes):
    def emit(batches):
        is_common = np.unpackbits(np.frombuffer(common, np.uint8)).astype(bool)
        for batch in batches:
            for _, _, data, offsets in runs(batch.column(0)):
                doc, element, size = shingle_sets(data, offsets)
                ids = set_ids(doc, element, size)
                first = np.zeros(len(ids), dtype=bool)
                first[np.unique(ids, return_index=True)[1]] = True
                chosen = first[doc]  # equal sets of one run are indexed once
                doc, element = doc[chosen], element[chosen]
                d, s = signatures(doc, element, np.where(first, size, 0), plan, is_common[slots(element)])
                bucket = ((s >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
                order, bounds = split_by_bucket(bucket, n_buckets)
                low, owner = s[order].astype(np.uint32), d[order].astype(np.uint16)
                rows = []
                for b in np.flatnonzero(np.diff(bounds)).tolist():
                    own = owner[bounds[b] : bounds[b + 1]]
                    used, short = np.unique(own, return_inverse=True)
                    rows.append((b, low[bounds[b] : bounds[b + 1]].tobytes(), short.astype(np.uint16).tobytes(), ids[used].tobytes()))
                if rows:
                    b, x, y, z = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(b, pa.int32()), pa.array(x, pa.binary()), pa.array(y, pa.binary()), pa.array(z, pa.binary())],
                        names=["bucket", "signatures", "owners", "sets"],
                    )

    return emit


def _shared(table: pa.Table) -> pa.Table:
    """Members of every signature that at least two different sets have, each with the smallest of them as hub."""
    sig = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("signatures")])
    sets = np.concatenate(
        [
            np.frombuffer(z.as_buffer(), np.int64)[np.frombuffer(y.as_buffer(), np.uint16)]
            for y, z in zip(table.column("owners"), table.column("sets"), strict=True)
        ]
    )
    ranked = np.sort((sig.astype(np.uint64) << np.uint64(32)) | np.arange(len(sig), dtype=np.uint64))
    at = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sig = (ranked >> np.uint64(32)).astype(np.int64)
    many = np.repeat(*_group_sizes(sig, at_least=2))
    sig, at = sig[many], at[many]
    order = np.lexsort((sets[at], sig))
    sig, at = sig[order], at[order]
    fresh = np.ones(len(sig), dtype=bool)
    fresh[1:] = (sig[1:] != sig[:-1]) | (sets[at[1:]] != sets[at[:-1]])
    sig, at = sig[fresh], at[fresh]
    many, held = _group_sizes(sig, at_least=2)
    hub = np.repeat(sets[at][np.cumsum(held) - held], held)
    many = np.repeat(many, held)
    pairs = np.stack([hub[many], sets[at][many]])
    pairs = pairs[:, np.lexsort(pairs)]
    fresh = np.ones(pairs.shape[1], dtype=bool)
    fresh[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    return pa.table({"hub": pa.array(pairs[0, fresh], pa.int64()), "member": pa.array(pairs[1, fresh], pa.int64())})


def _group_sizes(ranked: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of equal values: whether it is long enough, and its length."""
    opens = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
    held = np.diff(np.append(opens, len(ranked)))
    return held >= at_least, held


def _sets(batches):
    for batch in batches:
        for _, _, data, offsets in runs(batch.column(0)):
            doc, element, size = shingle_sets(data, offsets)
            ends = np.cumsum(size)
            rows = [element[hi - n : hi].tobytes() for n, hi in zip(size.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(doc, element, size)), pa.array(rows, pa.binary())], names=["set_id", "elements"])


def _close_enough(batches):
    """Keep the pairs that their sizes and bitmaps cannot rule out."""
    for batch in batches:
        keep = []
        for n, m, x, y in zip(*(batch.column(i) for i in (2, 3, 4, 5)), strict=True):
            n, m = n.as_py(), m.as_py()
            close = 4 * min(n, m) >= 3 * max(n, m)
            if close:
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                words = min(len(x), len(y))
                close = int(np.bitwise_count(fold(x, words) ^ fold(y, words)).sum()) <= max_difference(n, m)
            keep.append(close)
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _cross_pairs(nearest: bool):
    """Pairs of one group's members in different components that their bitmaps cannot rule out.

    A piece holds one block of a group or two; pairs within a block are left to
    the piece of that block alone.  With ``nearest``, each member of a piece of more
    than a few names only its closest partner.
    """

    def compare(table: pa.Table) -> pa.Table:
        piece = table.column("piece").to_numpy()
        member, label, size = (table.column(c).to_numpy() for c in ("member", "label", "n_shingles"))
        own = table.column("own").to_numpy()
        order = np.lexsort((label, piece))
        bits = table.column("bits").combine_chunks()
        maps = [np.frombuffer(bits[i].as_buffer(), np.uint64) for i in order.tolist()]
        width = np.array([len(x) for x in maps])
        piece, member, label, size, own = piece[order], member[order], label[order], size[order], own[order]
        opens = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]])).tolist()
        found = []
        for lo, hi in zip(opens, [*opens[1:], len(piece)], strict=True):
            if label[lo] == label[hi - 1]:
                continue
            alone = (own[lo:hi] == own[lo]).all()
            for words in np.unique(width[lo:hi]).tolist():  # linked sets have bitmaps of the same length or its double
                at = lo + np.flatnonzero((width[lo:hi] == words) | (width[lo:hi] == 2 * words))
                _, kind, held = np.unique(label[at], return_inverse=True, return_counts=True)
                rank = np.argsort(np.argsort(held, kind="stable"))[kind]  # the largest component last: its members need no turn
                at, rank = at[np.argsort(rank, kind="stable")], np.sort(rank)
                rows = np.stack([fold(maps[i], words) for i in at.tolist()])
                for i, start in enumerate(np.searchsorted(rank, rank, "right").tolist()):
                    if start == len(at):
                        break
                    me, rest = at[i], at[start:]
                    n, m = size[me], size[rest]
                    differ = np.bitwise_count(rows[start:] ^ rows[i]).sum(axis=1, dtype=np.int64)
                    close = (differ <= max_difference(n, m)) & (4 * np.minimum(n, m) >= 3 * np.maximum(n, m))
                    close &= (width[me] == words) | (width[rest] == words)
                    near = np.flatnonzero(close & (alone | (own[rest] != own[me])))
                    if nearest and hi - lo > FEW and len(near):
                        near = near[[np.argmin(differ[near])]]
                    if len(near):
                        other = member[rest[near]]
                        found.append(np.stack([np.minimum(other, member[me]), np.maximum(other, member[me])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return compare


def _linked(batches):
    """Keep the pairs whose shared elements make up three quarters of their union."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
            if 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * shared >= 75 * (len(both) - shared)
        yield batch.select([0, 1]).filter(pa.array(keep))


def _verified(pairs: DataFrame, docs: DataFrame, digests: DataFrame, prints: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that link: screened by bitmap, then checked on the full sets of one document each."""
    one, two = (prints.select(F.col("set_id").alias(s), F.col("n_shingles").alias(f"n{s}"), F.col("bits").alias(f"bits{s}")) for s in "ab")
    pairs = pairs.join(one, "a").join(two, "b").select("a", "b", "na", "nb", "bitsa", "bitsb")
    pairs = materialize(pairs.mapInArrow(_close_enough, "a long, b long"), "pairs")
    asked = pairs.select(F.col("a").alias("set_id")).unionAll(pairs.select(F.col("b").alias("set_id"))).distinct()
    bearer = digests.join(asked, "set_id").groupBy("set_id").agg(F.min("id").alias("bearer")).select("bearer")
    sets = docs.join(bearer, F.col("id").eqNullSafe(F.col("bearer")), "left_semi").select("text").mapInArrow(_sets, "set_id long, elements binary")
    sets = materialize(sets.dropDuplicates(["set_id"]), "sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("elements").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_linked, "a long, b long")


def _split_groups(members: DataFrame, labels: DataFrame, prints: DataFrame, above: int) -> DataFrame:
    """Members, with their bitmaps, of the groups of more than ``above`` that span several components, in pieces of bounded size."""
    n = bucket_count(members.sparkSession)
    labelled = members.join(labels, members.member == labels.node, "left").select(
        "hub", "member", F.coalesce("component", "member").alias("label")
    )
    split = labelled.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"))
    split = split.where(f"low < high AND n > {above}").select("hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    return (
        labelled.join(split, "hub")
        .withColumn("own", F.pmod(F.col("member"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("member", "label", "own", F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("piece"))
        .join(prints.select(F.col("set_id").alias("member"), "n_shingles", "bits"), "member")
        .withColumn("bucket", F.pmod("piece", F.lit(n)).cast("int"))
    )


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  NULL or wordless text has no shingles and links with nothing; rows
    with equal text always belong together, also under one repeated id.  A row
    with a NULL id keeps it, and its component's smallest non-NULL id, if any.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    plan = tuple(np.array(x) for x in zip(*(allocate(b) for b in range(1, 40)), strict=True))
    plan = tuple(np.concatenate([[1], x]) for x in plan)
    digests = materialize(docs.mapInArrow(_digests, "id long, n_shingles long, set_id long, bits binary"), "digests")
    packed = docs.select("text").mapInArrow(
        _emitter(bucket_count(spark, 1), plan, common_shingles(docs)), "bucket int, signatures binary, owners binary, sets binary"
    )
    members = materialize(by_bucket(packed, _shared, "hub long, member long").distinct(), "members")

    prints = digests.where("n_shingles > 0").dropDuplicates(["set_id"])
    stars = members.where("member <> hub").select(F.col("member").alias("a"), F.col("hub").alias("b"))
    links = materialize(_verified(stars, docs, digests, prints), "links")

    # Small groups are settled in the first turn.  Members of others first try their closest
    # partners, which joins large families at linear cost.
    # Once that finds few more links, all pairs left between components are tried.
    nearest, most, above = True, 0, 2
    while True:
        labels = component_labels(links)
        pairs = by_bucket(_split_groups(members, labels, prints, above), _cross_pairs(nearest), "a long, b long").distinct()
        more = materialize(_verified(pairs, docs, digests, prints), "links")
        links, above = links.unionAll(more), FEW
        if not nearest:
            break
        new = more.count()
        most = max(most, new)
        nearest = 20 * new > most
    labels = component_labels(links)
    grouped = digests.drop("bits").join(labels, digests.set_id == labels.node, "left")
    grouped = grouped.withColumn("set_id", F.coalesce("component", "set_id")).drop("node", "component")
    smallest = grouped.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Of equal texts under one repeated id, one row stays.
    """
    classes = materialize(near_duplicate_classes(docs, id_column, text_column), "classes")
    extra = classes.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    repeated = classes.groupBy(id_column).count().where("count > 1").select(id_column)
    kept = docs.join(extra, id_column, "left_anti")
    once = kept.join(repeated, id_column, "left_anti")
    more = kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column, text_column])
    return once.unionByName(more).select(docs.columns)
