"""Language-model scores from a probabilistic suffix tree over words.

A text is a run of lower-cased words and one end mark, which also stands before its
first word.  The tree predicts the next word from the longest context it has kept, of up
to three words.  It holds every run of words that occurs a few times, and grows level by
level: only runs whose parts are in the tree can be in it themselves.  A context is kept
when its next-word distribution diverges from that of its parent, the context without its
oldest word, by more than the cost of stating it.  What a context has not seen often is
left to its parent, down to the single words and one class for all unknown ones.

The tree grows with the corpus, so it is a table.  The logarithm of a word's chance is a
sum of one value for each run that ends at the word or at the one before it; a text's score
is thus the sum of the values of all its runs.  The commonest words and runs are looked up
in tables of fixed size, all others meet their values in a shuffle.  A bitmap of fixed size
keeps most runs that are not in the tree out of the shuffles.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from factorlake.llm.buckets import bucket_count, by_bucket, split_by_bucket
from factorlake.llm.textarrays import Words, mix, slices
from factorlake.session import materialize

DEPTH = 3  # longest context, in words
LEAST_COUNT = 5  # occurrences of a run in the tree
DISCOUNT = 0.75  # taken from every count and given to what was not seen
SLICE_BYTES = 1_000_000  # text worked on at once
COMMON = 1 << 17  # words, and as many longer runs, that every task can look up
END_WORD = 0x1234567  # stands for the end mark among word hashes
FILTER_BITS, PART_BITS = 27, 20  # of the bitmap, and of the parts it is made in
MERGE_AT = 3_000_000


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their total counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[opens], np.add.reduceat(counts[order], opens)


def word_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark before and after every document, and where each document starts."""
    closed = np.insert(words.hashes(), words.first[1:], np.uint64(END_WORD))
    starts = words.first[:-1] + np.arange(len(words.counts))
    return np.insert(closed, starts, np.uint64(END_WORD)), starts + np.arange(len(words.counts))


class HashTable:
    """Values by 64-bit key, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys = np.asarray(keys, dtype=np.uint64)
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.values = np.zeros(1 << self.bits, dtype=np.int32)
        slot = self.slots(keys)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            self.values[slot[free]] = np.where(self.keys[slot[free]] == keys[free], values[free], self.values[slot[free]])
            placed = self.keys[slot[left]] == keys[left]
            self.values[slot[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(found, value) for each key; keys are never 0."""
        slot = self.slots(keys)
        held = self.keys[slot]
        found, values = held == keys, self.values[slot]
        left = np.flatnonzero(~found & (held != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[left]]
            hit = held == keys[left]
            values[left[hit]] = self.values[slot[left[hit]]]
            found[left[hit]] = True
            left = left[~hit & (held != 0)]
        return found, values


    def index(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, -1 where it is not held."""
        found, values = self.get(keys)
        return np.where(found, values, -1)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Key of a run from those of its two parts, the run without its last and without its first word."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def longer_runs(hashes: np.ndarray, starts: np.ndarray, held: np.ndarray | None = None):
    """For each length from 2 on: (context, shorter part, last token) of the runs whose parts ``held`` may have."""
    keys, real = hashes, np.ones(len(hashes), dtype=bool)
    for _ in range(DEPTH):
        if held is not None:
            real = real & marked(held, keys)
        both = np.zeros(len(keys), dtype=bool)
        both[1:] = real[1:] & real[:-1]
        both[starts] = False
        at = np.flatnonzero(both)
        yield keys[at - 1], keys[at], at
        longer = np.zeros(len(keys), dtype=np.uint64)
        longer[at] = joined(keys[at - 1], keys[at])
        keys, real = longer, both


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap may hold each key; never False for one that it holds."""
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def _part_of_bitmap(table: pa.Table) -> pa.Table:
    keys = table.column("key").to_numpy().view(np.uint64)
    bits = np.zeros(1 << PART_BITS, dtype=bool)
    bits[keys >> np.uint64(64 - FILTER_BITS) & np.uint64((1 << PART_BITS) - 1)] = True
    return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """One bit for the leading bits of each key."""
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    size = 1 << (PART_BITS - 3)
    part = F.shiftrightunsigned("key", 64 - FILTER_BITS + PART_BITS).cast("int").alias("part")
    for row in keys.select("key", part).groupBy("part").applyInArrow(_part_of_bitmap, "part int, bits binary").toLocalIterator():
        out[row.part * size : (row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def summed_runs(context: np.ndarray, shorter: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, context, shorter part, total count) of the distinct runs, by key."""
    keys = joined(context, shorter)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    total = np.add.reduceat(counts[order], opens) if len(keys) else counts
    return keys[opens], context[order][opens], shorter[order][opens], total


def _word_counter(n_buckets: int):
    """Counts of all words and end marks, merged per task."""

    def count(batches):
        held = []
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), SLICE_BYTES):
                words = Words(data, offsets)
                keys = np.append(words.hashes(), np.full(len(words.counts), END_WORD, dtype=np.uint64))
                held.append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in held[1:]) > MERGE_AT:
                    held = [summed(*map(np.concatenate, zip(*held, strict=True)))]
        if held:
            keys, counts = summed(*map(np.concatenate, zip(*held, strict=True)))
            yield dealt(n_buckets, keys, {"keys": keys, "counts": counts.astype(np.int64)})

    return count


def _run_counter(n_buckets: int, length: int, held: np.ndarray):
    """Counts of the runs of one length whose parts may be in the tree, merged while they fit in memory."""

    def packed(found):
        keys, context, shorter, counts = summed_runs(*map(np.concatenate, zip(*found, strict=True)))
        return dealt(n_buckets, keys, {"contexts": context, "shorter": shorter, "counts": counts})

    def count(batches):
        found = []
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), SLICE_BYTES):
                *_, (context, shorter, _) = islice(longer_runs(*tokens(Words(data, offsets)), held), length - 1)
                found.append(summed_runs(context, shorter, np.ones(len(context), np.int64))[1:])
                if sum(len(x[0]) for x in found) > MERGE_AT:
                    yield packed(found)
                    found = []
        if found:
            yield packed(found)

    return count


def dealt(n_buckets: int, keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row of packed arrays for each bucket that has keys."""
    order, bounds = split_by_bucket(word_bucket(keys, n_buckets), n_buckets)
    full = np.flatnonzero(np.diff(bounds)).tolist()
    arrays = [pa.array([x[order[bounds[b] : bounds[b + 1]]].tobytes() for b in full], pa.binary()) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *arrays], names=["bucket", *columns])


def unpacked(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(column)])


def _merge_words(table: pa.Table) -> pa.Table:
    keys, counts = summed(unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.int64))
    return pa.table({"key": pa.array(keys.view(np.int64)), "count": pa.array(counts, pa.int64())})


def _merge_runs(table: pa.Table) -> pa.Table:
    *keys, counts = summed_runs(*(unpacked(table, c, t) for c, t in (("contexts", np.uint64), ("shorter", np.uint64), ("counts", np.int64))))
    common = counts >= LEAST_COUNT
    return pa.table([*(pa.array(x[common].view(np.int64)) for x in keys), pa.array(counts[common], pa.int64())], names=["key", "context", "shorter", "count"])


def grow_tree(texts: DataFrame, words: DataFrame, n_tokens: int, n_buckets: int) -> tuple[DataFrame, DataFrame]:
    """(key, value, count) of the single words that serve as contexts, and of all longer runs with a value.

    One pass over the texts per level.  A run's value is what it adds to the logarithm of
    the chance of its last word, and as a context to that of the word after it.
    """
    level = words.where(F.col("count") >= LEAST_COUNT).select("key", "count", ((F.col("count") - DISCOUNT) / max(n_tokens, 1)).alias("chance"))
    held = bitmap_of(level)
    values = []
    for length in range(2, DEPTH + 2):
        packed = texts.mapInArrow(_run_counter(n_buckets, length, held), "bucket int, contexts binary, shorter binary, counts binary")
        runs = by_bucket(packed, _merge_runs, "key long, context long, shorter long, count long")
        runs = runs.join(level.select(F.col("key").alias("shorter"), F.col("chance").alias("inherited")), "shorter")
        runs = runs.join(level.select(F.col("key").alias("context"), F.col("count").alias("total")), "context")
        runs = materialize(runs.select("key", "context", "count", "total", "inherited", ((F.col("count") - DISCOUNT) / F.col("total")).alias("chance")), "runs")
        contexts = runs.groupBy("context").agg(
            F.max("total").alias("total"),
            F.count(F.lit(1)).alias("kinds"),
            F.greatest(1 - F.sum("chance"), F.lit(1e-9)).alias("left"),
            F.greatest(1 - F.sum("inherited"), F.lit(1e-9)).alias("parent_left"),
            F.sum(F.expr("count * ln(chance / inherited)")).alias("gain"),
        )
        contexts = contexts.where("gain + left * total * ln(left / parent_left) > 0.5 * kinds * ln(greatest(total, 2))")
        contexts = materialize(contexts.select("context", "total", F.expr("log10(left / parent_left)").alias("rest")), "contexts")
        runs = runs.join(contexts.select("context", "rest"), "context", "left")
        values.append(contexts.select(F.col("context").alias("key"), F.col("rest").alias("value"), F.col("total").alias("count")))
        values.append(runs.where("rest IS NOT NULL").select("key", F.expr("log10(chance / inherited) - rest").alias("value"), "count"))
        level = materialize(runs.select("key", "count", F.expr("if(rest IS NULL, inherited, chance)").alias("chance")), "level")
        if length <= DEPTH:
            held |= bitmap_of(level)
    longer = reduce(DataFrame.unionAll, values[1:]).groupBy("key").agg(F.sum("value").alias("value"), F.max("count").alias("count"))
    return values[0], materialize(longer, "values")


def _scorer(common: tuple[np.ndarray, ...], runs: tuple[np.ndarray, np.ndarray], n_tokens: int, n_words: int):
    """Scores up to what the words and runs outside the common tables add.

    These words count as unknown here; ``_look_up`` corrects those that have a count.
    """

    def score(batches):
        table, run_table = (HashTable(x[0], np.arange(len(x[0]))) for x in (common, runs))
        base = np.append(np.log10(common[1] + 1.0), 0.0)
        own = np.append(np.log10((common[1] - DISCOUNT) / max(n_tokens, 1)), unknown_chance(n_tokens, n_words))
        after, value = np.append(common[2], 0.0), np.append(runs[1], 0.0)
        for batch in batches:
            rows = []
            for _, _, data, offsets in slices(batch.column(batch.num_columns - 1), SLICE_BYTES):
                hashes, starts = tokens(Words(data, offsets))
                word = table.index(hashes)
                ends = np.append(starts[1:], len(hashes)) - 1
                values = own[word] + after[word]
                values[starts], values[ends] = after[word[starts]], own[word[ends]]
                for context, shorter, at in longer_runs(hashes, starts):
                    values[at] += value[run_table.index(joined(context, shorter))]
                word[starts] = -1
                counts = np.diff(np.append(starts, len(hashes))) - 1
                rows.append((counts, *(np.add.reduceat(x, starts) for x in ((word >= 0).astype(np.int64), base[word], values))))
            parts = [np.concatenate(x) for x in zip(*rows, strict=True)] if rows else [np.zeros(0)] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(x, k) for x, k in zip(parts, kinds, strict=True))],
                names=[*batch.schema.names[:-1], "n_tokens", "known", "logs", "score"],
            )

    return score


def unknown_chance(n_tokens: int, n_words: int) -> float:
    """log10 chance of the class of unknown words: what all words' counts were discounted by."""
    return float(np.log10(DISCOUNT * n_words / n_tokens)) if n_tokens else 0.0


def _rare_parts(n_buckets: int, common: np.ndarray, runs: np.ndarray, valued: np.ndarray):
    """Occurrences of the words and runs outside the common tables, dealt to the buckets that hold their values."""

    def deal(batches):
        table, run_table = (HashTable(x, np.zeros(len(x), np.int64)) for x in (common, runs))
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for lo, hi, data, offsets in slices(batch.column(1), SLICE_BYTES):
                for a in range(0, hi - lo, 1 << 16):
                    b = min(a + (1 << 16), hi - lo)
                    words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    hashes, starts = tokens(words)
                    owners = np.repeat(np.arange(b - a), words.counts + 2)
                    rare = ~table.get(hashes)[0]
                    asked = [(hashes[rare], owners[rare])]
                    for context, shorter, at in longer_runs(hashes, starts):
                        run = joined(context, shorter)
                        likely = marked(valued, run)
                        run, at = run[likely], at[likely]
                        rare = ~run_table.get(run)[0]
                        asked.append((run[rare], owners[at[rare]]))
                    hashes, owner = map(np.concatenate, zip(*asked, strict=True))
                    order, bounds = split_by_bucket(word_bucket(hashes, n_buckets), n_buckets)
                    hashes, owner = hashes[order], owner[order]
                    group = int(np.bitwise_xor.reduce(mix(keys[lo + a : lo + b])).view(np.int64))  # names these texts
                    rows = []
                    for k in np.flatnonzero(np.diff(bounds)).tolist():
                        used, short = np.unique(owner[bounds[k] : bounds[k + 1]], return_inverse=True)
                        rows.append((k, group, hashes[bounds[k] : bounds[k + 1]].tobytes(), short.astype(np.uint16).tobytes(), keys[lo + a + used].tobytes()))
                    if rows:
                        k, group, *parts = zip(*rows, strict=True)
                        columns = [pa.array(k, pa.int32()), pa.array(group, pa.int64()), *(pa.array(x, pa.binary()) for x in parts)]
                        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "texts_of", "words", "owners", "texts"])

    return deal


SUMS = ("known", "logs", "gain")


def _look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
    """For each packed row, sums over its texts' words and runs outside the common tables that have a value after all."""
    rows = []
    if asked.num_rows and held.num_rows:
        keys = held.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], [held.column(c).to_numpy()[order] for c in SUMS]
        for group, *packed in zip(*(asked.column(c).to_pylist() for c in ("texts_of", "words", "owners", "texts")), strict=True):
            words, owners, texts = (np.frombuffer(x, t) for x, t in zip(packed, (np.uint64, np.uint16, np.int64), strict=True))
            at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
            hit = keys[at] == words
            used, back = np.unique(owners[hit], return_inverse=True)
            if len(used):
                rows.append((group, texts[used].tobytes(), *(np.bincount(back, weights=v[at[hit]]).tobytes() for v in values)))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["texts_of", "texts", *SUMS])


def _add_up(found: pa.Table) -> pa.Table:
    """One row for each text of a group, from the packed sums of all buckets."""
    texts, back = np.unique(unpacked(found, "texts", np.int64), return_inverse=True)
    return pa.table({"text_key": texts, **{c: np.bincount(back, weights=unpacked(found, c, np.float64), minlength=len(texts)) for c in SUMS}})


def language_model_scores(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``learn`` selects the rows to learn from.  Tokens are the words and one end per
    text; NULL text is only an end.  ``base_score`` is the add-one word model's
    log10 probability of the text, ``score`` the suffix tree's; in both, all words
    that were not learned are one class.
    """
    spark = docs.sparkSession
    n = bucket_count(spark, 1)
    texts = docs.where(learn).select(text_column)
    words = texts.mapInArrow(_word_counter(n), "bucket int, keys binary, counts binary")
    words = materialize(by_bucket(words, _merge_words, "key long, count long"), "words")
    size, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    contexts, runs = grow_tree(texts, words, size, n)
    words = materialize(words.join(contexts.select("key", "value"), "key", "left").na.fill(0.0, ["value"]), "words")
    common = words.orderBy(F.desc(F.col("key") == END_WORD), F.desc("count"), "key").limit(COMMON).toPandas()
    common = (common["key"].to_numpy().view(np.uint64), common["count"].to_numpy(), common["value"].to_numpy())
    common_runs = runs.orderBy(F.desc("count"), "key").limit(COMMON).select("key", "value").toPandas()
    common_runs = (common_runs["key"].to_numpy().astype(np.int64).view(np.uint64), common_runs["value"].to_numpy())

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("text_key"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(
        _scorer(common, common_runs, size, kinds), f"id {dict(docs.dtypes)[id_column]}, text_key long, n_tokens long, known long, logs double, score double"
    )
    asked = rows.select("text_key", "text").mapInArrow(_rare_parts(n, common[0], common_runs[0], bitmap_of(runs)), "bucket int, texts_of long, words binary, owners binary, texts binary")
    bucket = F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * n, 32).cast("int").alias("bucket")
    gain = F.log10((F.col("count") - DISCOUNT) / max(size, 1)) - unknown_chance(size, kinds) + F.col("value")
    held = words.select("key", F.lit(1.0).alias("known"), F.log10(F.col("count") + 1.0).alias("logs"), gain.alias("gain"))
    held = held.unionAll(runs.select("key", F.lit(0.0), F.lit(0.0), "value")).select(bucket, "*")
    rare = asked.groupBy("bucket").cogroup(held.groupBy("bucket"))
    rare = rare.applyInArrow(_look_up, "texts_of long, texts binary, known binary, logs binary, gain binary")
    rare = rare.groupBy("texts_of").applyInArrow(_add_up, "text_key long, known double, logs double, gain double")
    rare = rare.groupBy("text_key").agg(F.sum("known").cast("long").alias("more_known"), F.sum("logs").alias("more_logs"), F.sum("gain").alias("gain"))
    copies = F.count(F.lit(1)).over(W.partitionBy("text_key"))  # equal rows have added up their rare words
    scored = scored.withColumn("copies", copies).join(rare, "text_key", "left").na.fill(0, ["more_known", "more_logs", "gain"])
    return scored.select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("known") + F.expr("more_known div copies")).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") / F.col("copies") - F.col("n_tokens") * float(np.log10(size + kinds + 1))).alias("base_score"),
        (F.col("score") + F.col("gain") / F.col("copies")).alias("score"),
    )
