"""Finding benchmark items inside documents, allowing for small edits.

Both sides are lower-cased with runs of white space made one blank.  An item of
n characters may occur with up to ``error_rate * n`` insertions, deletions and
replacements.  Cut into one piece more than that budget, it must keep at
least one piece unharmed (the pigeonhole principle), so an automaton over all
pieces finds every candidate place, and Myers' bit-parallel edit distance
decides there.  Items under 24 characters must occur unchanged and as whole words,
since an edited or embedded short phrase is no evidence.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000  # characters of benchmark text searched for at once
MIN_CHARS = 24  # shorter items must occur exactly, between word boundaries


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_distance(pattern_bits: dict[str, int], length: int, text: str) -> int:
    """Smallest edit distance between the pattern and any substring of ``text``."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best = length
    for char in text:
        equal = pattern_bits.get(char, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(across | plus) & full
        down = plus & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        steep = equal | minus
        plus = down | ~(steep | up) & full
        minus = up & steep
        best = min(best, score)
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word runs on across either end of ``text[start:end]``."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class ItemFinder:
    """Searches texts for a bounded block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = items
        self.budget = [int(error_rate * len(text)) if len(text) >= MIN_CHARS else 0 for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            cuts = [len(text) * j // (self.budget[i] + 1) for j in range(self.budget[i] + 2)]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[lo:hi], []).append((i, hi))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()
        self.bits: dict[int, dict[str, int]] = {}

    def pattern_bits(self, i: int) -> dict[str, int]:
        if i not in self.bits:
            masks: dict[str, int] = {}
            for at, char in enumerate(self.items[i][1]):
                masks[char] = masks.get(char, 0) | 1 << at
            self.bits[i] = masks
        return self.bits[i]

    def search(self, text: str) -> dict[int, int]:
        """Smallest distance of every item found in ``text``, by the item's index."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items:
            return found
        for end, places in self.automaton.iter(text):
            for i, cut in places:
                start = end + 1 - cut
                if found.get(i) == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                item, budget = self.items[i][1], self.budget[i]
                if len(item) < MIN_CHARS:
                    if whole_words(text, start, start + len(item)):
                        found[i] = 0
                    continue
                if text.startswith(item, max(start, 0)):
                    found[i] = 0
                    continue
                window = text[max(0, start - budget) : start + len(item) + budget]
                distance = best_distance(self.pattern_bits(i), len(item), window)
                if distance <= budget:
                    found[i] = min(distance, found.get(i, distance))
        return found


def _searcher(items: list[tuple[int, str]], error_rate: float):
    def search(batches):
        finder = ItemFinder(items, error_rate)
        for batch in batches:
            docs, found, distances = [], [], []
            for row, text in enumerate(batch.column(1)):
                for i, distance in finder.search(plain(text.as_py())).items():
                    docs.append(row)
                    found.append(items[i][0])
                    distances.append(distance)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs, pa.int64())), pa.array(found, pa.int64()), pa.array(distances, pa.int32())],
                names=["id", "item_id", "distance"],
            )

    return search


def _blocks(items: DataFrame, item_column: str, item_text: str):
    """The items as plain texts, in blocks of bounded size."""
    items = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text).alias("text")).where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        yield [(i, text) for i, text in ((r.item_id, plain(r.text)) for r in rows) if text]


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.06,
) -> DataFrame:
    """(id, item_id, distance) for every document row and item found in its text.

    The items are searched for in blocks of bounded size, each in one pass over
    the documents.  NULL texts hold nothing and NULL or blank items are not
    searched for; repeated items or rows give repeated results.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    out = None
    for texts in _blocks(items, item_column, item_text):
        hits = docs.mapInArrow(_searcher(texts, error_rate), "id long, item_id long, distance int")
        out = hits if out is None else out.unionAll(hits)
    return out.withColumnRenamed("id", id_column)


def without_test_items(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", error_rate: float = 0.06) -> DataFrame:
    """The rows of ``docs`` whose text holds none of the items, unchanged."""

    def keeper(texts):
        def keep(batches):
            finder = ItemFinder(texts, error_rate)
            for batch in batches:
                column = batch.column(batch.schema.get_field_index(text_column))
                yield batch.filter(pa.array([not finder.search(plain(t.as_py())) for t in column], pa.bool_()))

        return keep

    for texts in _blocks(items, item_column, item_text):
        docs = docs.mapInArrow(keeper(texts), docs.schema)
    return docs
