"""Text quality: random-indexing word vectors, pooled per document, into a small network.

Every word has a fixed sparse random index vector.  A word's context vector is the
sum of the index vectors of its neighbours over all documents, so words used
alike get vectors that point alike.  A document is described by the mean and the
spread of its words' vectors.  A two-layer network learns quality from a bounded
sample, and a temperature fitted on rows it did not train on makes its outputs
probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.labelled import held_out, training_sample
from factorlake.llm.textarrays import Words, mix, slices

WORD_SLOTS = 1 << 14  # words share slots by hash, which bounds the table at every vocabulary size
DIMENSIONS = 32
WINDOW = 2
BLOCKS = 16
SAMPLE_ROWS = 16_000  # labelled documents learned from, at most
TASKS_PER_SUM = 512


def slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, slot) of every word."""
    words = Words(data, offsets)
    slot = (words.hashes() >> np.uint64(50)).astype(np.int64)
    return np.repeat(np.arange(len(words.counts)), words.counts), slot


def index_vectors() -> list[tuple[np.ndarray, np.ndarray]]:
    """Two (dimension, sign) entries per slot: a sparse random vector that needs no storage."""
    out = []
    for seed in (1, 2):
        value = mix(np.arange(WORD_SLOTS, dtype=np.uint64) * np.uint64(4) + np.uint64(seed))
        out.append(((value % np.uint64(DIMENSIONS)).astype(np.int64), np.where(value >> np.uint64(63), 1.0, -1.0)))
    return out


def _context_sums(batches):
    total = np.zeros(WORD_SLOTS * DIMENSIONS)
    index = index_vectors()
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0)):
            doc, slot = slots(data, offsets)
            for gap in range(1, WINDOW + 1):
                same = doc[gap:] == doc[:-gap]
                left, right = slot[:-gap][same], slot[gap:][same]
                for word, neighbour in ((left, right), (right, left)):
                    for dimension, sign in index:
                        total += np.bincount(word * DIMENSIONS + dimension[neighbour], weights=sign[neighbour], minlength=len(total))
    parts = total.astype(np.float32).reshape(BLOCKS, -1)
    task = TaskContext.get().partitionId() // TASKS_PER_SUM
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(BLOCKS), pa.int32()), pa.array([task] * BLOCKS, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
        names=["block", "task", "sums"],
    )


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in table.column("sums"))
    return pa.table({"block": table.column("block").slice(0, 1), "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all word slots, learned from every text; a fixed 2 MB at any input size."""
    sums = docs.select("text").mapInArrow(_context_sums, "block int, task int, sums binary")
    for keys in (["block", "task"], ["block"]):
        sums = sums.groupBy(*keys).applyInArrow(_add_up, "block int, sums binary")
    table = np.zeros((BLOCKS, WORD_SLOTS * DIMENSIONS // BLOCKS), dtype=np.float32)
    for row in sums.collect():
        table[row.block] = np.frombuffer(row.sums, np.float32)
    table = table.reshape(WORD_SLOTS, DIMENSIONS)
    table = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return (table - table.mean(axis=0)).astype(np.float32)


def pooled(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean and spread of each document's word vectors, and the log of its word count."""
    doc, slot = slots(data, offsets)
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    out = np.zeros((len(counts), 2 * DIMENSIONS + 1), dtype=np.float32)
    filled = np.flatnonzero(counts)
    if len(filled):
        own, n = vectors[slot], counts[filled, None]
        starts = (np.cumsum(counts) - counts)[filled]
        mean = np.add.reduceat(own, starts, axis=0) / n
        square = np.add.reduceat(own * own, starts, axis=0) / n
        out[filled, :DIMENSIONS] = mean
        out[filled, DIMENSIONS:-1] = np.sqrt(np.maximum(square - mean * mean, 0))
        out[filled, -1] = np.log1p(counts[filled]) / 10
    return out


def _sample_vectors(vectors: np.ndarray):
    def describe(batches):
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1)):
                rows = pooled(vectors, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["id", "label", "vector"],
                )

    return describe


class Network:
    """One hidden layer and one output, trained by Adam on logistic loss."""

    def __init__(self, inputs: int, hidden: int = 48, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.shift, self.scale = np.zeros(inputs), np.ones(inputs)
        self.layers = [rng.normal(0, inputs**-0.5, (inputs, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum((x - self.shift) / self.scale @ a + b, 0) @ c + d

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -35, 35)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 3e-3, decay: float = 1e-4) -> None:
        self.shift, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.shift) / self.scale
        rng = np.random.default_rng(11)
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        step = 0
        for epoch in range(epochs):
            speed = rate * (1 - epoch / epochs)
            order = rng.permutation(len(x))
            for lo in range(0, len(x), batch):
                step += 1
                rows, target = x[order[lo : lo + batch]], y[order[lo : lo + batch]]
                a, b, c, d = self.layers
                hidden = np.maximum(rows @ a + b, 0)
                slope = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -35, 35))) - target) / len(rows)
                back = np.outer(slope, c) * (hidden > 0)
                slopes = [rows.T @ back + decay * a, back.sum(axis=0), hidden.T @ slope + decay * c, np.array([slope.sum()])]
                for i, g in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    self.layers[i] = self.layers[i] - speed * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature that makes the given rows most probable."""
        logits = self.logits(x)

        def loss(t: float) -> float:
            return float(np.mean(np.logaddexp(0, logits / t) - y * logits / t))

        self.temperature = min(np.geomspace(0.25, 8, 61).tolist(), key=loss)


def train_network(sample: DataFrame, vectors: np.ndarray) -> Network:
    """Fit on four fifths of the bounded sample (id, text, label), calibrate on the rest."""
    rows = sample.mapInArrow(_sample_vectors(vectors), "id long, label int, vector binary").toPandas().sort_values(["id", "vector"])
    network = Network(2 * DIMENSIONS + 1)
    if len(rows):
        x = np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]]).astype(np.float64)
        y = rows["label"].to_numpy().astype(np.float64)
        spare = mix(rows["id"].to_numpy().astype(np.uint64)) % np.uint64(5) == 0
        network.fit(x[~spare] if (~spare).any() else x, y[~spare] if (~spare).any() else y)
        if spare.any():
            network.calibrate(x[spare], y[spare])
    return network


def _scorer(vectors: np.ndarray, network: Network):
    def score(batches):
        for batch in batches:
            scores = [network.probabilities(pooled(vectors, data, offsets)) for _, _, data, offsets in slices(batch.column(batch.num_columns - 1))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*batch.schema.names[:-1], "score"])

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id") -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``docs``.

    Word vectors come from all texts; ``labels.quality`` is learned from at most
    ``sample_rows`` documents outside the held-out fold.  Empty and NULL texts
    are scored as texts without words.  ``predicted`` is 1 from ``threshold`` on.
    """
    vectors = word_vectors(docs)
    network = train_network(training_sample(docs, labels, "quality", sample_rows, id_column), vectors)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), held_out(id_column).alias("held_out"), "text")
    scores = rows.mapInArrow(_scorer(vectors, network), "id long, held_out boolean, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumnRenamed("id", id_column)


def without_poor_texts(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is scored ``threshold`` or more, unchanged."""
    vectors = word_vectors(docs.select(F.col(text_column).alias("text")))
    network = train_network(training_sample(docs, labels, "quality", SAMPLE_ROWS, id_column), vectors)

    def keep(batches):
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_column))
            good = [network.probabilities(pooled(vectors, data, offsets)) >= threshold for _, _, data, offsets in slices(text)]
            yield batch.filter(pa.array(np.concatenate(good))) if good else batch

    return docs.mapInArrow(keep, docs.schema)
