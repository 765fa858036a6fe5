"""Toxicity scores: logistic regression over hashed words, stems, word pairs and skip-grams.

The weights are learned by FTRL-proximal, with a learning rate per feature and L1
regularisation that keeps most of them at exactly zero.  What is left is a small
sorted table, sent to the tasks that score all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.labelled import held_out, training_sample
from factorlake.llm.textarrays import Words, mix, running_hash, slices, span_hash

FEATURE_BITS = 22
STEM_BYTES = (4, 5)  # word beginnings, which inflected and compound forms share
SAMPLE_ROWS = 16_000  # labelled documents learned from, at most


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, hashed feature) of all words, stems, word pairs and pairs around one word."""
    words = Words(data, offsets)
    running = running_hash(words.data)
    whole = span_hash(running, words.starts, words.ends)
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    kinds, owners = [whole], [doc]
    for i, size in enumerate(STEM_BYTES):
        kinds.append(span_hash(running, words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(i + 1))
        owners.append(doc)
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        kinds.append((whole[:-gap] * np.uint64(2 * gap + 1) + whole[gap:])[same])
        owners.append(doc[gap:][same])
    return np.concatenate(owners), (mix(np.concatenate(kinds)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's features once, in order."""
    keys = np.unique((owner.astype(np.int64) << FEATURE_BITS) | feature)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _sample_features(batches):
    for batch in batches:
        for lo, hi, data, offsets in slices(batch.column(1)):
            owner, feature = distinct(*features(data, offsets))
            cuts = np.searchsorted(owner, np.arange(hi - lo + 1))
            rows = [feature[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(hi - lo), pa.int32()), batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array(rows, pa.binary())],
                names=["model", "id", "label", "features"],
            )


class Ftrl:
    """FTRL-proximal over binary features."""

    def __init__(self, size: int, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: float) -> None:
        at = np.append(at, len(self.z) - 1)  # the last coordinate is the bias
        w, n = self.weights(at), self.n[at]
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope


def _trainer(passes: int):
    def train(table: pa.Table) -> pa.Table:
        order = np.argsort(mix(table.column("id").to_numpy().astype(np.uint64)), kind="stable").tolist()
        labels, rows = table.column("label").to_pylist(), table.column("features").combine_chunks()
        model = Ftrl((1 << FEATURE_BITS) + 1)
        for _ in range(passes):
            for i in order:
                model.learn(np.frombuffer(rows[i].as_buffer(), np.uint32).astype(np.int64), labels[i])
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        return pa.table({"feature": pa.array(kept, pa.int64()), "weight": pa.array(weights[kept], pa.float64())})

    return train


def learned_weights(sample: DataFrame, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Features with a non-zero weight and their weights; the bias is feature 2**FEATURE_BITS.

    ``sample`` (id, text, label) is bounded by its caller, so one task can learn it.
    """
    rows = sample.mapInArrow(_sample_features, "model int, id long, label int, features binary")
    found = rows.groupBy("model").applyInArrow(_trainer(passes), "feature long, weight double").toPandas()
    order = np.argsort(found["feature"].to_numpy())
    return found["feature"].to_numpy()[order], found["weight"].to_numpy()[order]


def _scorer(feature_ids: np.ndarray, weights: np.ndarray):
    def score(batches):
        table = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
        table[feature_ids] = weights
        for batch in batches:
            scores = []
            for lo, hi, data, offsets in slices(batch.column(2)):
                owner, feature = features(data, offsets)
                telling = table[feature] != 0
                owner, feature = distinct(owner[telling], feature[telling])
                total = np.bincount(owner, weights=table[feature], minlength=hi - lo) + table[-1]
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score, pa.float64())], names=["id", "held_out", "score"])

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id") -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``docs``.

    Learns ``labels.toxic`` from at most ``sample_rows`` documents outside the
    held-out fold.  Empty and NULL texts get the bias as their score; without
    any labelled row every score is 0.5.
    """
    found = learned_weights(training_sample(docs, labels, "toxic", sample_rows, id_column))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), held_out(id_column).alias("held_out"), "text")
    scores = rows.mapInArrow(_scorer(*found), "id long, held_out boolean, score double")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("id", id_column)
