"""Hard negatives for contrastive training: close vectors of another label.

Vectors become whole numbers and are packed into tiles.  Anchor tiles meet candidate
tiles in tasks of their own, where Strassen's recursion multiplies them exactly.  Two
searches follow each other.  The first meets only tiles of one label and keeps a heap
of the best same-label rows of each anchor, its positives.  Their scores open windows
just below them; the second search meets all tiles and keeps a heap of the best
other-label rows in each window.  Heaps of different tiles merge in any order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from factorlake.llm.exact_search import best
from factorlake.session import materialize

ANCHORS = 1024  # rows of an anchor tile, about
CANDIDATES = 4096  # rows of a candidate tile, about
LEAF = 32  # sides up to this length are multiplied directly
TILE = "part long, tile int, partners int, ids binary, labels binary, weights binary, windows binary"
WHOLE = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices by seven products of half the size, and so on.

    Odd sides are padded with a row or column of zeros.  All steps are additions and
    products of whole numbers modulo 2**64, so the result is exact if it fits.
    """
    m, k, n = a.shape[0], a.shape[1], b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    out = np.zeros((2 * i, 2 * l), dtype=np.int64)
    c11, c12, c21, c22 = out[:i, :l], out[:i, l:], out[i:, :l], out[i:, l:]
    product = strassen(a11 + a22, b11 + b22)
    c11 += product
    c22 += product
    product = strassen(a21 + a22, b11)
    c21 += product
    c22 -= product
    product = strassen(a11, b12 - b22)
    c12 += product
    c22 += product
    product = strassen(a22, b21 - b11)
    c11 += product
    c21 += product
    product = strassen(a11 + a12, b22)
    c11 -= product
    c12 += product
    c22 += strassen(a21 - a11, b11 + b12)
    c11 += strassen(a12 - a22, b21 + b22)
    return out[:m, :n]


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, after one byte that says how many."""
    top = int(np.abs(values).max(initial=0))
    size = 2 if top < 1 << 15 else 4 if top < 1 << 31 else 8
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def _wide(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64).reshape(rows, -1)


def _pack(table: pa.Table) -> pa.Table:
    """One tile from its rows; shorter vectors and window lists are padded."""

    def padded(column: str, fill: int) -> np.ndarray:
        lists = table.column(column).to_pylist()
        out = np.full((len(lists), max(map(len, lists), default=0) or 1), fill, np.int64)
        for row, values in zip(out, lists, strict=True):
            row[: len(values)] = values
        return out

    flat = {c: [table.column(c).to_numpy().astype(np.int64).tobytes()] for c in ("id", "label")}
    return pa.table(
        {
            **{c: table.column(c).slice(0, 1) for c in ("part", "tile", "partners")},
            "ids": flat["id"],
            "labels": flat["label"],
            "weights": [_narrow(padded("weights", 0))],
            "windows": [padded("windows", -1).tobytes()],
        }
    )


def _tiles(rows: DataFrame, counts: DataFrame, tiles: str, partners: str, partner: str) -> DataFrame:
    """Rows packed by ``part`` into its number of ``tiles``, each copied once for every ``partner`` tile that it has to meet."""
    dealt = rows.join(counts, "part").withColumn("tile", F.pmod(F.xxhash64("id"), tiles).cast("int")).withColumn("partners", F.col(partners))
    packed = dealt.select("part", "tile", "partners", "id", "label", "weights", "windows").groupBy("part", "tile").applyInArrow(_pack, TILE)
    return packed.withColumn(partner, F.explode(F.sequence(F.lit(0), F.col("partners") - 1))).drop("partners")


def _scores(anchors: dict, rows: dict) -> tuple[np.ndarray, ...]:
    """Anchor ids and labels, candidate ids and labels, and all their scores."""
    ids, labels, others, other_labels = (np.frombuffer(tile[c], np.int64) for tile in (anchors, rows) for c in ("ids", "labels"))
    a, b = _wide(anchors["weights"], len(ids)), _wide(rows["weights"], len(others))
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    return ids, labels, others, other_labels, strassen(a, np.ascontiguousarray(b.T))


def _heaps(k: int, ratio: tuple[int, int] | None):
    """The k best candidates of each anchor's label, or with ``ratio`` of each of its windows and another label."""

    def run(anchor_tile: pa.Table, row_tile: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        for asking, rows in zip(anchor_tile.to_pylist(), row_tile.to_pylist(), strict=False):  # a tile without rows is missing
            ids, labels, others, other_labels, scores = _scores(asking, rows)
            tops = np.frombuffer(asking["windows"], np.int64).reshape(len(ids), -1)
            for i, anchor in enumerate(ids.tolist()):
                same, mine = other_labels == labels[i], scores[i]
                if ratio is None:
                    pools = [(0, np.flatnonzero(same & (others != anchor)))]
                else:
                    pools = [(p, np.flatnonzero(~same & (mine <= p) & (ratio[1] * mine >= ratio[0] * p))) for p in tops[i][tops[i] >= 0].tolist()]
                for window, pool in pools:
                    at = pool[best(mine[pool], others[pool], k)]
                    found.append((np.full(len(at), anchor), np.full(len(at), window), others[at], mine[at]))
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def _search(anchors: DataFrame, rows: DataFrame, k: int, ratio: tuple[int, int] | None = None) -> DataFrame:
    """(anchor_id, window, id, score, rank): the merged heaps of all pairs of tiles, with ``ratio`` of any labels, else of one."""
    part = F.lit(0).cast("long") if ratio else F.col("label")
    anchors, rows = anchors.withColumn("part", part), rows.withColumn("part", part)
    tiles = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("int")
    counts = anchors.groupBy("part").agg(tiles(ANCHORS).alias("anchor_tiles")).join(rows.groupBy("part").agg(tiles(CANDIDATES).alias("row_tiles")), "part")
    counts = F.broadcast(counts) if ratio else counts  # a single row
    asking = _tiles(anchors, counts, "anchor_tiles", "row_tiles", "row_tile").withColumnRenamed("tile", "anchor_tile")
    held = _tiles(rows, counts, "row_tiles", "anchor_tiles", "anchor_tile").withColumnRenamed("tile", "row_tile")
    pair = ["part", "row_tile", "anchor_tile"]
    heaps = asking.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInArrow(_heaps(k, ratio), "anchor_id long, window long, id long, score long")
    order = W.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    ratio: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` selects.

    A score is the inner product of floor(scale * component).  An anchor's positives are
    its ``positives`` highest-scoring other rows of the same label.  For each, the
    ``negatives`` highest-scoring rows of another label follow whose score is at most the
    positive's and at least ``ratio`` of it; ties go to the smaller id.  A positive
    without such rows gives none.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take no
    part.  Shorter vectors count as filled up with zeros.  Of several rows with one id the
    least (label, vector) counts.  Scores must fit 64 bits.  Other columns are not read.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("embedding"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    weights = F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x AS double)) AS long))")
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL").where(WHOLE).select("id", F.struct("label", weights.alias("weights"), "asks").alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.array().cast("array<bigint>").alias("windows"))
    rows = materialize(rows, "vectors")
    anchors = rows.where("asks")

    close = _search(anchors, rows, positives)
    close = materialize(close.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = close.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("windows"))
    anchors = anchors.drop("windows").join(windows.withColumnRenamed("anchor_id", "id"), "id")
    hard = _search(anchors, rows, negatives, ratio)
    return close.join(hard.withColumnRenamed("window", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
