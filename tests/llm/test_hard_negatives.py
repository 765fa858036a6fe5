"""Hard-negative mining against a brute-force version, on made-up vectors with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.llm import hard_negatives as mining
from factorlake.llm.hard_negatives import hard_negatives, strassen


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 65), (70, 129, 90), (200, 37, 140)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(shape[0])
    m, k, n = shape
    a, b = rng.integers(-(2**26), 2**26, (m, k)), rng.integers(-(2**26), 2**26, (k, n))
    assert (strassen(a, b) == a.astype(object) @ b.astype(object)).all()


def brute_force(rows, anchors, k=5, low=80):
    least = {}
    for i, vector, label in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        least[i] = min(least.get(i, row), row)
    out = []
    for a in filter(anchors, least):
        score = {i: sum(x * y for x, y in zip(least[a][1], w, strict=False)) for i, (_, w) in least.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if least[i][0] == least[a][0]][:k]:
            near = [i for i in ranked if least[i][0] != least[a][0] and low * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_in_tile", [7, 4096])
def test_equals_brute_force(spark, monkeypatch, rows_in_tile):
    monkeypatch.setattr(mining, "ANCHORS", rows_in_tile)
    monkeypatch.setattr(mining, "CANDIDATES", 3 * rows_in_tile)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0.3, 0.4, (150, 9)).round(1)
    rows = [(i, v.tolist(), int(i % 3 if i % 2 else 0)) for i, v in enumerate(vectors)]
    rows += [(200, [0.5] * 4, 1), (201, [], 1), (202, [9.0] * 12, 0), (203, [1.0, None], 0), (205, [float("nan")] * 9, 1), (210, [float("inf")] * 9, 1)]
    rows += [(215, None, 1), (220, [0.1] * 9, None), (None, [0.4] * 9, 1), (10, [0.2] * 9, 2), (225, [-0.5] * 9, 7), (230, [0.0] * 9, 8), (235, [0.0] * 9, 8)]
    rows += rows[20:24]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, id string, part int")
    got = hard_negatives(vectors, F.expr("vec_id % 5 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).collect() == []
