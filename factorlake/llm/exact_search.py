"""Exact top-k inner products by term-at-a-time accumulation.

Vectors are turned into whole numbers.  Queries and candidates are packed into
blocks of bounded size, and every query block meets every candidate block in a
task of its own.  There each dimension is a posting list: the candidates where
it is not zero.  The query rows that have the dimension scatter their weight
times the postings into dense score arrays.  The k best of each block are
selected by partition, then merged across blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from factorlake.session import materialize

QUERY_BLOCK = 512
ROW_BLOCK = 4096


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, one dimension at a time."""
    scores = np.zeros((len(queries), len(rows)), dtype=np.int64 if _is_wide(queries, rows) else np.int32)
    queries, rows = queries.astype(scores.dtype), rows.astype(scores.dtype)
    for d in range(rows.shape[1]):
        weights, postings = rows[:, d], np.flatnonzero(rows[:, d])
        asking = np.flatnonzero(queries[:, d])
        if 2 * len(postings) > len(rows) and 2 * len(asking) > len(queries):
            scores += queries[:, d, None] * weights[None, :]
        elif len(postings) and len(asking):
            scores[np.ix_(asking, postings)] += queries[asking, d, None] * weights[None, postings]
    return scores


def _is_wide(queries: np.ndarray, rows: np.ndarray) -> bool:
    """Whether some inner product may not fit 32 bits."""
    if not queries.size or not rows.size:
        return False
    return float(np.abs(queries).max()) * float(np.abs(rows).max()) * queries.shape[1] >= 2**31


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k highest scores, ties to the smaller id, in that order."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _pack(table: pa.Table) -> pa.Table:
    ids = table.column("id").to_numpy()
    values = table.column("weights").combine_chunks().flatten().to_numpy().astype(np.int64)
    return pa.table({"block": table.column("block").slice(0, 1), "ids": [ids.tobytes()], "weights": [values.tobytes()]})


def _searcher(k: int):
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                qids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries, rows = (np.frombuffer(row[c], np.int64) for c in ("query_weights", "weights"))
                scores = accumulate(queries.reshape(len(qids), -1), rows.reshape(len(ids), -1))
                out = []
                for i, query in enumerate(qids.tolist()):
                    others = np.flatnonzero(ids != query)
                    at = others[best(scores[i, others], ids[others], k)]
                    out.append((np.full(len(at), query), ids[at], scores[i, at].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for every row that ``is_query`` selects.

    Scores are inner products of floor(scale * component).  Vectors that are NULL
    or hold NULL or non-finite components, and rows with a NULL id, take no part.
    Rows with the query's own id are never its results.  All vectors taking
    part need the same length; exact repeats of a row count once.
    """
    spark = vectors.sparkSession
    sound = "embedding IS NOT NULL AND id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(sound).select("id", "asks", F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x AS double)) AS long))").alias("weights"))
    rows = materialize(rows.distinct(), "vectors")

    def blocks(part: DataFrame, size: int) -> tuple[DataFrame, int]:
        n = -(-part.count() // size) or 1
        dealt = part.select("id", "weights", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block"))
        return dealt.groupBy("block").applyInArrow(_pack, "block int, ids binary, weights binary"), n

    asking, n = blocks(rows.where("asks"), QUERY_BLOCK)
    asking = asking.toDF("query_block", "query_ids", "query_weights")
    held, _ = blocks(rows, ROW_BLOCK)
    held = held.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    pairs = held.join(asking, "query_block").repartition("block", "query_block")
    found = pairs.select("query_ids", "query_weights", "ids", "weights").mapInArrow(_searcher(k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
