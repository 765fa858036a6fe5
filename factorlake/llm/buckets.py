"""Shuffles of many small values as packed arrays.

A map task groups the values of many documents by bucket and emits one row
of packed arrays per bucket; each reduce task then sees whole buckets and
works on them with numpy.  The number of buckets follows the session's
shuffle partitions, so a bucket's size stays level as data and cluster grow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def bucket_count(spark: SparkSession, per_partition: int = 4) -> int:
    """Buckets to deal values into: a few for each shuffle partition."""
    return per_partition * max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def split_by_bucket(bucket: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts rows by bucket, and the bounds of each bucket in it."""
    kind = np.uint16 if n_buckets <= 1 << 16 else np.uint32
    order = np.argsort(bucket.astype(kind), kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=n_buckets))])


def grouped_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal 64-bit keys together, and where each group starts."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)


def byte_planes(values: np.ndarray) -> bytes:
    """``values`` with all first bytes in front, then all second bytes, and so on.

    Shuffle compression finds nothing in an array of small numbers, but shrinks their
    equal upper bytes once these lie together.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_byte_planes(data, dtype) -> np.ndarray:
    """The array that ``byte_planes`` packed."""
    dtype = np.dtype(dtype)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype).ravel()


def by_bucket(packed: DataFrame, reduce_bucket, schema: str) -> DataFrame:
    """Run ``reduce_bucket`` (Arrow table in, Arrow table out) on every whole bucket."""
    return packed.groupBy("bucket").applyInArrow(reduce_bucket, schema)
