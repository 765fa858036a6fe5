"""Packing documents into training sequences by best fit under conflicts.

A bin holds at most one document of a source and one of a duplicate cluster, so
no sequence repeats itself.  Documents are dealt at random into groups of
bounded size; within a group they are placed largest first, each into the
fullest bin that has room and no conflict.  Bins carry bitmaps of their sources
and clusters; the search walks up from the tightest fit until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 8192


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin number of each item; an item of full capacity gets a bin of its own."""
    source_bit = {x: 1 << i for i, x in enumerate(dict.fromkeys(sources))}
    cluster_bit = {x: 1 << i for i, x in enumerate(dict.fromkeys(clusters))}
    open_bins: list[tuple[int, int]] = []  # (room left, bin), ascending
    held_sources: list[int] = []
    held_clusters: list[int] = []
    out = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        source, cluster = source_bit[sources[item]], cluster_bit[clusters[item]]
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins):
            room, chosen = open_bins[at]
            if not (held_sources[chosen] & source or held_clusters[chosen] & cluster):
                del open_bins[at]
                break
            at += 1
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        if room > size:
            insort(open_bins, (room - size, chosen))
        out[item] = chosen
    return out


def _packer(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_pylist() for c in ("size", "source", "cluster")}
        bins = best_fit(columns["size"], columns["source"], columns["cluster"], capacity)
        first = table.column("part")[0].as_py() << 32
        return table.drop_columns(["part"]).append_column("bin_id", pa.array([first + b for b in bins], pa.int64()))

    return pack


def packed(
    docs: DataFrame,
    capacity: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    clusters: DataFrame | None = None,
) -> DataFrame:
    """(id, piece, start, size, source, cluster, bin_id): where every byte of ``docs`` goes.

    Sizes are UTF-8 bytes.  A text longer than ``capacity`` is cut into full
    pieces, which fill bins of their own, and a rest.  NULL text counts as empty
    and still gets a place; a NULL source is a source of its own.  ``clusters``
    (id, cluster) marks copies, with one row for each id; texts without a cluster
    there are copies when they have the same words, whatever their case.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text_column, F.lit(""))), r"\s+", " "))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(source_column).alias("source"),
        F.xxhash64(words).alias("cluster"),
    )
    total = rows.agg(F.sum(F.expr(f"1 + greatest(0L, (n_bytes - 1) div {capacity})"))).first()[0] or 0
    if clusters is not None:
        given = clusters.toDF("id", "given")
        rows = rows.join(given, "id", "left").withColumn("cluster", F.coalesce("given", "cluster")).drop("given")
    pieces = rows.withColumn("piece", F.explode(F.expr(f"sequence(0L, greatest(0L, (n_bytes - 1) div {capacity}))")))
    pieces = pieces.select(
        "id",
        "piece",
        (F.col("piece") * capacity).alias("start"),
        F.least(F.lit(capacity), F.col("n_bytes") - F.col("piece") * capacity).alias("size"),
        "source",
        "cluster",
    )
    parts = -(-total // GROUP_ROWS) or 1
    part = F.pmod(F.xxhash64("id", "piece", "size"), F.lit(parts)).alias("part")
    schema = f"id {dict(docs.dtypes)[id_column]}, piece long, start long, size long, source string, cluster long, bin_id long"
    return pieces.select("*", part).groupBy("part").applyInArrow(_packer(capacity), schema).withColumnRenamed("id", id_column)
