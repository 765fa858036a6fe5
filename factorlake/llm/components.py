"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.session import materialize


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves the neighbours above the node, otherwise those below.
    The smallest neighbour is one aggregated row per node, so a node with very
    many neighbours meets it in a join that Spark can split.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sided = both if larger_only else links
    lowest = sided.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = sided.join(lowest, "a")
    if larger_only:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(lowest.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two long columns, taken as undirected links.  Each pass
    pulls neighbours towards smaller nodes until every node points at the
    smallest of its component; the number of passes grows with the logarithm
    of the longest chain.  Passes are written to the shared folder, so a lost
    executor costs one pass at most.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges = materialize(edges, "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        edges = materialize(_toward_smallest(_toward_smallest(edges, True), False), "links")
