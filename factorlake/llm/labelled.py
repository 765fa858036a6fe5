"""What the trained classifiers share: the split of labelled rows and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a row is kept from training: crc32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id") -> DataFrame:
    """(id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    The rows are those with the lowest hashed ids, so the sample is the same on
    every run.  Ids with a NULL or contradictory label are left out.
    """
    agreed = labels.groupBy(id_column).agg(F.min(label).alias("label"), F.max(label).alias("other"))
    agreed = agreed.where(~held_out(id_column) & (F.col("label") == F.col("other"))).select(id_column, "label")
    chosen = agreed.orderBy(F.xxhash64(id_column), id_column).limit(rows)
    return docs.select(id_column, "text").join(chosen, id_column).select(F.col(id_column).alias("id"), "text", "label")
