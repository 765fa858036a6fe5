"""Keyed bank table with insert-or-replace deliveries.

The table is stored in hash buckets of the key.  A delivery is validated
(identical repeats count once, ids on differing rows are quarantined), then
only the buckets it touches are rebuilt: their current rows whose key the
delivery carries are replaced, new keys are inserted.  The rebuilt buckets
are first written to a scratch folder, then swapped in with a dynamic
partition overwrite, so a failed merge can simply be run again; merging the
same delivery twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators.validation import Validated, dedupe_and_quarantine
from factorlake.session import scratch_path
from factorlake.sources.tables import path_exists

BUCKET = "key_bucket"
BUCKETS = "key_buckets"  # the table's own bucket count, kept with every row


def _bucketed(df: DataFrame, key: list[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")).withColumn(BUCKETS, F.lit(buckets))


def _write_buckets(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def read_keyed_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _set_aside(checked: Validated, path: str) -> None:
    """Write what a delivery left out beside the table, as ``<path>_quarantine``."""
    checked.quarantine.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}_quarantine")


def load_keyed_table(rows: DataFrame, path: str, key: list[str], buckets: int = 64) -> Validated:
    """Initial load: validate and write the table from scratch."""
    checked = dedupe_and_quarantine(rows, key)
    table = _bucketed(checked.rows, key, buckets).write.mode("overwrite").option("partitionOverwriteMode", "static")
    table.partitionBy(BUCKET).parquet(path)
    _set_aside(checked, path)
    return checked


def merge_delivery(delivery: DataFrame, path: str, key: list[str], buckets: int = 64) -> Validated:
    """Insert or replace the delivery's valid rows by key; returns the validation result.

    ``buckets`` counts only where there is no table yet; an existing one keeps its own.
    """
    spark = delivery.sparkSession
    columns = delivery.columns
    if not path_exists(spark, path):
        return load_keyed_table(delivery, path, key, buckets)
    checked = dedupe_and_quarantine(delivery, key)
    stored = spark.read.parquet(path).select(BUCKETS).first()
    incoming = _bucketed(checked.rows, key, stored[0] if stored else buckets)
    touched = incoming.select(BUCKET).distinct()
    current = spark.read.parquet(path).join(touched, BUCKET, "left_semi")
    kept = current.join(incoming.select(*key), key, "left_anti")
    rebuilt = kept.select(*columns, BUCKETS, BUCKET).unionByName(incoming.select(*columns, BUCKETS, BUCKET))
    staging_path = scratch_path(spark, "merge")
    _write_buckets(rebuilt, staging_path)
    _write_buckets(spark.read.parquet(staging_path), path)
    _set_aside(checked, path)
    return checked

