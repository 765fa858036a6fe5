"""Reading feeds and writing layer tables.

Feeds arrive as one Parquet dataset per table inside a folder
(``<folder>/<table>.parquet``) or as headered CSV files.  Layer tables are
Parquet folders under a warehouse root, ``<root>/<layer>/<table>``, which
keeps each table replaceable on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake import schemas
from factorlake.operators import validation
from factorlake.session import STORED


def feed_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


# Partitions to deal each feed into as it is read; unset, feeds keep their own splits.
FEED_PARTITIONS_CONF = "factorlake.feeds.partitions"


def _landed(spark: SparkSession, folder: str, name: str, typed: bool) -> DataFrame:
    csv = os.path.join(folder, f"{name}.csv")
    if not path_exists(spark, csv) or path_exists(spark, feed_path(folder, name)):
        return spark.read.parquet(feed_path(folder, name))
    schema, _ = schemas.FEEDS[name]
    text = csv_scan(spark, csv)
    return validation.typed_landing(validation.conform_columns(text, schema, name), schema) if typed else text


def read_feed(spark: SparkSession, folder: str, name: str, typed: bool = True) -> DataFrame:
    """One landed feed, read from ``<folder>/<name>.parquet`` or, without that, from the headered ``<name>.csv``.

    CSV columns get their declared types; loads that check the values
    themselves take them as text, with ``typed=False``.
    A feed delivered as one file with one row group is read by one task.  Set
    ``factorlake.feeds.partitions`` to deal such feeds out before they are parsed.
    """
    df = _landed(spark, folder, name, typed)
    partitions = int(spark.conf.get(FEED_PARTITIONS_CONF, "0"))
    return df.repartition(partitions) if partitions else df


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds: (policy_commissions, bank_transactions, facilities); the few facilities stay as read."""
    return (
        read_feed(spark, folder, "policy_commissions"),
        read_feed(spark, folder, "bank_transactions"),
        _landed(spark, folder, "facilities", typed=True),
    )


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV feed with every column as a string.

    Spark would apply an explicit schema by position and ignore the header,
    so columns are read as text, bound by header name later and cast.
    Values keep their quotes, backslashes, line breaks and outer spaces; an
    empty field, quoted or not, is NULL.
    """
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("maxCharsPerColumn", -1)
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
        .csv(path)
    )
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])


def table_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


def read_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, layer, table))


def table_refresh(df: DataFrame, root: str, layer: str, table: str) -> int:
    """Replace a layer table with ``df``; returns the rows written.

    The count comes from an observation on the write itself, so the data is
    computed once.
    """
    from pyspark.sql import Observation

    obs = Observation(f"{layer}.{table}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**STORED).parquet(
        table_path(root, layer, table)
    )
    return int(obs.get["rows"])


def layer_bootstrap(spark: SparkSession, root: str, layers: dict[str, dict[str, T.StructType]] | None = None) -> DataFrame:
    """Create every layer table of this project as an empty typed table.

    Only the listed tables are replaced; anything else under ``root`` is left
    alone.  Returns one row per table with its layer, name and column count.
    """
    layers = layers or schemas.LAYERS
    rows = []
    for layer, tables in layers.items():
        for table, schema in tables.items():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(table_path(root, layer, table))
            rows.append((layer, table, len(schema.fields)))
    return spark.createDataFrame(rows, "layer string, table_name string, columns int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    p, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()
