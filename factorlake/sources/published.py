"""Report tables of whole runs, published together.

A run writes its tables into a folder of its own and is complete once a marker lies
beside them.  Creating one file is atomic, so readers, who take the newest marked run,
find either all of its tables or all of the run before.  Published runs are never
written again and stay readable.  They are numbered from 1; runs that stopped don't count.

    <root>/<attempt>/<table>/     Parquet
    <root>/<attempt>/_COMPLETE    marker
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from factorlake.session import STORED
from factorlake.sources.tables import child_names, mark_done, path_exists

MARKER = "_COMPLETE"


def _attempts(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name) for name in child_names(spark, root) if name.isdigit())


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of the completed runs, oldest first."""
    folders = [os.path.join(root, str(n)) for n in _attempts(spark, root)]
    return [f for f in folders if path_exists(spark, os.path.join(f, MARKER))]


def publish(spark: SparkSession, root: str, tables: Iterable[tuple[str, DataFrame]]) -> None:
    """Write all tables, then publish them as one run.

    An error before the end, from making the tables or from writing them, leaves readers
    where they were.  One run at a time may publish into ``root``.
    """
    folder = os.path.join(root, str(max(_attempts(spark, root), default=0) + 1))
    for name, df in tables:
        df.write.options(**STORED).parquet(os.path.join(folder, name))
    mark_done(spark, os.path.join(folder, MARKER))


def read_published(spark: SparkSession, root: str, table: str, run: int | None = None) -> DataFrame:
    """A table as run number ``run`` published it, by default the newest one."""
    complete = published_runs(spark, root)
    if not 1 <= (len(complete) if run is None else run) <= len(complete):
        raise LookupError(f"{root} has {len(complete)} published runs")
    return spark.read.parquet(os.path.join(complete[-1 if run is None else run - 1], table))
