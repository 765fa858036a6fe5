"""Session settings and the shared work folder.

Jobs that must survive the loss of an executor cut long lineages by writing
intermediate tables to the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  The folder is read from the session; only a
local session without one gets a private temporary folder, so tests and
laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution with skew splitting, and
# ANSI casts so an unconvertible value fails instead of turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # keep "first k per group" a filter on both sides of the shuffle for any group size
    "spark.sql.optimizer.windowGroupLimitThreshold": "2147483647",
    # keyed stream state grows with the number of keys; RocksDB keeps it off the JVM heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Rows above which one join or group key is treated as hot and split
# across several tasks; settable per session.
SKEW_ROWS_CONF = "factorlake.skew.rowsPerSplit"
DEFAULT_SKEW_ROWS = 250_000

# Tables are written once and read often, so they are packed tighter than Spark's default.
STORED = {"compression": "zstd"}


def build_session(master: str | None = None, app_name: str = "factorlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def skew_rows(spark: SparkSession) -> int:
    """Row count above which a key is split across tasks."""
    return int(spark.conf.get(SKEW_ROWS_CONF, str(DEFAULT_SKEW_ROWS)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``.  A local-mode session without it gets a
    fresh temporary folder; a cluster session without it is an error, since
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return str(root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="factorlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written
    files, not from the start of the job) and lets several consumers share
    one computation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("overwrite").options(**STORED).parquet(path)
    return spark.read.parquet(path)
