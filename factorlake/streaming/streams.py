"""Structured Streaming jobs over arriving bank lines and commission rows.

Exactly-once output
    Every query checkpoints its progress.  Sinks write each micro-batch to
    ``<sink>/batch_id=<n>`` with replace semantics, so a batch replayed after
    a failure overwrites its own earlier attempt instead of adding rows.

Keyed ingest without order dependence
    Per key, the state keeps the smallest and largest whole row seen so far.
    They are equal exactly when every row of the key is identical, whatever
    the arrival order or batch sizes; once they differ the key stays in
    quarantine.  The update log holds the state of every updated key per
    batch; each run folds the newest snapshot and the batches after it into
    a new snapshot (latest batch per key wins), so reads stay bounded by the
    number of keys plus what arrived since.

Matching against the commission schedule
    Each micro-batch of bank lines is matched against the fixed schedule
    with the same batch code as the daily job (salted join, band as a
    residual), inside ``foreachBatch``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake.functions import memo, money
from factorlake.operators import staging
from factorlake.plans import reconcile
from factorlake.operators.skew import salted_join
from factorlake.sources.tables import path_exists

BATCH = "batch_id"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One feed as a stream, whether it is stored as a file or as a folder of part files.

    Spark takes a plain stream path for a folder; a pattern may match either.
    """
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``<sink>/batch_id=n``, replacing any earlier attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"{BATCH}={batch_id}"))

    return write


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All batches written to a sink; an empty frame before the first batch."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink)


# ------------------------------------------------------------ state logs


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """Path and last batch id of the newest state snapshot under ``root``, if any."""
    snapshots = os.path.join(root, "snapshots")
    if not path_exists(spark, snapshots):
        return None, -1
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(snapshots)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(path)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    if not done:
        return None, -1
    upto = max(done)
    return os.path.join(snapshots, f"upto={upto}"), upto


def current_state(spark: SparkSession, root: str, log_schema: T.StructType, key: list[str], values: list[str]) -> DataFrame:
    """Latest logged values per key, read from the newest snapshot plus the batches after it.

    When new batches exist, the result is written as a new snapshot, so the
    next run reads one row per key plus only what arrived since.
    """
    log = read_sink(spark, os.path.join(root, "state_log"), log_schema)
    snapshot, upto = _latest_snapshot(spark, root)
    fresh = log.where(F.col(BATCH) > upto)
    rows = fresh if snapshot is None else spark.read.parquet(snapshot).unionByName(fresh)
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("_s"), F.max(BATCH).alias(BATCH)
    ).select(*key, *[F.col(f"_s.{v}").alias(v) for v in values], BATCH)
    newest = fresh.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return latest
    target = os.path.join(root, "snapshots", f"upto={newest}")
    latest.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ keyed ingest


def keyed_state(stream: DataFrame, key: list[str]) -> DataFrame:
    """Per key: smallest and largest whole row so far (a streaming aggregate)."""
    others = [c for c in stream.columns if c not in key]
    row = F.struct(*[F.col(c) for c in others])
    return stream.groupBy(*key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def split_state(state: DataFrame, key: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(keyed table, quarantined keys) from the latest state per key."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    good = state.where(~any_null & F.col("lo").eqNullSafe(F.col("hi")))
    table = good.select(*key, "lo.*").select(*columns)
    quarantine = state.where(any_null | ~F.col("lo").eqNullSafe(F.col("hi"))).select(
        *key, F.when(any_null, F.lit("null_key")).otherwise(F.lit("conflicting_rows")).alias("quarantine_reason")
    )
    return table, quarantine


def keyed_ingest(spark: SparkSession, stream: DataFrame, key: list[str], root: str) -> tuple[DataFrame, DataFrame]:
    """Ingest a stream into a keyed table under ``root``; returns (table, quarantine).

    Identical repeats count once; a key with a NULL part or seen on differing
    rows is quarantined, however late the conflicting row arrives.
    """
    log_path = os.path.join(root, "state_log")
    run_until_caught_up(keyed_state(stream, key), batch_writer(log_path), os.path.join(root, "_checkpoint"), "update")
    state_schema = keyed_state(spark.createDataFrame([], stream.schema), key).schema
    log_schema = T.StructType(state_schema.fields + [T.StructField(BATCH, T.LongType())])
    state = current_state(spark, root, log_schema, key, ["lo", "hi"])
    table, quarantine = split_state(state, key, stream.columns)
    table.write.mode("overwrite").parquet(os.path.join(root, "table"))
    quarantine.write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    return spark.read.parquet(os.path.join(root, "table")), spark.read.parquet(os.path.join(root, "quarantine"))


# -------------------------------------------------------------- daily cash


def daily_cash_state(stream: DataFrame) -> DataFrame:
    """Running cash in and out per account, currency and value date."""
    amount = money.to_cents("amount")
    return (
        stream.dropDuplicates()
        .where(F.col("txn_date").isNotNull())
        .withColumn("_amount", amount)
        .groupBy("account_id", F.upper(F.trim("currency")).alias("currency"), "txn_date")
        .agg(
            F.sum(F.when(F.col("_amount") > 0, F.col("_amount"))).alias("_in"),
            F.sum(F.when(F.col("_amount") < 0, F.col("_amount"))).alias("_out"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def daily_cash(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the daily cash stream until caught up; returns the current totals."""
    log_path = os.path.join(root, "state_log")
    state = daily_cash_state(stream)
    run_until_caught_up(state, batch_writer(log_path), os.path.join(root, "_checkpoint"), "update")
    schema = T.StructType(state.schema.fields + [T.StructField(BATCH, T.LongType())])
    key = ["account_id", "currency", "txn_date"]
    latest = current_state(spark, root, schema, key, ["_in", "_out", "lines"])
    deposits = F.coalesce(F.col("_in"), money.zero())
    outflows = F.coalesce(F.col("_out"), money.zero())
    return latest.select(
        *key,
        money.money(deposits).alias("deposits"),
        money.money(outflows).alias("outflows"),
        money.money(deposits + outflows).alias("net"),
        F.col("lines").cast("bigint").alias("lines"),
    )


# ----------------------------------------------------- schedule matching


def deposit_matches_batch(raw_lines: DataFrame, staged_commissions: DataFrame) -> DataFrame:
    """Coded-rule matches of a batch of raw bank lines against the schedule."""
    staged = staging.stage_bank_transactions(raw_lines)
    pairs = reconcile.tolerance_matches(staged_commissions, staged)
    return pairs.select(
        "txn_id",
        "policy_id",
        "commission_due_date",
        F.col("commission_amount").alias("expected_amount"),
        F.col("txn_date").alias("received_date"),
        F.col("amount").alias("received_amount"),
    )


def unmatched_deposits_batch(raw_lines: DataFrame, staged_commissions: DataFrame) -> DataFrame:
    """Raw bank lines of a batch with a positive amount that pair with no receivable."""
    tagged = raw_lines.where(F.col("amount") > 0).select(
        *[F.col(c).alias(f"raw_{c}") for c in raw_lines.columns],
        memo.coded_insurer("description").alias("insurer"),
        memo.coded_policy_number("description").alias("policy_number"),
        money.to_cents("amount").alias("_cents"),
    )
    receivables = staged_commissions.where(F.col("commission_amount") >= 0).select(
        "policy_number", "insurer", "commission_amount"
    )
    band = money.within_tolerance(F.col("s.commission_amount"), F.col("l._cents"))
    unmatched = salted_join(tagged, receivables, reconcile.MATCH_KEYS, condition=band, how="left_anti")
    return unmatched.select(*[F.col(f"raw_{c}").alias(c) for c in raw_lines.columns])


def match_stream(
    spark: SparkSession,
    stream: DataFrame,
    staged_commissions: DataFrame,
    root: str,
    per_batch: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``per_batch(batch, schedule)`` to every micro-batch; returns all output so far."""
    sink = os.path.join(root, "output")
    write = batch_writer(sink)

    def process(batch: DataFrame, batch_id: int) -> None:
        write(per_batch(batch, staged_commissions), batch_id)

    run_until_caught_up(stream, process, os.path.join(root, "_checkpoint"), "append")
    empty_schema = per_batch(spark.createDataFrame([], stream.schema), staged_commissions).schema
    return read_sink(spark, sink, T.StructType(empty_schema.fields + [T.StructField(BATCH, T.LongType())])).drop(BATCH)
