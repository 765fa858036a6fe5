"""Whole runs: validated ingest, the coded full refresh, the documented daily run.

Every run writes into a warehouse root given by the caller:

    <root>/raw|stg|core|marts/<table>      layer tables, replaced per run
    <root>/quarantine/<table>              rows set aside by key validation
    <root>/history/borrowing_base/as_of_date=<date>/   one partition per day
    <root>/history/run_audit/run_key=<key>/            one partition per run
    <root>/exports/<run_key>/<report>/     CSV reports
    <root>/_runs/<run_key>/<step>.done     completed steps of a run

The documented daily run is restartable: each step reads only what earlier
steps wrote, writes with replace semantics, and leaves a marker when done.
A restarted run skips completed steps and rewrites the others, so a stop
after any step ends, after the restart, exactly as one uninterrupted run:
one history partition per date, one export per report, one audit row.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.operators import staging, validation
from factorlake.plans import audit, availability, borrowing_base, documented, exceptions, reconcile
from factorlake.session import materialize
from factorlake.sources import reports as report_io
from factorlake.sources.tables import mark_done, path_exists, read_table, table_path, table_refresh

log = logging.getLogger(__name__)


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


# ----------------------------------------------------------------- ingest


@dataclass
class IngestResult:
    table: DataFrame
    rows_written: int


def validate_feed(df: DataFrame, feed: str) -> DataFrame:
    """All load checks of one feed, before anything is written.

    Columns bind by name (``date`` stands in for ``txn_date``), values must
    convert to the declared types, and the key must be non-NULL and unique.
    Returns the typed frame; raises ``FeedValidationError`` otherwise.
    """
    schema, keys = schemas.FEEDS[feed]
    conformed = validation.conform_columns(df, schema, feed)
    bad = validation.unconvertible_rows(conformed, schema).limit(5).collect()
    if bad:
        raise validation.FeedValidationError(f"{feed}: values do not convert to the declared types, e.g. {bad[:1]}")
    typed = validation.typed_landing(conformed, schema)
    validation.assert_valid_keys(typed, keys, feed)
    return typed


def ingest_feed(df: DataFrame, feed: str, root: str) -> IngestResult:
    """Validated all-or-nothing load of one feed into the raw layer."""
    typed = validate_feed(df, feed)
    rows = table_refresh(typed, root, "raw", feed)
    log.info("wrote %d rows to raw.%s", rows, feed)
    return IngestResult(read_table(df.sparkSession, root, "raw", feed), rows)


# ------------------------------------------------------------ coded run


# Sort order of each report: (column, descending) pairs; NULLs sort last.
REPORT_ORDER = {
    "borrowing_base_summary": [("facility_id", False), ("as_of_date", False)],
    "exceptions": [("exception_type", False), ("policy_id", False), ("commission_due_date", False)],
    "reconciled_collections": [("policy_id", False), ("commission_due_date", False)],
    "run_audit": [("run_id", True)],
    "capped_borrowing_base": [("facility_id", False), ("as_of_date", False)],
    "complete_exceptions": [("exception_type", False), ("policy_id", False), ("commission_due_date", False), ("txn_id", False)],
    "documented_reconciled_collections": [("policy_id", False), ("commission_due_date", False)],
}


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], folder: str, single_files: bool = False) -> DataFrame:
    """Write each report as sorted CSV under ``folder``; one row per report with rows written.

    A report is a folder of part files, or with ``single_files`` one file, ``<report>.csv``.
    """
    rows = []
    for name, df in reports.items():
        order = [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in REPORT_ORDER[name]]
        if single_files:
            written = report_io.csv_file_export(df, os.path.join(folder, f"{name}.csv"), order)
        else:
            written = report_io.csv_export(df, os.path.join(folder, name), order)
        rows.append((name, written))
    return spark.createDataFrame(rows, "report_name string, rows_written bigint")


def full_refresh(
    spark: SparkSession, feeds: dict[str, DataFrame], root: str, as_of: dt.date, run_time: dt.datetime, single_files: bool = False
) -> DataFrame:
    """The coded daily run: validate, load, stage, reconcile, marts, audit, export.

    Returns the audit row.  Reports come last, so whoever finds them finds all tables of the run.

    All three feeds are validated before any layer is overwritten; a failed
    check fails the run with nothing written.  Each layer is written and
    read back, so later steps start from files rather than recomputing.
    """
    typed = {name: validate_feed(feeds[name], name) for name in ("policy_commissions", "bank_transactions", "facilities")}
    for name, df in typed.items():
        table_refresh(df, root, "raw", name)
    raw = {name: read_table(spark, root, "raw", name) for name in typed}
    table_refresh(staging.stage_policy_commissions(raw["policy_commissions"]), root, "stg", "policy_commissions_clean")
    table_refresh(staging.stage_bank_transactions(raw["bank_transactions"]), root, "stg", "bank_transactions_clean")
    table_refresh(staging.stage_facilities(raw["facilities"]), root, "stg", "facilities_clean")
    pc = read_table(spark, root, "stg", "policy_commissions_clean")
    bt = read_table(spark, root, "stg", "bank_transactions_clean")
    fac = read_table(spark, root, "stg", "facilities_clean")
    table_refresh(reconcile.reconciled_collections(pc, bt, as_of), root, "core", "reconciled_collections")
    rc = read_table(spark, root, "core", "reconciled_collections")
    table_refresh(borrowing_base.borrowing_base_summary(pc, rc, fac, as_of), root, "marts", "borrowing_base_summary")
    table_refresh(exceptions.exceptions_report(rc, pc, fac), root, "marts", "exceptions")
    counts = audit.layer_counts(list(raw.values()), [pc, bt, fac], [rc])
    table_refresh(audit.run_audit(counts, run_time), root, "marts", "run_audit")
    export_reports(
        spark,
        {
            "borrowing_base_summary": read_table(spark, root, "marts", "borrowing_base_summary"),
            "exceptions": read_table(spark, root, "marts", "exceptions"),
            "reconciled_collections": rc,
            "run_audit": read_table(spark, root, "marts", "run_audit"),
        },
        os.path.join(root, "exports", run_key(as_of, run_time)),
        single_files,
    )
    return read_table(spark, root, "marts", "run_audit")


# ------------------------------------------------------ documented runs


def run_key(as_of: dt.date, run_time: dt.datetime) -> str:
    return f"{as_of.isoformat()}_{run_time.strftime('%Y%m%dT%H%M%S')}"


def write_history(df: DataFrame, root: str) -> None:
    """Replace the rows of the dates present in ``df``; other dates are kept."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(os.path.join(root, "history", "borrowing_base"))
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "history", "borrowing_base")).select(*schemas.BORROWING_BASE.fieldNames())


def audit_history_path(root: str) -> str:
    return os.path.join(root, "history", "run_audit")


def read_audit_history(spark: SparkSession, root: str) -> DataFrame:
    path = audit_history_path(root)
    if not path_exists(spark, path):
        return audit.empty_audit(spark)
    return spark.read.parquet(path).select(*schemas.RUN_AUDIT.fieldNames())


DAILY_STEPS = ["stage", "match", "exceptions", "history", "publish", "export", "audit"]
# Tables of a run that replace the warehouse's once the run has them all.
PUBLISHED = [
    ("stg", "policy_commissions_documented"),
    ("stg", "bank_transactions_documented"),
    ("stg", "facilities_clean"),
    ("quarantine", "policy_commissions"),
    ("quarantine", "bank_transactions"),
    ("core", "one_to_one_match"),
    ("core", "short_and_over_pay"),
    ("core", "documented_reconciled_collections"),
    ("marts", "complete_exceptions"),
]


def documented_daily_run(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    root: str,
    as_of: dt.date,
    run_time: dt.datetime,
    stop_after: str | None = None,
) -> DataFrame:
    """The documented daily run; returns the capped borrowing base for ``as_of``.

    Steps: stage (with quarantine), match, exceptions, history, publish, export,
    audit.  Completed steps of the same run (same ``as_of`` and
    ``run_time``) are skipped, so calling this again after a failure or a
    ``stop_after`` resumes the run.
    """
    key = run_key(as_of, run_time)
    marker_dir = os.path.join(root, "_runs", key)
    work = os.path.join(marker_dir, "tables")  # runs in progress never see each other's tables

    def step(name: str, body) -> None:
        marker = os.path.join(marker_dir, f"{name}.done")
        if not path_exists(spark, marker):
            body()
            mark_done(spark, marker)
        if stop_after == name:
            raise RunStopped(f"stopped after step {name}")

    def stage() -> None:
        pc = staging.clean_codes(feeds["policy_commissions"])
        bt = staging.parse_memo(feeds["bank_transactions"])
        table_refresh(pc.rows, work, "stg", "policy_commissions_documented")
        table_refresh(pc.quarantine, work, "quarantine", "policy_commissions")
        table_refresh(bt.rows, work, "stg", "bank_transactions_documented")
        table_refresh(bt.quarantine, work, "quarantine", "bank_transactions")
        table_refresh(staging.stage_facilities(feeds["facilities"]), work, "stg", "facilities_clean")

    def staged():
        return (
            read_table(spark, work, "stg", "policy_commissions_documented"),
            read_table(spark, work, "stg", "bank_transactions_documented"),
            read_table(spark, work, "stg", "facilities_clean"),
        )

    def match() -> None:
        clean, lines, _ = staged()
        m = documented.match(clean, lines, as_of)
        table_refresh(m.first, work, "core", "one_to_one_match")
        table_refresh(m.second, work, "core", "short_and_over_pay")

    def matching_result() -> documented.Matching:
        return documented.Matching(
            first=read_table(spark, work, "core", "one_to_one_match"),
            second=read_table(spark, work, "core", "short_and_over_pay"),
        )

    def exceptions_step() -> None:
        clean, lines, fac = staged()
        m = matching_result()
        table_refresh(documented.reconciled_in_context(clean, m, as_of), work, "core", "documented_reconciled_collections")
        core = read_table(spark, work, "core", "documented_reconciled_collections")
        unmatched = documented.unmatched_deposits(lines, m, as_of)
        table_refresh(exceptions.complete_exceptions(core, clean, fac, unmatched, as_of), work, "marts", "complete_exceptions")

    def reconciled() -> DataFrame:
        """The core table as it is published, without the context that later steps read."""
        return read_table(spark, work, "core", "documented_reconciled_collections").select(*schemas.DOCUMENTED_RECONCILED.fieldNames())

    def history() -> None:
        clean, _, fac = staged()
        core = read_table(spark, work, "core", "documented_reconciled_collections")
        conc = borrowing_base.insurer_concentration(borrowing_base.uncollected_eligible(core, clean, fac, as_of), fac)
        write_history(borrowing_base.capped_borrowing_base(conc, fac, as_of), root)

    def export() -> None:
        export_reports(
            spark,
            {
                "capped_borrowing_base": read_history(spark, root).where(F.col("as_of_date") == F.lit(as_of)),
                "complete_exceptions": read_table(spark, work, "marts", "complete_exceptions"),
                "documented_reconciled_collections": reconciled(),
            },
            os.path.join(root, "exports", key),
        )

    def audit_step() -> None:
        clean, lines, fac = staged()
        raw = [feeds["policy_commissions"], feeds["bank_transactions"], feeds["facilities"]]
        core = read_table(spark, work, "core", "documented_reconciled_collections")
        counts = audit.layer_counts(raw, [clean, lines, fac], [core])
        last = 0
        if path_exists(spark, audit_history_path(root)):
            others = spark.read.parquet(audit_history_path(root)).where(F.col("run_key") != key)
            last = others.agg(F.max("run_id")).first()[0] or 0
        row = audit.run_audit(counts, run_time, run_id=int(last) + 1).withColumn("run_key", F.lit(key))
        (
            row.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_key")
            .parquet(audit_history_path(root))
        )

    def publish() -> None:
        for layer, table in PUBLISHED:
            rows = reconciled() if table == "documented_reconciled_collections" else read_table(spark, work, layer, table)
            table_refresh(rows, root, layer, table)

    step("stage", stage)
    step("match", match)
    step("exceptions", exceptions_step)
    step("history", history)
    step("publish", publish)
    step("export", export)
    step("audit", audit_step)
    return read_history(spark, root).where(F.col("as_of_date") == F.lit(as_of))


def daily_borrowing_base(
    spark: SparkSession, feeds: dict[str, DataFrame], root: str, dates: list[dt.date]
) -> DataFrame:
    """Write the capped borrowing base of each date in order, replacing that date's history.

    Deposits are matched once for all dates.
    """
    clean = materialize(staging.clean_codes(feeds["policy_commissions"]).rows, "clean-commissions")
    lines = materialize(staging.parse_memo(feeds["bank_transactions"]).rows, "parsed-bank")
    fac = staging.stage_facilities(feeds["facilities"])
    bases = materialize(availability.borrowing_bases(clean, lines, fac, dates), "bases")
    for as_of in dates:
        write_history(bases.where(F.col("as_of_date") == F.lit(as_of)), root)
    return read_history(spark, root)
