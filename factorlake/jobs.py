"""Jobs over a folder of landed feeds.

Each function takes a session and the folder holding
``policy_commissions.parquet``, ``bank_transactions.parquet`` and
``facilities.parquet``, and returns the job's result as a DataFrame.
Business dates are explicit parameters; nothing reads the clock.  The
defaults describe a run on 30 June 2024 at 07:00, a date inside the span
of the sample feeds where both paid and not-yet-due instalments exist.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators import staging
from factorlake import schemas
from factorlake.operators import validation
from factorlake.operators.validation import FeedValidationError
from factorlake.plans import audit, availability, borrowing_base, cash_application, documented, exceptions, forecast, lender, movement, reconcile, reports, runs, suggestions
from factorlake.plans import warehouse as warehouse_jobs
from factorlake.session import materialize, scratch_path
from factorlake.sources import published, tables
from factorlake.sources.jdbc import JdbcTarget, jdbc_scan, replace_together
from factorlake.sources.tables import feed_path, read_feed, read_feeds, read_table, table_refresh
from factorlake.streaming import streams

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_RUN_TIME = dt.datetime(2024, 6, 30, 7, 0)
# Long text columns of the receivables that no report reads.
UNREAD = ["insured_name", "expected_bank_memo"]
# Columns of the bank lines that only lists of whole lines show.
UNREAD_OF_LINES = ["description", "account_id"]


def _published(df: DataFrame, layer: str, table: str, warehouse: str | None) -> DataFrame:
    """Overwrite a layer table with ``df`` and read it back; without a warehouse, in a new folder."""
    root = warehouse or scratch_path(df.sparkSession, "warehouse")
    table_refresh(df, root, layer, table)
    return read_table(df.sparkSession, root, layer, table)


# ------------------------------------------------------------ coded rules


def stage_bank_transactions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Bank lines typed to cents with the coded memo parsing."""
    return _published(staging.stage_bank_transactions(read_feed(spark, folder, "bank_transactions")), "stg", "bank_transactions_clean", warehouse)


def stage_policy_commissions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Receivables with commissions rounded to cents."""
    return _published(staging.stage_policy_commissions(read_feed(spark, folder, "policy_commissions")), "stg", "policy_commissions_clean", warehouse)


def stage_facilities(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Facility terms rounded to their staged types."""
    return _published(staging.stage_facilities(read_feed(spark, folder, "facilities")), "stg", "facilities_clean", warehouse)


def _coded_inputs(spark: SparkSession, folder: str):
    """Staged receivables, bank lines and facilities under the coded rules.

    The two facts are written once to the shared work folder: every coded
    report reads them several times (hot-key detection, the band join, the
    anti join), and parsing memos once per job is cheaper than once per read.
    """
    pc, bt, fac = read_feeds(spark, folder)
    return (
        materialize(staging.stage_policy_commissions(pc).drop(*UNREAD), "stg-commissions"),
        materialize(staging.stage_bank_transactions(bt).drop(*UNREAD_OF_LINES), "stg-bank"),
        staging.stage_facilities(fac),
    )


def reconciled_collections(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Coded many-to-many reconciliation within 2%."""
    pc, bt, _ = _coded_inputs(spark, folder)
    return _published(reconcile.reconciled_collections(pc, bt, as_of), "core", "reconciled_collections", warehouse)


def eligible_receivables(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Eligible receivable rows behind the coded borrowing base."""
    pc, bt, fac = _coded_inputs(spark, folder)
    rc = reconcile.reconciled_collections(pc, bt, as_of)
    return borrowing_base.eligible_receivables(pc, rc, fac)


def borrowing_base_summary(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Coded borrowing base and headroom per facility (the flagship report)."""
    pc, bt, fac = _coded_inputs(spark, folder)
    rc = reconcile.reconciled_collections(pc, bt, as_of)
    return _published(borrowing_base.borrowing_base_summary(pc, rc, fac, as_of), "marts", "borrowing_base_summary", warehouse)


def exceptions_report(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Coded exception report with its repetition per instalment."""
    pc, bt, fac = _coded_inputs(spark, folder)
    rc = reconcile.reconciled_collections(pc, bt, as_of)
    return _published(exceptions.exceptions_report(rc, pc, fac), "marts", "exceptions", warehouse)


def deposit_reuse(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bank lines the coded matching counts more than once."""
    pc, bt, _ = _coded_inputs(spark, folder)
    return reconcile.deposit_reuse(reconcile.reconciled_detail(pc, bt, as_of))


def run_audit(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, run_time: dt.datetime = DEFAULT_RUN_TIME, warehouse: str | None = None
) -> DataFrame:
    """Coded audit row: raw, staged and core row counts."""
    raw_pc, raw_bt, raw_fac = read_feeds(spark, folder)
    pc, bt, fac = staging.stage_policy_commissions(raw_pc), staging.stage_bank_transactions(raw_bt), staging.stage_facilities(raw_fac)
    rc = reconcile.reconciled_collections(pc, bt, as_of)
    counts = audit.layer_counts([raw_pc, raw_bt, raw_fac], [pc, bt, fac], [rc])
    return _published(audit.run_audit(counts, run_time), "marts", "run_audit", warehouse)


# ------------------------------------------------------- documented rules


def parse_memo(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Documented bank staging; conflicting or NULL ids are set aside."""
    root = warehouse or scratch_path(spark, "warehouse")
    staged = staging.parse_memo(read_feed(spark, folder, "bank_transactions"))
    table_refresh(staged.quarantine, root, "quarantine", "bank_transactions")
    return _published(staged.rows, "stg", "bank_transactions_documented", root)


def clean_codes(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Documented receivable staging; conflicting or NULL keys are set aside."""
    root = warehouse or scratch_path(spark, "warehouse")
    staged = staging.clean_codes(read_feed(spark, folder, "policy_commissions"))
    table_refresh(staged.quarantine, root, "quarantine", "policy_commissions")
    return _published(staged.rows, "stg", "policy_commissions_documented", root)


def data_as_of_date(spark: SparkSession, folder: str, today: dt.date | None = None) -> DataFrame:
    """The earlier of today and the latest bank date."""
    return documented.data_as_of_date(read_feed(spark, folder, "bank_transactions"), today or DEFAULT_AS_OF)


def _documented_inputs(spark: SparkSession, folder: str, whole_lines: bool = False):
    """Documented staging of the feeds, facts written once to the shared work folder.

    Bank lines come without memo and account unless ``whole_lines`` is set.
    """
    pc, bt, fac = read_feeds(spark, folder)
    return (
        materialize(staging.clean_codes(pc).rows.drop(*UNREAD), "clean-commissions"),
        materialize(staging.parse_memo(bt).rows.drop(*([] if whole_lines else UNREAD_OF_LINES)), "parsed-bank"),
        staging.stage_facilities(fac),
    )


def graded_candidates(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every receivable-deposit pair that could settle each other, graded."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return documented.graded_candidates(clean, lines, as_of)


def one_to_one_match(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Greedy one-to-one matches inside the 2% band."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return documented.one_to_one_match(documented.match(clean, lines, as_of))


def short_and_over_pay(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Second pass over leftovers, outside the band."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return documented.short_and_over_pay(documented.match(clean, lines, as_of))


def unmatched_deposits(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deposits that settle no receivable under the documented matching."""
    clean, lines, _ = _documented_inputs(spark, folder, whole_lines=True)
    return documented.unmatched_deposits(lines, documented.match(clean, lines, as_of), as_of)


def documented_reconciled_collections(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """One status row per receivable under the documented matching."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return _published(documented.documented_reconciled(clean, documented.match(clean, lines, as_of), as_of), "core", "documented_reconciled_collections", warehouse)


def _documented_core(spark: SparkSession, folder: str, as_of: dt.date):
    clean, lines, fac = _documented_inputs(spark, folder)
    m = documented.match(clean, lines, as_of)
    return clean, lines, fac, m, documented.reconciled_in_context(clean, m, as_of)


def oldest_first_cash_application(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cash that one-to-one matching leaves over, applied to open instalments, oldest first."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return cash_application.oldest_first(clean, lines, documented.first_pass(clean, lines, as_of)[1], as_of)


def unmatched_deposit_suggestions(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The three likeliest unpaid receivables of every unmatched deposit."""
    clean, lines, _, m, core = _documented_core(spark, folder, as_of)
    return suggestions.deposit_suggestions(documented.unmatched_deposits(lines, m, as_of), core, clean)


def cash_forecast(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cash that open receivables will bring per facility and month, from each insurer's payment history."""
    clean, _, _, _, core = _documented_core(spark, folder, as_of)
    return forecast.cash_forecast(materialize(core, "reconciled"), clean, as_of)


def uncollected_eligible(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Uncollected receivables within their facility's cutoff."""
    clean, _, fac, _, core = _documented_core(spark, folder, as_of)
    return borrowing_base.uncollected_eligible(core, clean, fac, as_of)


def insurer_concentration(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Concentration limit applied per facility and insurer."""
    clean, _, fac, _, core = _documented_core(spark, folder, as_of)
    return borrowing_base.insurer_concentration(borrowing_base.uncollected_eligible(core, clean, fac, as_of), fac)


def capped_borrowing_base(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Documented borrowing base from capped eligible receivables, every facility listed."""
    clean, _, fac, _, core = _documented_core(spark, folder, as_of)
    conc = borrowing_base.insurer_concentration(borrowing_base.uncollected_eligible(core, clean, fac, as_of), fac)
    return borrowing_base.capped_borrowing_base(conc, fac, as_of)


def borrowing_base_comparison(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Coded against documented base and headroom per facility."""
    coded = borrowing_base_summary(spark, folder, as_of)
    documented_base = capped_borrowing_base(spark, folder, as_of)
    return borrowing_base.borrowing_base_comparison(coded, documented_base, stage_facilities(spark, folder))


def complete_exceptions(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """One typed row per late, short, over or unpaid receivable and unmatched deposit."""
    clean, lines, fac, m, core = _documented_core(spark, folder, as_of)
    return _published(exceptions.complete_exceptions(core, clean, fac, documented.unmatched_deposits(lines, m, as_of), as_of), "marts", "complete_exceptions", warehouse)


def exception_summary(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Counts and totals of the documented exceptions by type."""
    return exceptions.exception_summary(complete_exceptions(spark, folder, as_of))


# ---------------------------------------------------------------- reports


def receivable_aging(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid receivables by facility, insurer and days-past-due bucket."""
    clean, _, _, _, core = _documented_core(spark, folder, as_of)
    return reports.receivable_aging(core, clean, as_of)


def collections_by_insurer_month(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected against collected commission per insurer and due month."""
    clean, _, _, _, core = _documented_core(spark, folder, as_of)
    return reports.collections_by_insurer_month(core, clean, as_of)


def policy_balance(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Commission due against cash received per policy, without pairing deposits."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return reports.policy_balance(clean, lines, as_of)


def policy_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers shared by several policies."""
    return reports.policy_number_collisions(read_feed(spark, folder, "policy_commissions"))


def days_to_pay_quantiles(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate days-to-pay percentiles per insurer from one-to-one matches."""
    clean, lines, _ = _documented_inputs(spark, folder)
    return reports.days_to_pay_quantiles(documented.match(clean, lines, as_of).first, clean)


def distinct_policies_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paying policies per account and month."""
    return reports.distinct_policies_approx(staging.parse_memo(read_feed(spark, folder, "bank_transactions")).rows)


def facility_terms_check(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities whose terms are missing or out of range."""
    return reports.facility_terms_check(read_feed(spark, folder, "facilities"))


def memo_parse_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines where coded and documented memo parsing disagree."""
    return reports.memo_parse_differences(read_feed(spark, folder, "bank_transactions"))


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the three feeds."""
    return reports.primary_key_check(
        {name: (read_feed(spark, folder, name), keys) for name, (_, keys) in schemas.FEEDS.items()}
    )


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns missing from each feed."""
    return validation.required_columns_report(
        spark, {name: (read_feed(spark, folder, name), schema) for name, (schema, _) in schemas.FEEDS.items()}
    )


# Month ends compared when none are given.
DEFAULT_DATES = [dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 30)]


def eligible_rollforward(spark: SparkSession, folder: str, from_date: dt.date = DEFAULT_DATES[1], to_date: dt.date = DEFAULT_DATES[2]) -> DataFrame:
    """How eligible receivables and the borrowing base of each facility moved between two dates."""
    clean, lines, fac = _documented_inputs(spark, folder)
    settled = materialize(availability.settled_by_date(clean, lines, max(from_date, to_date)), "settled")
    states = []
    for as_of in (from_date, to_date):
        core = availability.settlement_status(clean, settled, as_of)
        uncollected = materialize(borrowing_base.uncollected_eligible(core, clean, fac, as_of), "uncollected")
        base = borrowing_base.capped_borrowing_base(borrowing_base.insurer_concentration(uncollected, fac), fac, as_of)
        states.append((core, uncollected, base))
    (_, opening, before), (core, closing, after) = states
    return movement.eligible_rollforward(opening, closing, core, clean, (before, after), fac, from_date)


def facility_exposure_by_insurer(spark: SparkSession, folder: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Uncollected exposure per facility and insurer against its cap on several dates."""
    clean, lines, fac = _documented_inputs(spark, folder)
    dates = sorted(set(dates or DEFAULT_DATES))
    found = materialize(availability.insurer_concentrations(clean, lines, fac, dates), "concentration")
    return movement.facility_exposure_by_insurer({d: found.where(F.col("as_of_date") == F.lit(d)) for d in dates}, fac)


def monthly_availability(
    spark: SparkSession, folder: str, from_date: dt.date = dt.date(2023, 7, 1), to_date: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Average and lowest daily borrowing base per facility and month, and the days it fell short of the balance drawn."""
    clean, lines, fac = _documented_inputs(spark, folder)
    days = [from_date + dt.timedelta(days=n) for n in range((to_date - from_date).days + 1)]
    return availability.monthly_availability(availability.borrowing_bases(clean, lines, fac, days))


# ------------------------------------------------------- for the lender


def _base_and_concentration(spark: SparkSession, folder: str, as_of: dt.date):
    """Clean receivables, facilities, reconciliation, insurer concentration and capped base of one date."""
    clean, _, fac, _, core = _documented_core(spark, folder, as_of)
    core = materialize(core, "reconciled")
    concentration = materialize(borrowing_base.insurer_concentration(borrowing_base.uncollected_eligible(core, clean, fac, as_of), fac), "concentration")
    return clean, fac, core, concentration, borrowing_base.capped_borrowing_base(concentration, fac, as_of)


def borrowing_base_certificate(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The walk from all receivables of each facility to its borrowing base."""
    clean, fac, core, concentration, base = _base_and_concentration(spark, folder, as_of)
    return lender.borrowing_base_certificate(core, clean, concentration, base, fac, as_of)


def insurer_loss_stress(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Borrowing base and headroom of each facility if one of its insurers stopped paying."""
    _, fac, _, concentration, base = _base_and_concentration(spark, folder, as_of)
    return lender.insurer_loss_stress(concentration, base, fac, as_of)


# ------------------------------------------------------------ whole runs

# Runs of the documented daily job used when none are given: month ends.
DEFAULT_RUNS = [
    (dt.date(2024, 5, 31), dt.datetime(2024, 5, 31, 7, 0)),
    (dt.date(2024, 6, 30), dt.datetime(2024, 6, 30, 7, 0)),
]
# History dates used when none are given; a repeated date is rerun in place.
DEFAULT_HISTORY_DATES = [dt.date(2024, 5, 31), dt.date(2024, 6, 30), dt.date(2024, 5, 31)]


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    pc, bt, fac = read_feeds(spark, folder)
    return {"policy_commissions": pc, "bank_transactions": bt, "facilities": fac}


def _ingest(spark: SparkSession, folder: str, feed: str, warehouse: str | None) -> DataFrame:
    root = warehouse or scratch_path(spark, "warehouse")
    return runs.ingest_feed(read_feed(spark, folder, feed, typed=False), feed, root).table


def ingest_bank_transactions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validated load of the bank feed; fails, writing nothing, on a NULL or repeated txn_id."""
    return _ingest(spark, folder, "bank_transactions", warehouse)


def ingest_policy_commissions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validated load of the receivables feed; fails, writing nothing, on a NULL or repeated key."""
    return _ingest(spark, folder, "policy_commissions", warehouse)


def ingest_facilities(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validated load of the facilities feed."""
    return _ingest(spark, folder, "facilities", warehouse)


def layer_bootstrap(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Create every layer table of the project, empty and typed."""
    return tables.layer_bootstrap(spark, warehouse or scratch_path(spark, "warehouse"))


def full_refresh(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
    single_files: bool = False,
) -> DataFrame:
    """The coded daily run end to end; fails before writing if a feed breaks its key.

    Feeds may be Parquet or headered CSV.  ``single_files`` writes each report as one CSV file.
    """
    feeds = {name: read_feed(spark, folder, name, typed=False) for name in ("policy_commissions", "bank_transactions", "facilities")}
    return runs.full_refresh(spark, feeds, warehouse or scratch_path(spark, "warehouse"), as_of, run_time, single_files)


def export_reports(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
) -> DataFrame:
    """Write the four coded reports as sorted CSV; one row per report with rows written."""
    pc, bt, fac = _coded_inputs(spark, folder)
    raw_pc, raw_bt, raw_fac = read_feeds(spark, folder)
    rc = materialize(reconcile.reconciled_collections(pc, bt, as_of), "core")
    counts = audit.layer_counts([raw_pc, raw_bt, raw_fac], [pc, bt, fac], [rc])
    reports_ = {
        "borrowing_base_summary": borrowing_base.borrowing_base_summary(pc, rc, fac, as_of),
        "exceptions": exceptions.exceptions_report(rc, pc, fac),
        "reconciled_collections": rc,
        "run_audit": audit.run_audit(counts, run_time),
    }
    return runs.export_reports(spark, reports_, out or scratch_path(spark, "exports"))


def documented_daily_run(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """The documented daily run; returns the capped borrowing base for ``as_of``."""
    root = warehouse or scratch_path(spark, "warehouse")
    return runs.documented_daily_run(spark, _feeds(spark, folder), root, as_of, run_time)


def daily_run_restart(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    stop_after: str = "history",
    warehouse: str | None = None,
) -> DataFrame:
    """Stop the documented daily run after ``stop_after``, then restart it to completion."""
    root = warehouse or scratch_path(spark, "warehouse")
    feeds = _feeds(spark, folder)
    try:
        runs.documented_daily_run(spark, feeds, root, as_of, run_time, stop_after=stop_after)
    except runs.RunStopped:
        pass
    return runs.documented_daily_run(spark, feeds, root, as_of, run_time)


def daily_borrowing_base(
    spark: SparkSession, folder: str, dates: list[dt.date] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Dated history of the capped borrowing base; rerunning a date replaces only it."""
    root = warehouse or scratch_path(spark, "warehouse")
    return runs.daily_borrowing_base(spark, _feeds(spark, folder), root, dates or DEFAULT_HISTORY_DATES)


def audit_history(
    spark: SparkSession, folder: str, run_list: list[tuple[dt.date, dt.datetime]] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Audit rows of completed documented daily runs, one per run."""
    root = warehouse or scratch_path(spark, "warehouse")
    feeds = _feeds(spark, folder)
    for as_of, run_time in run_list or DEFAULT_RUNS:
        try:
            runs.documented_daily_run(spark, feeds, root, as_of, run_time)
        except (FeedValidationError, PySparkException) as failure:
            log.error("run %s for %s failed and leaves no audit row: %s", run_time, as_of, failure)
    return runs.read_audit_history(spark, root)


def latest_run(
    spark: SparkSession, folder: str, run_list: list[tuple[dt.date, dt.datetime]] | None = None, warehouse: str | None = None
) -> DataFrame:
    """The most recent audit row after the given runs."""
    return audit.latest_run(audit_history(spark, folder, run_list, warehouse))


def _report_tables(clean: DataFrame, lines: DataFrame, fac: DataFrame, m: documented.Matching, as_of: dt.date):
    """Name and rows of each documented report table of one date."""
    core = materialize(documented.reconciled_in_context(clean, m, as_of), "reconciled")
    yield "documented_reconciled_collections", core.select(*schemas.DOCUMENTED_RECONCILED.fieldNames())
    yield "complete_exceptions", exceptions.complete_exceptions(core, clean, fac, documented.unmatched_deposits(lines, m, as_of), as_of)
    concentration = borrowing_base.insurer_concentration(borrowing_base.uncollected_eligible(core, clean, fac, as_of), fac)
    yield "capped_borrowing_base", borrowing_base.capped_borrowing_base(concentration, fac, as_of)


# Runs published when none are given: (as-of date, whether the run completes).
DEFAULT_PUBLISHED = [(DEFAULT_DATES[0], True), (DEFAULT_DATES[1], True), (DEFAULT_DATES[2], False)]


def published_runs(spark: SparkSession, folder: str, run_list: list[tuple[dt.date, bool]] | None = None, root: str | None = None) -> DataFrame:
    """Publish the three documented report tables of each run together; what readers then find of every run.

    A run that does not complete stops after its first table.
    """
    root = root or scratch_path(spark, "published")
    run_list = run_list or DEFAULT_PUBLISHED
    clean, lines, fac = _documented_inputs(spark, folder)
    matched = documented.match_on_dates(clean, lines, [as_of for as_of, _ in run_list])

    def run_tables(as_of: dt.date, completes: bool):
        for name, table in _report_tables(clean, lines, fac, matched[as_of], as_of):
            yield name, table
            if not completes:
                raise runs.RunStopped(f"run for {as_of} stopped")

    for as_of, completes in run_list:
        try:
            published.publish(spark, root, run_tables(as_of, completes))
        except runs.RunStopped as stop:
            log.warning("%s; readers stay on the run before", stop)
    return reports.published_report(spark, root)


def bank_amount_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land the raw bank table, then add double and absolute amounts from the landed table."""
    root = warehouse or scratch_path(spark, "warehouse")
    table_refresh(read_feed(spark, folder, "bank_transactions"), root, "raw", "bank_transactions")
    landed = read_table(spark, root, "raw", "bank_transactions")
    table_refresh(warehouse_jobs.bank_amounts(landed), root, "stg", "bank_txn_amounts")
    return read_table(spark, root, "stg", "bank_txn_amounts")


def warehouse_bank_job(spark: SparkSession, source: JdbcTarget, target: JdbcTarget, split_by: str | None = None, connections: int = 8) -> DataFrame:
    """Read the raw bank table from a database, add numeric and absolute amounts, and replace the target table.

    Returns the target read back.  ``split_by`` is a whole number in the database's SQL, by
    which up to ``connections`` tasks read and write at once.
    """
    warehouse_jobs.enrich_bank_table(spark, source, target, split_by, connections)
    return warehouse_jobs.read_bank_amounts(spark, target)


EMBEDDED = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _embedded_database(spark: SparkSession) -> str:
    """Address of a new embedded database in the shared work folder; only this process sees it."""
    return f"jdbc:derby:{scratch_path(spark, 'warehouse-db').removeprefix('file://')};create=true"


def warehouse_marts_load(
    spark: SparkSession, folder: str, dates: list[dt.date] | None = None, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Load the three documented report tables of each date into a database, all or nothing.

    Each date replaces the one before, so the last one stays; returns rows and amount of each
    table as read back.  Without a ``url``, an embedded database is used.
    """
    if url is None:
        url, properties = _embedded_database(spark), EMBEDDED
    properties = properties or {}
    dates = dates or DEFAULT_DATES[1:]
    clean, lines, fac = _documented_inputs(spark, folder)
    matched = documented.match_on_dates(clean, lines, dates)
    for as_of in dates:
        replace_together(spark, url, properties, dict(_report_tables(clean, lines, fac, matched[as_of], as_of)))
    found = []
    for name, amount in reports.PUBLISHED_AMOUNTS.items():
        back = jdbc_scan(spark, JdbcTarget(url, name, properties))
        found.append(reports.rows_and_amount(back, amount).select(F.lit(name).alias("table_name"), "rows", "amount_total"))
    return reduce(DataFrame.unionAll, found)


def warehouse_table_load(spark: SparkSession, folder: str, target: JdbcTarget | None = None) -> DataFrame:
    """Load documented staged bank lines into a database table in batches; returns the table read back.

    Without a target, an embedded database in the shared work folder is used;
    it is visible only to this process.
    """
    if target is None:
        target = JdbcTarget(_embedded_database(spark), "STAGED_BANK_LINES", EMBEDDED)
    lines = staging.parse_memo(read_feed(spark, folder, "bank_transactions")).rows
    warehouse_jobs.load_staged_bank_lines(lines, target)
    back = jdbc_scan(spark, target)
    return back.toDF(*[c.lower() for c in back.columns])


# -------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, root: str | None, label: str) -> str:
    return root or scratch_path(spark, label)


def stream_bank_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bank lines ingested as a stream into a keyed table; conflicting ids quarantined."""
    stream = streams.read_feed_stream(spark, feed_path(folder, "bank_transactions"), schemas.RAW_BANK)
    table, _ = streams.keyed_ingest(spark, stream, ["txn_id"], _stream_root(spark, root, "bank-stream"))
    return table


def stream_receivable_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Commission rows ingested as a stream; NULL or conflicting keys quarantined."""
    stream = streams.read_feed_stream(spark, feed_path(folder, "policy_commissions"), schemas.RAW_COMMISSIONS)
    table, _ = streams.keyed_ingest(
        spark, stream, ["policy_id", "commission_due_date"], _stream_root(spark, root, "receivable-stream")
    )
    return table


def stream_daily_cash(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running daily cash in and out per account and currency from streamed bank lines."""
    stream = streams.read_feed_stream(spark, feed_path(folder, "bank_transactions"), schemas.RAW_BANK)
    return streams.daily_cash(spark, stream, _stream_root(spark, root, "cash-stream"))


def stream_deposit_matching(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streamed bank lines matched to the schedule with the coded rule."""
    stream = streams.read_feed_stream(spark, feed_path(folder, "bank_transactions"), schemas.RAW_BANK)
    schedule = staging.stage_policy_commissions(read_feed(spark, folder, "policy_commissions"))
    return streams.match_stream(
        spark, stream, schedule, _stream_root(spark, root, "match-stream"), streams.deposit_matches_batch
    )


def stream_unmatched_deposits(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streamed deposits that pair with no receivable under the coded rule."""
    stream = streams.read_feed_stream(spark, feed_path(folder, "bank_transactions"), schemas.RAW_BANK)
    schedule = staging.stage_policy_commissions(read_feed(spark, folder, "policy_commissions"))
    return streams.match_stream(
        spark, stream, schedule, _stream_root(spark, root, "unmatched-stream"), streams.unmatched_deposits_batch
    )


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the documented staging sets aside, per table and reason."""
    pc, bt, _ = read_feeds(spark, folder)
    return reports.quarantine_report(
        {
            "policy_commissions": staging.clean_codes(pc).quarantine,
            "bank_transactions": staging.parse_memo(bt).quarantine,
        },
        {"policy_commissions": list(staging.COMMISSION_KEY), "bank_transactions": list(staging.BANK_KEY)},
    )
