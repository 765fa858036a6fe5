"""Whole runs: restartability, history, audit, exports and the all-or-nothing refresh."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from builders import D, facility, feeds, line, receivable
from factorlake import jobs
from factorlake.operators import validation
from factorlake.plans import runs

AS_OF = D(2024, 3, 31)
RUN_TIME = dt.datetime(2024, 3, 31, 7, 0)


def sample_feeds(spark):
    receivables = [receivable(due=D(2024, m, 1)) for m in (1, 2, 3)] + [
        receivable(policy="B-POL2", number="POL2", insurer="Birch", due=D(2024, 2, 15), amount=500, facility="F2"),
        receivable(policy="B-POL2", number="POL2", insurer="Birch", due=D(2024, 2, 15), amount=999, facility="F2"),
    ]
    lines = [line(txn="T1", date=D(2024, 1, 2)), line(txn="T2", date=D(2024, 3, 2), amount=90),
             line(txn="T3", amount=40, memo="DEP OTHER REF 1"), line(txn="T3", amount=41, memo="DEP OTHER REF 1")]
    pc, bt, fac = feeds(spark, receivables, lines, [facility(), facility("F2", limit="0.50", cutoff=10), facility("F3")])
    return {"policy_commissions": pc, "bank_transactions": bt, "facilities": fac}


def snapshot(spark, root):
    history = sorted(tuple(r) for r in runs.read_history(spark, root).collect())
    audit = sorted(tuple(r) for r in runs.read_audit_history(spark, root).collect())
    exports = sorted(os.path.relpath(p, root) for p in glob.glob(os.path.join(root, "exports", "*", "*")))
    exceptions = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "marts", "complete_exceptions")).collect())
    return history, audit, exports, exceptions


@pytest.mark.parametrize("stop_after", runs.DAILY_STEPS)
def test_restart_after_any_step_ends_as_one_run(spark, tmp_path, stop_after):
    feeds_ = sample_feeds(spark)
    once = str(tmp_path / "once")
    runs.documented_daily_run(spark, feeds_, once, AS_OF, RUN_TIME)
    twice = str(tmp_path / "twice")
    with pytest.raises(runs.RunStopped):
        runs.documented_daily_run(spark, feeds_, twice, AS_OF, RUN_TIME, stop_after=stop_after)
    runs.documented_daily_run(spark, feeds_, twice, AS_OF, RUN_TIME)
    a, b = snapshot(spark, once), snapshot(spark, twice)
    assert a[0] == b[0] and a[3] == b[3]
    assert [r[:6] for r in a[1]] == [r[:6] for r in b[1]] and len(b[1]) == 1
    assert [os.path.basename(p) for p in a[2]] == [os.path.basename(p) for p in b[2]]


def test_history_replaces_only_the_rerun_date(spark, tmp_path):
    feeds_ = sample_feeds(spark)
    root = str(tmp_path)
    runs.daily_borrowing_base(spark, feeds_, root, [D(2024, 2, 29), AS_OF, D(2024, 2, 29)])
    history = runs.read_history(spark, root)
    assert history.count() == 2 * 3
    assert history.groupBy("facility_id", "as_of_date").count().where(F.col("count") > 1).count() == 0


def test_audit_ids_follow_completed_runs(spark, tmp_path):
    feeds_ = sample_feeds(spark)
    root = str(tmp_path)
    runs.documented_daily_run(spark, feeds_, root, D(2024, 2, 29), RUN_TIME.replace(month=2, day=29))
    runs.documented_daily_run(spark, feeds_, root, AS_OF, RUN_TIME)
    rows = sorted(runs.read_audit_history(spark, root).collect(), key=lambda r: r.run_id)
    assert [r.run_id for r in rows] == [1, 2]
    assert rows[0].records_raw == 5 + 4 + 3
    assert rows[0].records_stg == 3 + 2 + 3  # the conflicting receivable key and txn id are set aside


def test_documented_run_quarantines_instead_of_failing(spark, tmp_path):
    root = str(tmp_path)
    runs.documented_daily_run(spark, sample_feeds(spark), root, AS_OF, RUN_TIME)
    q = spark.read.parquet(os.path.join(root, "quarantine", "bank_transactions"))
    assert {r.txn_id for r in q.collect()} == {"T3"}


def test_full_refresh_fails_before_writing_on_repeated_keys(spark, tmp_path):
    with pytest.raises(validation.FeedValidationError) as err:
        runs.full_refresh(spark, sample_feeds(spark), str(tmp_path), AS_OF, RUN_TIME)
    assert "policy_commissions" in str(err.value)
    assert not any(tmp_path.iterdir())


def test_full_refresh_on_valid_feeds_writes_layers_reports_and_audit(spark, tmp_path):
    pc, bt, fac = feeds(spark, [receivable(), receivable(due=D(2024, 2, 1))], [line()], [facility()])
    root = str(tmp_path)
    audit = runs.full_refresh(spark, {"policy_commissions": pc, "bank_transactions": bt, "facilities": fac}, root, AS_OF, RUN_TIME)
    row = audit.first()
    assert (row.run_id, row.records_raw, row.records_stg, row.records_core) == (1, 4, 4, 2)
    reports = sorted(os.path.basename(p) for p in glob.glob(os.path.join(root, "exports", "*", "*")))
    assert reports == ["borrowing_base_summary", "exceptions", "reconciled_collections", "run_audit"]


def test_exports_are_sorted_with_header_and_empty_nulls(spark, small, tmp_path):
    out = str(tmp_path)
    counts = {r.report_name: r.rows_written for r in jobs.export_reports(spark, small, out=out).collect()}
    assert set(counts) == {"borrowing_base_summary", "exceptions", "reconciled_collections", "run_audit"}
    rows = []
    for part in sorted(glob.glob(os.path.join(out, "exceptions", "part-*.csv"))):
        with open(part, newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            rows.extend(reader)
    assert header[:2] == ["exception_type", "policy_id"]
    assert len(rows) == counts["exceptions"]
    keys = [(r[0] == "", r[0], r[1] == "", r[1], r[3] == "", r[3]) for r in rows]
    assert keys == sorted(keys)
    assert any(r[0] == "" for r in rows)


def test_run_resumed_after_another_run_keeps_its_own_tables(spark, tmp_path):
    pc, bt, fac = feeds(spark, [receivable()], [line(txn="T1")])
    named = {"policy_commissions": pc, "bank_transactions": bt, "facilities": fac}
    first, second = (D(2024, 6, 30), dt.datetime(2024, 6, 30, 7)), (D(2023, 1, 31), dt.datetime(2023, 1, 31, 7))
    expected = runs.documented_daily_run(spark, named, str(tmp_path / "alone"), *first).collect()
    root = str(tmp_path / "shared")
    with pytest.raises(runs.RunStopped):
        runs.documented_daily_run(spark, named, root, *first, stop_after="match")
    runs.documented_daily_run(spark, named, root, *second)
    assert runs.documented_daily_run(spark, named, root, *first).collect() == expected
