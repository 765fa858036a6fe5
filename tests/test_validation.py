"""Load checks: declared columns, types, keys and quarantine."""

from pathlib import Path

import pytest

from builders import D, feeds, line, receivable
from factorlake import schemas
from factorlake.operators import validation
from factorlake.plans import runs


def test_missing_column_names_every_gap(spark):
    df = spark.createDataFrame([("T1", "2024-01-01")], "txn_id string, txn_date string")
    with pytest.raises(validation.FeedValidationError) as err:
        validation.conform_columns(df, schemas.RAW_BANK, "bank_transactions")
    for col in ("amount", "currency", "description", "account_id"):
        assert col in str(err.value)


def test_date_header_stands_in_for_txn_date(spark):
    df = spark.createDataFrame([("x", "T1", "2024-01-01", "1.5", "CAD", "m", "A")],
                               "extra string, txn_id string, date string, amount string, currency string, "
                               "description string, account_id string")
    out = validation.typed_landing(validation.conform_columns(df, schemas.RAW_BANK), schemas.RAW_BANK)
    assert out.columns == schemas.RAW_BANK.fieldNames()
    assert out.first().txn_date == D(2024, 1, 1)


def test_txn_date_wins_over_date(spark):
    df = spark.createDataFrame([("T1", "2020-01-01", "2024-01-01", "1", "CAD", "m", "A")],
                               "txn_id string, date string, txn_date string, amount string, currency string, "
                               "description string, account_id string")
    out = validation.typed_landing(validation.conform_columns(df, schemas.RAW_BANK), schemas.RAW_BANK)
    assert out.first().txn_date == D(2024, 1, 1)


def test_bad_value_fails_the_load_before_writing(spark, workdir):
    df = spark.createDataFrame([("T1", "not a date", "1", "CAD", "m", "A")],
                               "txn_id string, txn_date string, amount string, currency string, description string, "
                               "account_id string")
    with pytest.raises(validation.FeedValidationError):
        runs.ingest_feed(df, "bank_transactions", workdir)
    assert not (Path(workdir) / "raw").exists()


def test_repeated_key_fails_naming_table_and_key(spark, workdir):
    _, bt, _ = feeds(spark, [], [line(), line()])
    with pytest.raises(validation.FeedValidationError) as err:
        runs.ingest_feed(bt, "bank_transactions", workdir)
    assert "bank_transactions" in str(err.value) and "T1" in str(err.value)


def test_clean_feed_loads_and_reports_rows(spark, workdir):
    _, bt, _ = feeds(spark, [], [line(), line(txn="T2")])
    result = runs.ingest_feed(bt, "bank_transactions", workdir)
    assert result.rows_written == 2 and result.table.count() == 2


def test_key_violations_group_null_parts(spark):
    pc, _, _ = feeds(spark, [receivable(), receivable(), receivable(due=None), receivable(due=None)], [])
    rows = {(r.key_text, r.rows, r.reason) for r in validation.key_violations(pc, ["policy_id", "commission_due_date"], "pc").collect()}
    assert rows == {("A-POL1|2024-03-01", 2, "repeated"), ("A-POL1|NULL", 2, "null")}


def test_dedupe_keeps_identical_repeats_once_and_quarantines_conflicts(spark):
    _, bt, _ = feeds(spark, [], [line(), line(), line(txn="T2"), line(txn="T2", amount=5), line(txn=None)])
    checked = validation.dedupe_and_quarantine(bt, ["txn_id"])
    assert [r.txn_id for r in checked.rows.collect()] == ["T1"]
    reasons = sorted((r.txn_id or "-", r.quarantine_reason) for r in checked.quarantine.collect())
    assert reasons == [("-", "null_key"), ("T2", "conflicting_rows"), ("T2", "conflicting_rows")]


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    _, bt, _ = feeds(spark, [], [line(), line(), line(txn="T2")])
    rows = validation.dedupe_and_quarantine(bt, ["txn_id"]).rows
    assert sorted(r.txn_id for r in rows.collect()) == ["T1", "T2"]
    single, _, repeated = rows._jdf.queryExecution().sparkPlan().toString().partition("LeftSemi")
    assert "LeftAnti" in single and "Aggregate" in single  # the aggregate is above the semi join: only repeated keys reach it


def test_rows_with_null_fields_still_count_as_identical(spark):
    _, bt, _ = feeds(spark, [], [line(memo=None, date=None), line(memo=None, date=None)])
    assert validation.dedupe_and_quarantine(bt, ["txn_id"]).rows.count() == 1


def test_required_columns_report_is_empty_for_complete_feeds(spark):
    pc, bt, fac = feeds(spark, [receivable()], [line()])
    report = validation.required_columns_report(
        spark, {"policy_commissions": (pc, schemas.RAW_COMMISSIONS), "bank_transactions": (bt.drop("currency"), schemas.RAW_BANK)}
    )
    assert [(r.table_name, r.column_name) for r in report.collect()] == [("bank_transactions", "currency")]
