"""CSV feeds in, typed layers and reports out."""

import csv
import datetime as dt
import os
from pathlib import Path

from builders import D, facility, feeds, line, receivable
from factorlake import jobs, schemas
from factorlake.plans import runs
from factorlake.sources import tables


def write_text(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_csv_feed_binds_by_header_and_loads(spark, tmp_path):
    # made-up bank lines; CRLF line ends, shuffled columns, an extra column and a "date" header
    path = str(tmp_path / "bank.csv")
    write_text(
        path,
        "account_id,description,amount,extra,txn_id,currency,date\r\n"
        'CA-1,"DEP Alder COMM POL1, LATE",100.50,x,T1,CAD,2024-03-01\r\n'
        "CA-1,PAYMENT 9,-20,y,T2,CAD,2024-03-02",
    )
    raw = tables.csv_scan(spark, path)
    result = runs.ingest_feed(raw, "bank_transactions", str(tmp_path / "wh"))
    assert result.rows_written == 2
    assert result.table.columns == schemas.RAW_BANK.fieldNames()
    rows = sorted(result.table.collect())
    assert rows[0].description == "DEP Alder COMM POL1, LATE"
    assert str(rows[0].amount).startswith("100.50") and str(rows[1].txn_date) == "2024-03-02"


def test_text_stays_text(spark, tmp_path):
    path = str(tmp_path / "fac.csv")
    write_text(
        path,
        "facility_id,counterparty_name,max_advance_rate,reserve_rate,concentration_limit_pct,"
        "delinquency_cutoff_days,current_outstanding,currency\n"
        "007,NA,0.8,0.05,0.4,60.0,1000,CAD\n",
    )
    table = runs.ingest_feed(tables.csv_scan(spark, path), "facilities", str(tmp_path / "wh")).table
    row = table.first()
    assert row.facility_id == "007" and row.counterparty_name == "NA" and row.delinquency_cutoff_days == 60


def test_layer_bootstrap_creates_typed_empty_tables(spark, tmp_path):
    root = str(tmp_path)
    listing = tables.layer_bootstrap(spark, root).collect()
    assert len(listing) == sum(len(t) for t in schemas.LAYERS.values())
    df = tables.read_table(spark, root, "marts", "borrowing_base_summary")
    assert df.count() == 0 and df.schema == schemas.BORROWING_BASE
    assert os.path.isdir(os.path.join(root, "raw", "bank_transactions"))


def test_whole_runs_start_from_csv_feeds(spark, tmp_path):
    # made-up feeds: one instalment of 100 paid in full, one bank line headed "date"
    folder = tmp_path / "feeds"
    folder.mkdir()
    write_text(folder / "policy_commissions.csv",
               "policy_id,facility_id,insurer,insured_name,policy_number,commission_due_date,commission_amount,written_date,status,currency,expected_bank_memo\n"
               'A-POL1,F1,Alder,"Made Up, Ltd",POL1,2024-06-01,100.00,2024-01-01,active,CAD,Alder COMM POL1\n')
    write_text(folder / "bank_transactions.csv",
               "txn_id,date,amount,currency,description,account_id\nT1,2024-06-03,100.00,CAD,DEP Alder COMM POL1,CA-1\n")
    write_text(folder / "facilities.csv",
               "facility_id,counterparty_name,max_advance_rate,reserve_rate,concentration_limit_pct,delinquency_cutoff_days,current_outstanding,currency\n"
               "F1,Made Up Capital,0.80,0.05,0.40,60.0,50.00,CAD\n")
    audit = jobs.full_refresh(spark, str(folder), warehouse=str(tmp_path / "coded")).first()
    assert (audit.records_raw, audit.records_stg, audit.records_core) == (3, 3, 1)  # one row in each feed
    assert tables.read_table(spark, str(tmp_path / "coded"), "raw", "policy_commissions").first().insured_name == "Made Up, Ltd"
    jobs.documented_daily_run(spark, str(folder), warehouse=str(tmp_path / "documented")).collect()


def test_text_survives_csv_feeds(spark, tmp_path):
    # made-up values with everything that CSV readers and writers like to change
    values = ["a,b", 'say "hi"', "ends with \\", '"', '\\"', "two\nlines", "a\r\nb", "a\rb", " outer ", "\ttab\t", "é中", "#x", "NULL", "\n", "trail\n", "x" * 9000]
    rows = spark.createDataFrame([*enumerate(values), (98, ""), (99, None)], "id int, text string")
    for quote in (True, False):
        path = str(tmp_path / f"{quote}.csv")
        rows.write.options(header=True, quoteAll=quote, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        assert {int(r.id): r.text for r in tables.csv_scan(spark, path).collect()} == {**dict(enumerate(values)), 98: None, 99: None}


def test_reports_come_after_all_tables(spark, tmp_path, monkeypatch):
    pc, bt, fac = feeds(spark, [receivable()], [line()], [facility()])
    root, export = str(tmp_path), runs.export_reports

    def checked(spark_, frames, folder, single_files):
        assert tables.read_table(spark_, root, "marts", "run_audit").count() == 1
        return export(spark_, frames, folder, single_files)

    monkeypatch.setattr(runs, "export_reports", checked)
    feeds_ = {"policy_commissions": pc, "bank_transactions": bt, "facilities": fac}
    row = runs.full_refresh(spark, feeds_, root, D(2024, 3, 31), dt.datetime(2024, 3, 31, 7), single_files=True).first()
    (folder,) = (tmp_path / "exports").iterdir()
    assert {f.name for f in folder.glob("*.csv")} == {"borrowing_base_summary.csv", "exceptions.csv", "reconciled_collections.csv", "run_audit.csv"}
    assert (folder / "run_audit.csv").read_text().splitlines()[1].startswith(f"{row.run_id},")


def test_layer_tables_are_packed_tightly(spark, tmp_path):
    assert tables.table_refresh(spark.range(9), str(tmp_path), "core", "numbers") == 9
    assert list(tmp_path.glob("core/numbers/*.zstd.parquet")) and not list(tmp_path.glob("core/numbers/*.snappy.parquet"))
