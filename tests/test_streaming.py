"""Streams: results independent of arrival order and batch sizes; restarts neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from builders import D, feeds, line, receivable
from helpers import spark_bag
from factorlake import jobs, schemas
from factorlake.operators import staging
from factorlake.streaming import streams


def deliver(df, folder, n_files, seed):
    df.withColumn("_f", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n_files))).repartition("_f").drop(
        "_f").write.mode("append").parquet(folder)


def ingest(spark, source, root):
    stream = streams.read_stream(spark, source, schemas.RAW_BANK, max_files_per_trigger=1)
    table, quarantine = streams.keyed_ingest(spark, stream, ["txn_id"], root)
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    return sorted(map(tuple, table.collect()), key=key), sorted(map(tuple, quarantine.collect()), key=key)


def bank_rows(spark):
    rows = [line(txn=f"T{i}", amount=100 + i) for i in range(30)]
    rows += [line(txn="T1", amount=101), line(txn="T2", amount=-5), line(txn=None), line(txn="U9", date=None)]
    return feeds(spark, [], rows)[1]


def test_keyed_ingest_is_order_independent(spark, tmp_path):
    bank = bank_rows(spark)
    results = []
    for seed, n in ((1, 1), (2, 5), (3, 9)):
        src = str(tmp_path / f"src{seed}")
        deliver(bank, src, n, seed)
        results.append(ingest(spark, src, str(tmp_path / f"out{seed}")))
    assert results[0] == results[1] == results[2]
    table, quarantine = results[0]
    ids = {r[0] for r in table}
    assert "T2" not in ids and "T1" in ids and "U9" in ids and len(table) == 30
    assert {r[0] for r in quarantine} == {None, "T2"}


def test_late_conflict_moves_key_to_quarantine(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    first = feeds(spark, [], [line(txn="T1"), line(txn="T2")])[1]
    first.write.mode("append").parquet(src)
    table, _ = ingest(spark, src, root)
    assert {r[0] for r in table} == {"T1", "T2"}
    feeds(spark, [], [line(txn="T1", amount=7)])[1].write.mode("append").parquet(src)
    table, quarantine = ingest(spark, src, root)
    assert {r[0] for r in table} == {"T2"} and {r[0] for r in quarantine} == {"T1"}


def test_restart_does_not_repeat_matches(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    pc = staging.stage_policy_commissions(feeds(spark, [receivable()], [])[0])
    feeds(spark, [], [line(txn="T1")])[1].write.mode("append").parquet(src)
    stream = lambda: streams.read_stream(spark, src, schemas.RAW_BANK)
    out = streams.match_stream(spark, stream(), pc, root, streams.deposit_matches_batch)
    assert out.count() == 1
    again = streams.match_stream(spark, stream(), pc, root, streams.deposit_matches_batch)
    assert again.count() == 1
    feeds(spark, [], [line(txn="T2")])[1].write.mode("append").parquet(src)
    assert streams.match_stream(spark, stream(), pc, root, streams.deposit_matches_batch).count() == 2


def test_daily_cash_counts_repeats_once(spark, tmp_path):
    src = str(tmp_path / "src")
    feeds(spark, [], [line(txn="T1"), line(txn="T1"), line(txn="T2", amount=-30), line(txn="T3", amount=None)])[1].write.parquet(src)
    stream = streams.read_stream(spark, src, schemas.RAW_BANK)
    row = streams.daily_cash(spark, stream, str(tmp_path / "out")).first()
    assert (str(row.deposits), str(row.outflows), str(row.net), row.lines) == ("100.00", "-30.00", "70.00", 3)
    assert os.path.isdir(str(tmp_path / "out" / "_checkpoint"))


def test_feeds_stored_as_folders_stream_like_single_files(spark, small, tmp_path):
    folder = tmp_path / "feeds"
    for feed in ("bank_transactions", "policy_commissions"):
        spark.read.parquet(f"{small}/{feed}.parquet").repartition(3).write.parquet(str(folder / f"{feed}.parquet"))
    for job in (jobs.stream_bank_ingest, jobs.stream_receivable_ingest, jobs.stream_daily_cash, jobs.stream_deposit_matching, jobs.stream_unmatched_deposits):
        whole = spark_bag(job(spark, small))
        assert len(whole) and whole.equals(spark_bag(job(spark, str(folder))))
