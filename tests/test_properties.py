"""Properties that hold on any input, checked on the sample feeds."""

from pyspark.sql import functions as F

from factorlake import jobs
from factorlake.operators import staging
from factorlake.plans import documented
from factorlake.sources.tables import read_feeds
from helpers import spark_bag


def test_every_receivable_row_appears_in_core(spark, small):
    pc = jobs.stage_policy_commissions(spark, small)
    rc = jobs.reconciled_collections(spark, small)
    keys = ["policy_id", "commission_due_date"]
    assert pc.select(*keys).exceptAll(rc.select(*keys)).count() == 0
    assert rc.where(F.col("dpd") < 0).count() == 0


def test_documented_core_has_one_row_per_receivable_and_no_negative_dpd(spark, small):
    core = jobs.documented_reconciled_collections(spark, small)
    clean = jobs.clean_codes(spark, small)
    assert core.count() == clean.count()
    assert core.select("policy_id", "commission_due_date").distinct().count() == core.count()
    assert core.where(F.col("dpd") < 0).count() == 0


def test_matched_plus_unmatched_deposits_are_all_deposits(spark, small):
    pc, bt, _ = read_feeds(spark, small)
    clean, lines = staging.clean_codes(pc).rows, staging.parse_memo(bt).rows
    m = documented.match(clean, lines, jobs.DEFAULT_AS_OF)
    used = m.first.select("txn_id").unionByName(m.second.select("txn_id"))
    unmatched = documented.unmatched_deposits(lines, m, jobs.DEFAULT_AS_OF).select("txn_id")
    deposits = lines.where((F.col("amount") > 0) & (F.col("txn_date").isNull() | (F.col("txn_date") <= F.lit(jobs.DEFAULT_AS_OF))))
    assert used.count() == used.distinct().count()
    assert used.unionByName(unmatched).exceptAll(deposits.select("txn_id")).count() == 0
    assert used.count() + unmatched.count() == deposits.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_bag(jobs.complete_exceptions(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_bag(jobs.complete_exceptions(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a.equals(b)


def test_eligible_rows_sum_to_summary_totals(spark, odd):
    rows = jobs.eligible_receivables(spark, odd).groupBy("facility_id").agg(F.sum("commission_amount").alias("t"))
    summary = jobs.borrowing_base_summary(spark, odd).select("facility_id", "total_eligible")
    joined = rows.join(summary, "facility_id", "full").collect()
    assert joined and all(r.t == r.total_eligible for r in joined)
