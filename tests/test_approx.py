"""Approximate reports stay within their stated error of the exact answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from factorlake import jobs
from factorlake.operators import staging
from factorlake.plans import documented
from factorlake.sources.tables import read_feeds


def test_days_to_pay_quantiles_within_rank_error(spark, small):
    got = {r.insurer_key: r for r in jobs.days_to_pay_quantiles(spark, small).collect()}
    pc, bt, _ = read_feeds(spark, small)
    clean = staging.clean_codes(pc).rows
    first = documented.match(clean, staging.parse_memo(bt).rows, jobs.DEFAULT_AS_OF).first
    rows = first.join(clean.select("policy_id", "commission_due_date", F.lower("insurer").alias("k")),
                      ["policy_id", "commission_due_date"]).select(
        "k", F.datediff("received_date", "commission_due_date").alias("d")).collect()
    days = defaultdict(list)
    for r in rows:
        days[r.k].append(r.d)
    assert set(got) == set(days)
    for key, values in days.items():
        n = len(values)
        assert got[key].pairs == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            below = sum(x < v for x in values) / n
            upto = sum(x <= v for x in values) / n
            # v is the exact q'-quantile for every q' in (below, upto]
            assert below < q + 0.01 and upto >= q - 0.01, (key, q, v)


def test_distinct_policies_within_five_percent(spark, small):
    got = {(r.account_id, r.month): r for r in jobs.distinct_policies_approx(spark, small).collect()}
    lines = staging.parse_memo(read_feeds(spark, small)[1]).rows.where(
        (F.col("amount") > 0) & F.col("txn_date").isNotNull())
    exact = lines.groupBy("account_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("policy_number").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.account_id, r.month)]
        assert g.deposits == r.n
        assert abs(g.policies_approx - r.d) <= 0.05 * r.d
