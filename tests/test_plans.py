"""Physical plans: built-in operators only, no pair explosion, pruned scans."""

import pytest

from factorlake import jobs
from factorlake.plans import availability, borrowing_base


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    ["reconciled_collections", "borrowing_base_summary", "exceptions_report", "graded_candidates", "policy_balance",
     "receivable_aging"],
)
def test_no_cartesian_or_nested_loop_join(spark, small, query):
    text = plan_text(getattr(jobs, query)(spark, small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("query", ["reconciled_collections", "borrowing_base_summary", "exceptions_report", "run_audit"])
def test_coded_reports_use_no_python(spark, small, query):
    text = plan_text(getattr(jobs, query)(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, small):
    from factorlake.sources.tables import read_feed
    from pyspark.sql import functions as F

    df = read_feed(spark, small, "bank_transactions").where(F.col("amount") > 0).select("txn_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_id:string,amount:decimal(38,18)>" in text
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount" in text


def test_facilities_are_broadcast(spark, small):
    text = plan_text(jobs.eligible_receivables(spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_reports_join_each_receivable_once(spark, small):
    day = jobs.DEFAULT_AS_OF
    clean, _, fac, _, core = jobs._documented_core(spark, small, day)
    plan = borrowing_base.uncollected_eligible(core, clean, fac, day)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # with the matched pairs and with the facility terms


def test_candidates_of_a_receivable_are_chosen_where_the_join_made_them(spark, small):
    clean, lines, _ = jobs._documented_inputs(spark, small)
    assert "hashpartitioning(policy_id" not in plan_text(availability.settled_by_date(clean, lines, jobs.DEFAULT_AS_OF))


def test_coded_reports_leave_memos_out_of_the_work_folder(spark, small):
    _, lines, _ = jobs._coded_inputs(spark, small)
    assert lines.columns == ["txn_id", "txn_date", "amount", "currency", "insurer", "policy_number"]
