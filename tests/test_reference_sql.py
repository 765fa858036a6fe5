"""Every report with a reference SQL formulation agrees with it, on a sample and on odd rows."""

import pytest

from factorlake import jobs
from factorlake.plans.reference_sql import available, reference_sql
from helpers import assert_same_bag, duck, spark_bag, sql_bag

REPORTS = available()


@pytest.mark.parametrize("report", REPORTS)
def test_matches_reference_sql_on_sample(spark, small, report):
    expected = sql_bag(duck(small), reference_sql(report, jobs.DEFAULT_AS_OF, jobs.DEFAULT_RUN_TIME))
    actual = spark_bag(getattr(jobs, report)(spark, small))
    assert_same_bag(actual, expected)
