"""Memo parsing, coded and documented."""

import pytest
from pyspark.sql import functions as F

from factorlake.functions import memo

CODED = [
    ("DEP Alder COMM POL1", "Alder", "POL1"),
    ("DEP A COMM POL1 POL22", "A", "POL22"),
    ("FEE", None, "FEE"),
    ("DEP  X COMM POL5", None, "POL5"),
    ("DEP Red Oak COMM POL9", "Red", "POL9"),
    ("DEP Alder COMM\nPOL12 LATE", "Alder", "POL12"),
    ("dep Alder COMM pol7", "Alder", "dep Alder COMM pol7"),
    (None, None, None),
]

DOCUMENTED = [
    ("dep  Corvane Re COMM POL7 LATE", "Corvane Re", "POL7"),
    ("PAYMENT X1", None, None),
    ("DEP Alder COMM POL1 POL22", "Alder", "POL22"),
    ("  DEP\tRed   Oak comm pol31  ", "Red Oak", "POL31"),
    ("DEP Alder COMM\nPOL12 LATE", "Alder", "POL12"),
    ("DEP OTHER REF 77", None, None),
    ("DEP Alder COMM", "Alder", None),
    (None, None, None),
]


@pytest.mark.parametrize("text,insurer,number", CODED)
def test_coded_parser(spark, text, insurer, number):
    row = spark.createDataFrame([(text,)], "d string").select(
        memo.coded_insurer("d").alias("i"), memo.coded_policy_number("d").alias("p")
    ).first()
    assert (row.i, row.p) == (insurer, number)


@pytest.mark.parametrize("text,insurer,number", DOCUMENTED)
def test_documented_parser(spark, text, insurer, number):
    row = spark.createDataFrame([(text,)], "d string").select(
        memo.documented_insurer("d").alias("i"), memo.documented_policy_number("d").alias("p")
    ).first()
    assert (row.i, row.p) == (insurer, number)


def test_parsers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("DEP A COMM POL1",)], "d string").select(
        memo.documented_insurer("d"), memo.coded_policy_number(F.col("d"))
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
