"""The legacy (coded) rules, including the defects that are kept on purpose."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import D, facility, feeds, line, receivable
from factorlake.operators import staging
from factorlake.plans import borrowing_base

AS_OF = D(2024, 3, 31)


def triple(row):
    return (None if row.shortfall is None else str(row.shortfall), row.dpd, str(row.match_confidence))


CASES = [
    # name, receivables, lines, expected core rows, total eligible, exception types
    ("exact", [receivable()], [line()], [("0.00", 0, "1.00")], "100.00", []),
    ("early", [receivable()], [line(date=D(2024, 2, 20))], [("0.00", 0, "1.00")], "100.00", []),
    ("short inside band", [receivable()], [line(amount="98.00")], [("2.00", 0, "1.00")], "100.00", [None]),
    ("over inside band", [receivable()], [line(amount="102.00")], [("-2.00", 0, "1.00")], "100.00", [None]),
    ("just short of band", [receivable()], [line(amount="97.99")], [("100.00", 30, "0.00")], "100.00", ["Unmatched"]),
    ("just over band", [receivable()], [line(amount="102.01")], [("100.00", 30, "0.00")], "100.00", ["Unmatched"]),
    ("unpaid past cutoff", [receivable(due=D(2024, 2, 29))], [], [("100.00", 31, "0.00")], "100.00", ["Late"]),
    ("not yet due", [receivable(due=D(2024, 4, 30))], [], [("100.00", 0, "0.00")], "100.00", ["Unmatched"]),
    ("paid at cutoff", [receivable(due=D(2024, 1, 1))], [line(date=D(2024, 1, 31))], [("0.00", 30, "1.00")], "100.00", []),
    ("paid after cutoff", [receivable(due=D(2024, 1, 1))], [line(date=D(2024, 2, 1))], [("0.00", 31, "1.00")], None, []),
    ("paid twice", [receivable()], [line(), line(txn="T2")], [("0.00", 0, "1.00"), ("0.00", 0, "1.00")], "200.00", []),
    ("two-word insurer never matches", [receivable(insurer="Red Oak")], [line(memo="DEP Red Oak COMM POL1")],
     [("100.00", 30, "0.00")], "100.00", ["Unmatched"]),
    ("memo names another insurer", [receivable()], [line(memo="DEP Birch COMM POL1")], [("100.00", 30, "0.00")],
     "100.00", ["Unmatched"]),
    ("other currency still matches", [receivable()], [line(currency="USD")], [("0.00", 0, "1.00")], "100.00", []),
    ("undated deposit", [receivable()], [line(date=None)], [("0.00", 30, "1.00")], "100.00", [None]),
    ("no expected amount", [receivable(amount=None)], [line()], [("0.00", 30, "0.00")], None, ["Unmatched"]),
    ("claw-back", [receivable(amount=-100)], [line(amount=-100)], [("-100.00", 30, "0.00")], "-100.00", ["Unmatched"]),
]


def test_half_cent_amounts_round_away_from_zero(spark):
    pc, bt, _ = feeds(spark, [receivable(amount="10.005"), receivable(policy="B", amount="-10.005")], [])
    amounts = sorted(r.commission_amount for r in staging.stage_policy_commissions(pc).collect())
    assert amounts == [Decimal("-10.01"), Decimal("10.01")]


def test_facility_limit_written_as_percent_is_kept(spark):
    _, _, fac = feeds(spark, [], [], [facility(limit="35", adv="0.781254")])
    row = staging.stage_facilities(fac).first()
    assert row.concentration_limit_pct == Decimal("35.00")
    assert row.max_advance_rate == Decimal("0.7813")
