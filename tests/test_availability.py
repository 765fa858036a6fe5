"""Borrowing bases of many dates from one matching pass equal a run of their own for each date."""

import random

import pytest

from builders import D, facility, feeds, line, receivable
from factorlake import jobs
from factorlake.plans import availability
from helpers import assert_same_bag, spark_bag
from test_matching import SCHEMA, random_candidates


def settled_by_brute_force(rows, day):
    """Both greedy passes over what had arrived by ``day``."""
    taken, open_rows = set(), [r for r in rows if r[4] <= day]
    rank = lambda r: (abs(r[3] - r[5]) * 50 > r[3], -r[6], abs(r[3] - r[5]), abs((r[4] - r[1]).days), r[1], r[0], r[2])
    for r in sorted(open_rows, key=rank):
        if not taken & {r[:2], r[2]}:
            taken |= {r[:2], r[2]}
    return {t for t in taken if isinstance(t, tuple)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_receivables_settled_on_every_date(spark, seed):
    rows = random_candidates(seed, groups=8, hot=True)
    arrival = {}  # a deposit has one date and one amount
    rows = [(*r[:4], *arrival.setdefault(r[2], r[4:6]), *r[6:]) for r in rows]
    k = max(len({r[:2] for r in rows if r[7] == g}) for g in {r[7] for r in rows})
    found = availability.settled_dates(spark.createDataFrame(rows, SCHEMA), k).collect()
    assert len({r[:2] for r in found}) == len(found)
    for day in sorted({r[4] for r in rows}):
        assert {tuple(r[:2]) for r in found if r.settled_date <= day} == settled_by_brute_force(rows, day)


def made_up_feeds(seed):
    """Instalments with paid, late, future, negative and unknown ones among them, and their deposits."""
    rnd = random.Random(seed)
    receivables, lines = [receivable("A-LATE", "POL99", due=D(2024, 1, 2), amount=70)], []
    for i in range(120):
        due, amount = D(2024, rnd.randint(1, 3), rnd.randint(1, 28)), rnd.choice([100, 101, 250, -40, None])
        number = f"POL{rnd.randint(1, 25)}"
        receivables.append(
            receivable(f"A-{i}", number, rnd.choice(["Alder", "ALDER", "Birch", "Cedar", None]), due, amount, rnd.choice(["F1", "F2", "F3", "F9", None]),
                       rnd.choice([None, D(2024, 1, 1), D(2024, 2, 28), D(2024, 3, 2)]))
        )
        lines.append(line(f"T{i}", D(2024, rnd.randint(1, 3), rnd.randint(1, 28)), rnd.choice([99, 100, 251, 180]), f"DEP Alder COMM {number}"))
    return receivables, lines, [facility(cutoff=10), facility("F2", cutoff=0, limit=None), facility("F3", cutoff=None), facility("F4", adv=None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("availability")
    for name, df in zip(("policy_commissions", "bank_transactions", "facilities"), feeds(spark, *made_up_feeds(5)), strict=True):
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_bases_equal_a_run_per_date(spark, folder):
    dates = [D(2024, 1, 10), D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 31)]
    clean, lines, fac = jobs._documented_inputs(spark, folder)
    bases = availability.borrowing_bases(clean, lines, fac, dates).persist()
    for day in dates:
        assert_same_bag(spark_bag(bases.where(bases.as_of_date == day)), spark_bag(jobs.capped_borrowing_base(spark, folder, day)))
    bases.unpersist()


def test_months_of_a_period(spark):
    rows = [("F1", "2024-01-31", "5.00", "-1.00"), ("F1", "2024-02-01", "0.02", "0.00"), ("F1", "2024-02-02", "0.01", "-0.01"), ("F1", "2024-02-03", "0.01", None), ("F2", "2024-02-01", None, None)]
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string").toDF("facility_id", "as_of_date", "borrowing_base", "headroom")
    frame = frame.selectExpr("facility_id", "date(as_of_date) as_of_date", "cast(borrowing_base AS decimal(18,2)) borrowing_base", "cast(headroom AS decimal(18,2)) headroom")
    got = {(r.facility_id, str(r.month)): tuple(None if v is None else str(v) for v in r[2:]) for r in availability.monthly_availability(frame).collect()}
    assert got == {
        ("F1", "2024-01-01"): ("1", "5.00", "5.00", "2024-01-31", "1"),
        ("F1", "2024-02-01"): ("3", "0.01", "0.01", "2024-02-02", "1"),
        ("F2", "2024-02-01"): ("1", None, None, None, "0"),
    }


def test_lender_reports_add_up(spark, folder):
    day = D(2024, 3, 1)
    eligible = {r.facility_id: r.total_eligible for r in jobs.capped_borrowing_base(spark, folder, day).collect()}
    rows = {r.facility_id: r for r in jobs.borrowing_base_certificate(spark, folder, day).collect()}
    assert set(rows) == {"F1", "F2", "F3", "F4"}
    assert all(rows["F1"][1:7]), rows["F1"]  # every kind of exclusion occurs
    for r in rows.values():
        assert r.gross - r.collected - r.not_written - r.past_cutoff == r.eligible == eligible[r.facility_id]
        assert r.eligible - r.over_limit == r.total_after_conc
    assert rows["F3"].past_cutoff > 0 == rows["F3"].eligible  # without a cutoff nothing is eligible


def test_loss_of_an_insurer_equals_a_run_without_it(spark, folder):
    day = D(2024, 3, 1)
    clean, _, fac, _, core = jobs._documented_core(spark, folder, day)
    uncollected = jobs.borrowing_base.uncollected_eligible(core, clean, fac, day).persist()
    stress = jobs.insurer_loss_stress(spark, folder, day).collect()
    assert len(stress) == uncollected.select("facility_id", "insurer_key").distinct().count() > 4
    for insurer in {r.insurer_key for r in stress}:
        rest = uncollected.where(~uncollected.insurer_key.eqNullSafe(insurer))
        anew = jobs.borrowing_base.capped_borrowing_base(jobs.borrowing_base.insurer_concentration(rest, fac), fac, day)
        want = {r.facility_id: (r.total_after_conc, r.borrowing_base, r.headroom) for r in anew.collect()}
        for r in stress:
            if r.insurer_key == insurer:
                assert (r.eligible_after, r.base_after, r.headroom_after) == want[r.facility_id]
    uncollected.unpersist()
