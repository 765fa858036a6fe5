"""One-to-one matching equals the sequential greedy rule, whatever the partitioning or skew."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factorlake.operators import matching, staging
from factorlake.plans import documented
from builders import D, feeds, line, receivable

SCHEMA = (
    "policy_id string, commission_due_date date, txn_id string, expected_amount decimal(18,2), "
    "received_date date, received_amount decimal(18,2), confidence decimal(5,2), "
    "_group_policy string, _group_currency string"
)


def random_candidates(seed: int, groups: int = 6, hot: bool = False):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        n_recv = rnd.randint(1, 6)
        n_dep = rnd.randint(1, 40 if hot and g == 0 else 8)
        recv = [(f"P{g}-{rnd.randint(0, 2)}", D(2024, 1, 1) + dt.timedelta(days=30 * i)) for i in range(n_recv)]
        for d in range(n_dep):
            for pid, due in recv:
                if rnd.random() < 0.6:
                    exp = Decimal(rnd.choice([100, 250, 1000])).quantize(Decimal("0.01"))
                    got = (exp * Decimal(rnd.choice(["0.97", "0.99", "1.00", "1.01", "1.05"]))).quantize(Decimal("0.01"))
                    rows.append((pid, due, f"T{g}-{d}", exp, due + dt.timedelta(days=rnd.randint(-5, 20)), got,
                                 Decimal(rnd.choice(["1.00", "0.80"])), f"POL{g}", "CAD"))
    # one row per (receivable, deposit): keep the first drawn
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            unique.append(r)
    return unique


def brute_force(rows):
    def key(r):
        return (-r[6], abs(r[3] - r[5]), abs((r[4] - r[1]).days), r[1], r[0], r[2])

    taken_r, taken_d, out = set(), set(), set()
    for r in sorted(rows, key=key):
        if (r[0], r[1]) in taken_r or r[2] in taken_d:
            continue
        taken_r.add((r[0], r[1]))
        taken_d.add(r[2])
        out.add((r[0], r[1], r[2]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_greedy_equals_brute_force(spark, seed):
    rows = random_candidates(seed)
    pairs = spark.createDataFrame(rows, SCHEMA)
    k = max(len({(r[0], r[1]) for r in rows if r[7] == g}) for g in {r[7] for r in rows})
    got = {(r.policy_id, r.commission_due_date, r.txn_id) for r in matching.greedy_match(pairs, k).collect()}
    assert got == brute_force(rows)


def test_result_does_not_depend_on_partitioning(spark):
    rows = random_candidates(7, groups=10, hot=True)
    k = 6
    a = matching.greedy_match(spark.createDataFrame(rows, SCHEMA).repartition(1), k).collect()
    b = matching.greedy_match(spark.createDataFrame(rows, SCHEMA).repartition(7), k).collect()
    assert {tuple(r) for r in a} == {tuple(r) for r in b}


def test_each_side_used_at_most_once(spark):
    rows = random_candidates(11, groups=8, hot=True)
    got = matching.greedy_match(spark.createDataFrame(rows, SCHEMA), 6).collect()
    assert len({(r.policy_id, r.commission_due_date) for r in got}) == len(got)
    assert len({r.txn_id for r in got}) == len(got)


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_turns_equal_one_matching_after_the_other(spark, seed):
    rows = random_candidates(seed, hot=True)
    early = [r for r in rows if abs(r[3] - r[5]) <= r[3] * Decimal("0.02")]
    first = brute_force(early)
    used_r, used_d = {(r[0], r[1]) for r in first}, {r[2] for r in first}
    second = brute_force([r for r in rows if (r[0], r[1]) not in used_r and r[2] not in used_d])
    turn = F.when(F.expr("abs(expected_amount - received_amount) <= expected_amount * 0.02"), 0).otherwise(1)
    got = matching.greedy_match(spark.createDataFrame(rows, SCHEMA), 6, turn).collect()
    assert {(r.policy_id, r.commission_due_date, r.txn_id, r[matching.TURN]) for r in got} == {(*r, 0) for r in first} | {(*r, 1) for r in second}


def test_candidates_are_shuffled_once_after_their_join(spark):
    pc, bt, _ = feeds(spark, [receivable()], [line()])
    candidates = documented.candidate_pairs(staging.clean_codes(pc).rows, staging.parse_memo(bt).rows, D(2024, 12, 31))
    matched = matching.greedy_match(candidates, 1, slices=documented.SLICES)
    above_join = matched._jdf.queryExecution().executedPlan().toString().partition("Join ")[0]
    assert above_join.count("Exchange hashpartitioning") == 1


def test_groups_in_one_piece_are_settled_before_the_shuffle(spark):
    rows = random_candidates(31, hot=True)
    pairs = spark.createDataFrame(rows, SCHEMA).withColumns({matching.TURN: F.lit(0), matching.SINCE: F.lit(0)})
    settled = matching.settle(pairs, matching.GROUP, F.col("_group_policy") != "POL0", 2).collect()
    whole = {(r.policy_id, r.commission_due_date, r.txn_id) for r in settled if r._group_policy != "POL0"}
    assert whole == brute_force([r for r in rows if r[7] != "POL0"])
    per_receivable = Counter((r.policy_id, r.commission_due_date) for r in settled if r._group_policy == "POL0")
    offered = Counter((r[0], r[1]) for r in rows if r[7] == "POL0")
    assert per_receivable == {r: min(n, 2) for r, n in offered.items()}


@pytest.mark.parametrize("rows_per_split", ["20", "100000"])
def test_matching_for_several_dates_equals_one_matching_each(spark, rows_per_split):
    # an early worse deposit holds each instalment until a better one comes, and a group policy has many small ones
    receivables = [receivable(policy=f"Q-POL{p}", number=f"POL{p}", insurer="Quill", due=D(2024, m, 1), amount=1000) for p in (1, 2) for m in (1, 2, 3)]
    lines = [line(txn=f"T{p}{m}{i}", date=D(2024, m + i, 3 + i), amount=900 + 50 * i, memo=f"DEP Quill COMM POL{p}") for p in (1, 2) for m in (1, 2) for i in (0, 1, 2)]
    lines += [line(txn=f"M{i}", date=D(2024, 1 + i % 4, 9), amount=300 + i, memo=f"DEP Quill COMM POL2 MBR{i}") for i in range(60)]
    pc, bt, _ = feeds(spark, receivables, lines)
    clean, parsed = staging.clean_codes(pc).rows, staging.parse_memo(bt).rows
    dates = [D(2024, 3, 31), D(2024, 1, 31), D(2024, 2, 10)]
    spark.conf.set("factorlake.skew.rowsPerSplit", rows_per_split)
    try:
        together = documented.match_on_dates(clean, parsed, dates)
        apart = {day: documented.match(clean, parsed, day) for day in dates}
        found = [{day: {tuple(r) for r in documented.matched_pairs(m[day]).collect()} for day in dates} for m in (together, apart)]
    finally:
        spark.conf.unset("factorlake.skew.rowsPerSplit")
    assert found[0] == found[1]
    assert len(set(map(frozenset, found[0].values()))) == 3


def test_hot_key_salting_gives_the_same_matches(spark):
    # a group policy paid by many small remittances plus its real instalments
    receivables = [receivable(policy="Q-POL9", number="POL9", insurer="Quill", due=D(2024, m, 1), amount=50000)
                   for m in range(1, 7)]
    lines = [line(txn=f"M{i}", date=D(2024, 1 + i % 6, 2), amount=300 + i, memo=f"DEP Quill COMM POL9 MBR{i}")
             for i in range(300)]
    lines += [line(txn=f"I{m}", date=D(2024, m, 3), amount=50000 - m, memo="DEP Quill COMM POL9") for m in range(1, 7)]
    pc, bt, _ = feeds(spark, receivables, lines)
    clean, parsed = staging.clean_codes(pc).rows, staging.parse_memo(bt).rows
    as_of = D(2024, 12, 31)
    spark.conf.set("factorlake.skew.rowsPerSplit", "20")
    try:
        salted = documented.match(clean, parsed, as_of)
        salted_first = {tuple(r) for r in documented.one_to_one_match(salted).collect()}
        salted_second = {tuple(r) for r in documented.short_and_over_pay(salted).collect()}
    finally:
        spark.conf.unset("factorlake.skew.rowsPerSplit")
    plain = documented.match(clean, parsed, as_of)
    assert salted_first == {tuple(r) for r in documented.one_to_one_match(plain).collect()}
    assert salted_second == {tuple(r) for r in documented.short_and_over_pay(plain).collect()}
    assert len(salted_first) == 6
