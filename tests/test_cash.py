"""Leftover cash, deposit suggestions and the cash forecast against plain sequential versions."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from builders import D, feeds, line, receivable
from factorlake.operators import staging
from factorlake.plans import cash_application, documented, forecast, suggestions

AS_OF = D(2024, 3, 31)
OWED = "_pool_policy string, _pool_currency string, policy_id string, commission_due_date date, owed decimal(18,2)"
PAID = "_pool_policy string, _pool_currency string, txn_id string, txn_date date, paid decimal(18,2)"


def by_hand(owed, paid):
    """Each deposit pays the first instalment that is still open, and any rest the next."""
    pools, out = defaultdict(lambda: ([], [])), []
    for side, rows in enumerate((owed, paid)):
        for pool, currency, name, day, amount in rows:
            pools[pool, currency][side].append([day, name, amount])
    for instalments, deposits in pools.values():
        instalments.sort()
        for _, txn, left in sorted(deposits):
            for instalment in instalments:
                used = min(left, instalment[2])
                if used > 0:
                    left -= used
                    instalment[2] -= used
                    out.append((instalment[1], instalment[0], txn, used, instalment[2], left))
    return sorted(out)


def test_cash_is_applied_oldest_first(spark):
    rng = random.Random(1)
    day = lambda: D(2024, 1, 1) + dt.timedelta(days=rng.randrange(12))
    amount = lambda top: Decimal(rng.randint(1, top)) / 100
    pools = [("POL1", "CAD"), ("POL1", "USD"), ("POL2", "CAD"), ("POL3", "CAD")]
    owed = [(*rng.choice(pools), f"P{i}", day(), amount(90_000)) for i in range(60)] + [("POL9", "CAD", "P99", day(), amount(100))]
    # the first pool gets very many small deposits
    paid = [(*pools[0], f"S{i}", day(), amount(900)) for i in range(900)] + [(*rng.choice(pools), f"T{i}", day(), amount(200_000)) for i in range(25)]
    got = cash_application.apply_oldest_first(spark.createDataFrame(owed, OWED), spark.createDataFrame(paid, PAID)).collect()
    assert sorted(map(tuple, got)) == by_hand(owed, paid)
    for pool in pools:
        names = {r[2] for r in owed if r[:2] == pool}
        total = sum(r.applied_amount for r in got if r.policy_id in names)
        assert total == min(sum(r[4] for r in owed if r[:2] == pool), sum(r[4] for r in paid if r[:2] == pool))


def test_only_unmatched_rows_up_to_the_date_enter_a_pool(spark):
    receivables = [
        receivable(due=D(2024, 1, 1), amount=100),  # paid in full by T1
        receivable(due=D(2024, 2, 1), amount=100),
        receivable(due=D(2024, 3, 1), amount=100, number=" pol1 "),
        receivable(due=D(2024, 5, 1), amount=100),  # not yet due
    ]
    lines = [
        line("T1", D(2024, 1, 1), 100),
        line("T2", D(2024, 3, 5), 60),
        line("T3", D(2024, 3, 6), 70, memo="DEP Birch COMM POL1"),  # the insurer plays no part
        line("T4", D(2024, 4, 2), 500),  # after the date
        line("T5", D(2024, 3, 1), 50, currency="USD"),
    ]
    pc, bt, _ = feeds(spark, receivables, lines)
    clean, parsed = staging.clean_codes(pc).rows, staging.parse_memo(bt).rows
    _, first, _ = documented.first_pass(clean, parsed, AS_OF)
    got = cash_application.oldest_first(clean, parsed, first, AS_OF).collect()
    two = lambda *x: tuple(Decimal(v).quantize(Decimal("0.01")) for v in x)
    assert sorted((r[1], r[2], *r[3:]) for r in got) == [
        (D(2024, 2, 1), "T2", *two(60, 40, 0)),
        (D(2024, 2, 1), "T3", *two(40, 0, 30)),
        (D(2024, 3, 1), "T3", *two(30, 70, 0)),
    ]


def reconciled(spark, rows):
    """Rows of (policy, facility, insurer, currency, due, expected, received date, received amount)."""
    core = [(p, due, e, day, paid, "matched" if day else "unmatched") for p, _, _, _, due, e, day, paid in rows]
    clean = [(p, due, f, insurer, currency) for p, f, insurer, currency, due, *_ in rows]
    return (
        spark.createDataFrame(core, "policy_id string, commission_due_date date, expected_amount decimal(18,2), received_date date, received_amount decimal(18,2), match_status string"),
        spark.createDataFrame(clean, "policy_id string, commission_due_date date, facility_id string, insurer string, currency string"),
    )


def test_forecast_follows_each_insurers_history(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        due = AS_OF - dt.timedelta(days=rng.randint(-200, 500))
        expected, lag = Decimal(rng.randint(1, 10**6)) / 100, rng.choice([None, None, -5, 0, 3, 40, 90])
        paid = None if lag is None or due > AS_OF else expected * Decimal("0.9")
        rows.append((f"P{i}", rng.choice(["F1", "F2", None]), rng.choice(["Alder", "ALDER", "Birch", None]), "CAD", due, expected,
                     due + dt.timedelta(days=lag) if paid else None, paid and paid.quantize(Decimal("0.01"))))
    rows.append(("NEW", "F1", "No history", "CAD", AS_OF, Decimal(5), None, None))
    want, key = defaultdict(float), lambda r: (r[2] or "").lower()
    past = [r for r in rows if 91 <= (AS_OF - r[4]).days <= 455]
    for r in rows:
        if r[6]:
            continue
        age, own = (AS_OF - r[4]).days, [h for h in past if key(h) == key(r)]
        at_risk = sum(h[5] for h in own if not h[6] or (h[6] - h[4]).days > age)
        for h in own:
            if h[6] and (h[6] - h[4]).days > age:
                want[r[1], (r[4] + (h[6] - h[4])).replace(day=1)] += float(r[5] * h[7] / at_risk)
    got = {(r.facility_id, r.month): r.expected_cash for r in forecast.cash_forecast(*reconciled(spark, rows), AS_OF).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(abs(got[k] - want[k]) < 1e-6 * want[k] for k in want)


def test_suggestions_are_the_closest_fits(spark):
    rng = random.Random(4)
    insurers = ["Alder"] * 6 + ["alder", "Birch", None]  # one insurer has most rows
    rows = [
        (f"P{i}", "F1", rng.choice(insurers), rng.choice(["CAD", "CAD", "USD", None]), D(2024, 1, 1) + dt.timedelta(days=rng.randrange(90)),
         Decimal(rng.choice([100, 102, 98, 2000, 0, -5])) + Decimal(rng.randrange(300)) / 100, None, None)
        for i in range(300)
    ]
    core, clean = reconciled(spark, rows)
    deposits = [(f"T{i}", D(2024, 1, 1) + dt.timedelta(days=rng.randrange(200)), Decimal(rng.randint(9_700, 10_600)) / 100, "CAD", rng.choice(insurers)) for i in range(60)]
    deposits += [("EDGE", D(2024, 2, 1), Decimal(2000), "CAD", "Alder"), ("NODATE", None, Decimal(100), "CAD", "Alder")]
    got = suggestions.deposit_suggestions(spark.createDataFrame(deposits, "txn_id string, txn_date date, amount decimal(18,2), currency string, insurer string"), core, clean)
    want = []
    for txn, day, amount, currency, insurer in deposits:
        fits = [
            (abs(e - amount), abs((day - due).days), due, p, e)
            for p, _, i, c, due, e, _, _ in rows
            if day and i and insurer and i.lower() == insurer.lower() and c == currency and e > 0 and abs(e - amount) <= e * Decimal("0.02") and -5 <= (day - due).days <= 90
        ]
        want += [(txn, n, p, due, e, amount) for n, (_, _, due, p, e) in enumerate(sorted(fits)[:3], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 90
