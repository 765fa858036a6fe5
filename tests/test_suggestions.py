"""Suggestions for unmatched deposits stay the same however finely amounts are cut."""

import datetime as dt
import random

from builders import D, feeds, line, receivable
from factorlake.operators import staging
from factorlake.plans import documented, suggestions


def test_narrow_bands_find_the_closest_receivables(spark):
    rnd = random.Random(5)
    owed = [receivable(policy=f"P{i}", number=f"POL{i}", due=D(2024, 3, 1) + dt.timedelta(days=rnd.randint(0, 60)), amount=rnd.choice([500, rnd.randint(980, 1020)]))
            for i in range(120)]
    paid = [line(txn=f"T{i}", date=D(2024, 4, 10) + dt.timedelta(days=rnd.randint(0, 9)), amount=rnd.choice([500, 503, rnd.randint(970, 1040)]), memo="DEP Alder COMM") for i in range(30)]
    pc, bt, _ = feeds(spark, owed, paid)
    clean, lines, as_of = staging.clean_codes(pc).rows, staging.parse_memo(bt).rows, D(2024, 6, 30)
    m = documented.match(clean, lines, as_of)
    args = documented.unmatched_deposits(lines, m, as_of), documented.documented_reconciled(clean, m, as_of), clean

    expected = set()
    for txn, day, amount, *_ in paid:
        fits = [(abs(r[6] - amount), abs((day - r[5]).days), r[5], r[0]) for r in owed if abs(r[6] - amount) * 50 <= r[6] and -5 <= (day - r[5]).days <= 90]
        expected |= {(txn, rank, policy, due) for rank, (_, _, due, policy) in enumerate(sorted(fits)[:3], 1)}
    for rows in (1, 10**9):
        got = suggestions.deposit_suggestions(*args, rows=rows).collect()
        assert sorted(tuple(r)[:4] for r in got) == sorted(expected)
