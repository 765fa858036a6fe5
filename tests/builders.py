"""Small feeds built row by row for operator tests.

The policies, insurers and bank lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from factorlake import schemas

D = dt.date


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def receivable(policy="A-POL1", number="POL1", insurer="Alder", due=D(2024, 3, 1), amount=100, facility="F1",
               written=D(2024, 1, 1), status="active", currency="CAD"):
    return (policy, facility, insurer, "Made Up Ltd", number, due, money(amount), written, status, currency,
            f"{insurer} COMM {number}")


def line(txn="T1", date=D(2024, 3, 1), amount=100, memo="DEP Alder COMM POL1", currency="CAD", account="CA-0001"):
    return (txn, date, money(amount), currency, memo, account)


def facility(fid="F1", adv="0.80", res="0.05", limit="0.40", cutoff=30, outstanding="50.00", currency="CAD"):
    return (fid, "Made Up Capital", money(adv), money(res), money(limit), cutoff, money(outstanding), currency)


def feeds(spark, receivables, lines, facilities=None):
    pc = spark.createDataFrame(receivables, schemas.RAW_COMMISSIONS)
    bt = spark.createDataFrame(lines, schemas.RAW_BANK)
    fac = spark.createDataFrame(facilities if facilities is not None else [facility()], schemas.RAW_FACILITIES)
    return pc, bt, fac
