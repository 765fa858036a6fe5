"""Likely receivables for deposits that matching could not place.

Such a deposit's memo lacks or misstates the policy number, which leaves insurer,
currency, amount and date to go by.  None of them is selective alone: the largest
insurer has a fifth of all receivables.  So amounts are cut into bands that grow with
the amount as the tolerance does, and due dates into spans as long as the payment
window.  A deposit looks into the two bands and two spans at most that it can fit.

Bands fill up as the tables grow, and only the closest receivables count.  So large
tables are searched in narrow bands first.  A deposit that finds enough there, nearer than
anything outside could be, is done; the others go on to bands ``STEP`` times as wide.
What each deposit is compared with thus stays bounded, and the work grows with the rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import money
from factorlake.operators.matching import RECEIVABLE
from factorlake.plans.documented import EARLIEST_DAYS, LATEST_DAYS
from factorlake.session import materialize

LOW, HIGH = 1 - float(money.TOLERANCE), 1 + float(money.TOLERANCE)
BAND = math.log(HIGH / LOW)
SPAN = LATEST_DAYS - EARLIEST_DAYS + 1
PLACE = ["_insurer", "_currency", "_band", "_span"]
STEP = 16
ROWS = 250_000  # receivables up to which the widest bands hold few enough
MARGIN = 1e-9  # rounding of logarithms must not hide a band; the exact test follows


def _band(amount: Column, width: float = BAND) -> Column:
    return F.floor(F.log(amount.cast("double")) / width)


def _span(day: Column) -> Column:
    return F.floor(F.unix_date(day) / SPAN)


def _closest(deposits: DataFrame, unpaid: DataFrame, width: float, best: int) -> DataFrame:
    """The ``best`` closest receivables of each deposit, by bands of ``width``.

    In bands narrower than the tolerance, a deposit looks half a band to either side at
    least; only receivables within that reach are returned.
    """
    amount = F.col("received_amount")
    days = F.datediff("txn_date", "commission_due_date")
    fits = money.within_tolerance("expected_amount", "received_amount") & days.between(EARLIEST_DAYS, LATEST_DAYS)
    away = F.abs(F.col("expected_amount") - amount)
    if width < BAND:
        low, high = amount * math.exp(-width / 2), amount * math.exp(width / 2)
        fits &= away < amount * ((1 - math.exp(-width / 2)) * (1 - MARGIN))
    else:
        low, high = amount / HIGH, amount / LOW
    bands = F.sequence(_band(low * (1 - MARGIN), width), _band(high * (1 + MARGIN), width))
    looking = deposits.withColumn("_band", F.explode(bands)).withColumn("_span", F.explode(F.sequence("_first_span", "_last_span")))
    looking = looking.drop("_first_span", "_last_span")
    closest = Window.partitionBy("txn_id").orderBy(away, F.abs(days), "commission_due_date", "policy_id")
    met = looking.join(unpaid.withColumn("_band", _band(F.col("expected_amount"), width)), PLACE).where(fits)
    return met.withColumn("suggestion", F.row_number().over(closest)).where(F.col("suggestion") <= best)


def deposit_suggestions(unmatched: DataFrame, reconciled: DataFrame, clean_commissions: DataFrame, best: int = 3, rows: int = ROWS) -> DataFrame:
    """The ``best`` likeliest unpaid receivables of each unmatched deposit.

    A receivable fits when insurer (ignoring case) and currency are equal, the amount is
    within the tolerance and the date within the payment window.  The closest amount comes
    first, then the closest date, the earlier due date and the smaller policy id.  One
    receivable may be suggested for several deposits; a deposit that nothing fits has no row.
    Narrow bands are used for more than ``rows`` unpaid receivables.
    """
    who = clean_commissions.select(*RECEIVABLE, F.lower("insurer").alias("_insurer"), F.col("currency").alias("_currency"))
    unpaid = reconciled.where("match_status = 'unmatched' AND expected_amount > 0").select(*RECEIVABLE, "expected_amount").join(who, RECEIVABLE)
    unpaid = unpaid.dropna(subset=["_insurer", "_currency"]).withColumn("_span", _span(F.col("commission_due_date")))
    # of receivables that differ in nothing but the policy, only the first few can be suggested
    alike = Window.partitionBy("_insurer", "_currency", "expected_amount", "commission_due_date").orderBy("policy_id")
    unpaid = unpaid.withColumn("_rn", F.row_number().over(alike)).where(F.col("_rn") <= best).drop("_rn")
    unpaid = materialize(unpaid, "unpaid")

    day = F.col("txn_date")
    deposits = unmatched.select(
        "txn_id", "txn_date", F.col("amount").alias("received_amount"), F.lower("insurer").alias("_insurer"), F.col("currency").alias("_currency"),
        _span(F.date_sub(day, LATEST_DAYS)).alias("_first_span"), _span(F.date_sub(day, EARLIEST_DAYS)).alias("_last_span"),
    )
    deposits = materialize(deposits.dropna(subset=["txn_date", "_insurer", "_currency"]), "deposits")

    columns = ["txn_id", "suggestion", *RECEIVABLE, "expected_amount", "received_amount"]
    found = []
    for level in range(math.ceil(math.log(max(1, unpaid.count() / rows), STEP)), 0, -1):
        near = _closest(deposits, unpaid, BAND / STEP**level, best)
        enough = F.count(F.lit(1)).over(Window.partitionBy("txn_id")) == best
        found.append(materialize(near.withColumn("_enough", enough).where("_enough").select(*columns), "suggestions"))
        deposits = materialize(deposits.join(found[-1].where("suggestion = 1").select("txn_id"), "txn_id", "left_anti"), "deposits")
    return reduce(DataFrame.unionAll, [*found, _closest(deposits, unpaid, BAND, best).select(*columns)])
