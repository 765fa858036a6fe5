"""Money, rate and date arithmetic as exact decimal column expressions.

All constants are ``Decimal`` literals: a Python float would turn the
expression into a double and blur the edges of the tolerance band.
Rounding is half away from zero, which is what a decimal cast does.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake import schemas

# Matching tolerance: a deposit settles an instalment within 2% of the expected amount.
TOLERANCE = Decimal("0.02")
SHORT_PAY_RATIO = Decimal("0.98")
OVER_PAY_RATIO = Decimal("1.02")


def zero() -> Column:
    """Decimal zero with two places."""
    return F.lit(Decimal("0.00"))


def one_percent() -> Column:
    return F.lit(Decimal("0.01"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column) -> Column:
    """Round to two places, half away from zero, as ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast(schemas.MONEY)


def to_rate(c: str | Column) -> Column:
    """Round to four places as ``decimal(5,4)``; too large a value fails."""
    return F.round(_col(c), 4).cast(schemas.RATE)


def to_pct(c: str | Column) -> Column:
    """Round to two places as ``decimal(5,2)``; too large a value fails."""
    return F.round(_col(c), 2).cast(schemas.PCT)


def within_tolerance(expected: str | Column, received: str | Column, tolerance: Decimal = TOLERANCE) -> Column:
    """``|expected - received| <= tolerance x expected``; never true for a negative expected amount."""
    e, r = _col(expected), _col(received)
    return F.abs(e - r) <= e * F.lit(tolerance)


def shortfall(expected: str | Column, received: str | Column) -> Column:
    """Expected minus received, NULL taken as zero; negative when overpaid."""
    return (F.coalesce(_col(expected), zero()) - F.coalesce(_col(received), zero())).cast(schemas.MONEY)


def days_past_due(due: str | Column, received: str | Column, as_of: dt.date) -> Column:
    """Days from due date to receipt, or to ``as_of`` without one; at least 0.

    A NULL due date gives 0, because ``greatest`` skips NULLs.
    """
    end = F.coalesce(_col(received), F.lit(as_of))
    return F.greatest(F.lit(0), F.datediff(end, _col(due))).cast("int")


def money(c: str | Column) -> Column:
    """Cast an exact decimal result to ``decimal(18,2)``, rounding half away from zero."""
    return _col(c).cast(schemas.MONEY)


def confidence(value: str) -> Column:
    return F.lit(Decimal(value)).cast(schemas.CONFIDENCE)
