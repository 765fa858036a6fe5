"""Leftover cash applied to open instalments, oldest first.

One-to-one matching leaves deposits that pay a part of an instalment, or several at
once.  Here deposits and instalments with the same policy number and currency form a
pool.  Laid end to end in order, each covers a stretch of money; a deposit pays the
instalments whose stretches its own overlaps.

A pool may hold a large share of all deposits, so nothing works through a pool row by
row.  Positions come from daily totals, of which a pool has one a day at most, and from
running totals within a day.  Days whose stretches overlap find each other first; only
their rows are then compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.operators.matching import RECEIVABLE

POOL = ["_pool_policy", "_pool_currency"]
AMOUNT = "decimal(38,2)"


def stretches(rows: DataFrame, day: str, tie_breaker: str, amount: str) -> DataFrame:
    """Add ``start`` and ``end``, where each row's amount lies in its pool, and ``day_start`` and ``day_end`` of its day."""
    days = rows.groupBy(*POOL, day).agg(F.sum(amount).cast(AMOUNT).alias("_total"))
    so_far = Window.partitionBy(*POOL).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("day_end", F.sum("_total").over(so_far).cast(AMOUNT))
    days = days.withColumn("day_start", (F.col("day_end") - F.col("_total")).cast(AMOUNT)).drop("_total")
    today = Window.partitionBy(*POOL, day).orderBy(tie_breaker).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(days, [*POOL, day]).withColumn("end", (F.col("day_start") + F.sum(amount).over(today)).cast(AMOUNT))
    return placed.withColumn("start", (F.col("end") - F.col(amount)).cast(AMOUNT))


def _overlap(a: str, b: str, start: str, end: str):
    return (F.col(f"{a}.{start}") < F.col(f"{b}.{end}")) & (F.col(f"{b}.{start}") < F.col(f"{a}.{end}"))


def apply_oldest_first(receivables: DataFrame, deposits: DataFrame) -> DataFrame:
    """One row per deposit and instalment that it pays something of.

    ``receivables`` holds the pool columns, ``policy_id``, ``commission_due_date`` and
    ``owed``; ``deposits`` the pool columns, ``txn_id``, ``txn_date`` and ``paid``; all
    amounts are positive.  ``receivable_open`` and ``deposit_left`` are what remains of
    each afterwards.
    """
    owed = stretches(receivables, "commission_due_date", "policy_id", "owed")
    paid = stretches(deposits, "txn_date", "txn_id", "paid")
    due_days = owed.select(*POOL, "commission_due_date", "day_start", "day_end").distinct()
    pay_days = paid.select(*POOL, "txn_date", "day_start", "day_end").distinct()
    same_pool = (F.col(f"d.{POOL[0]}") == F.col(f"r.{POOL[0]}")) & (F.col(f"d.{POOL[1]}") == F.col(f"r.{POOL[1]}"))
    meeting = pay_days.alias("d").join(due_days.alias("r"), same_pool & _overlap("d", "r", "day_start", "day_end"))
    meeting = meeting.select(*[f"d.{c}" for c in POOL], "txn_date", "commission_due_date", F.col("r.day_start").alias("due_start"), F.col("r.day_end").alias("due_end"))

    paying = paid.join(meeting, [*POOL, "txn_date"]).where("start < due_end AND due_start < end")
    same_day = same_pool & (F.col("d.commission_due_date") == F.col("r.commission_due_date"))
    applied = paying.alias("d").join(owed.alias("r"), same_day & _overlap("d", "r", "start", "end"))
    until, since = F.least("d.end", "r.end"), F.greatest("d.start", "r.start")
    return applied.select(
        "r.policy_id",
        "r.commission_due_date",
        "d.txn_id",
        (until - since).cast(schemas.MONEY).alias("applied_amount"),
        (F.col("r.end") - until).cast(schemas.MONEY).alias("receivable_open"),
        (F.col("d.end") - until).cast(schemas.MONEY).alias("deposit_left"),
    )


def oldest_first(clean_commissions: DataFrame, staged_lines: DataFrame, matched: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the deposits up to ``as_of`` that ``matched`` leaves over to the instalments due by then that it leaves open."""
    receivables = (
        clean_commissions.where((F.col("commission_amount") > 0) & (F.col("commission_due_date") <= F.lit(as_of)))
        .join(matched.select(*RECEIVABLE), RECEIVABLE, "left_anti")
        .select(F.upper(F.trim("policy_number")).alias(POOL[0]), F.col("currency").alias(POOL[1]), *RECEIVABLE, F.col("commission_amount").alias("owed"))
    )
    deposits = (
        staged_lines.where((F.col("amount") > 0) & (F.col("txn_date") <= F.lit(as_of)))
        .join(matched.select("txn_id"), "txn_id", "left_anti")
        .select(F.col("policy_number").alias(POOL[0]), F.col("currency").alias(POOL[1]), "txn_id", "txn_date", F.col("amount").alias("paid"))
    )
    return apply_oldest_first(receivables.dropna(subset=POOL), deposits.dropna(subset=POOL))
