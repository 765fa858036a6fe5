"""Documented reconciliation: one-to-one matching of deposits to receivables.

Inputs are the documented staging (``clean_codes`` receivables and
``parse_memo`` bank lines).  The steps:

* ``graded_candidates`` -- every (receivable, deposit) pair that could
  settle each other: same policy number and currency, deposit from 5 days
  before to 90 days after the due date and not after the as-of date,
  graded 1.00 when the insurers agree and 0.80 otherwise;
* ``one_to_one_match`` -- greedy matching inside the 2% band, each side
  used at most once;
* ``short_and_over_pay`` -- greedy matching of what is left, without the
  band, labelling short and over payments;
* ``unmatched_deposits`` and ``documented_reconciled`` -- what settles
  nothing, and one status row per receivable.

The candidate join is salted on (policy number, currency) because a group
policy's member remittances put a large share of all deposits on one key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.functions import money
from factorlake.operators import matching
from factorlake.operators.skew import SALT, SPLITS, salted_join
from factorlake.session import materialize

# Deposit window around the due date, in days.
EARLIEST_DAYS = -5
LATEST_DAYS = 90

# Columns by which the candidate join leaves its pairs partitioned.
SLICES = [*matching.GROUP, SALT, SPLITS]

# Columns of a receivable that reports on the reconciliation read.
CONTEXT = ["insurer", "facility_id", "written_date"]

CANDIDATE_COLUMNS = [
    "policy_id",
    "commission_due_date",
    "txn_id",
    "expected_amount",
    "received_date",
    "received_amount",
    "day_diff",
    "confidence",
]


def matchable_receivables(clean_commissions: DataFrame) -> DataFrame:
    return clean_commissions.where(
        F.col("commission_amount").isNotNull() & F.col("commission_due_date").isNotNull()
    ).select(
        "policy_id",
        "commission_due_date",
        F.col("commission_amount").alias("expected_amount"),
        F.upper(F.trim("policy_number")).alias(matching.GROUP[0]),
        F.col("currency").alias(matching.GROUP[1]),
        F.col("insurer").alias("_r_insurer"),
    ).where(F.col(matching.GROUP[0]).isNotNull() & F.col(matching.GROUP[1]).isNotNull())


def _deposits(staged_lines: DataFrame, as_of: dt.date) -> DataFrame:
    return staged_lines.where((F.col("amount") > 0) & (F.col("txn_date") <= F.lit(as_of))).select(
        "txn_id",
        F.col("txn_date").alias("received_date"),
        F.col("amount").alias("received_amount"),
        F.col("policy_number").alias(matching.GROUP[0]),
        F.col("currency").alias(matching.GROUP[1]),
        F.col("insurer").alias("_d_insurer"),
    ).where(F.col(matching.GROUP[0]).isNotNull() & F.col(matching.GROUP[1]).isNotNull())


def candidate_pairs(clean_commissions: DataFrame, staged_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Graded candidate pairs, keeping the columns by which they are grouped and partitioned for the matcher."""
    deposits = _deposits(staged_lines, as_of)
    receivables = matchable_receivables(clean_commissions)
    day_diff = F.datediff(F.col("l.received_date"), F.col("s.commission_due_date"))
    joined = salted_join(
        deposits,
        receivables,
        matching.GROUP,
        condition=day_diff.between(EARLIEST_DAYS, LATEST_DAYS),
        keep_salt=True,
    )
    same_insurer = (
        F.col("_r_insurer").isNotNull() & F.col("_d_insurer").isNotNull() & (F.lower("_r_insurer") == F.lower("_d_insurer"))
    )
    return joined.select(
        "policy_id",
        "commission_due_date",
        "txn_id",
        "expected_amount",
        "received_date",
        "received_amount",
        F.datediff("received_date", "commission_due_date").alias("day_diff"),
        F.when(same_insurer, F.lit(Decimal("1.00"))).otherwise(F.lit(Decimal("0.80"))).cast(schemas.CONFIDENCE).alias("confidence"),
        *SLICES,
    )


def graded_candidates(clean_commissions: DataFrame, staged_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """All (receivable, deposit) pairs that could settle each other, graded by confidence."""
    return candidate_pairs(clean_commissions, staged_lines, as_of).select(*CANDIDATE_COLUMNS)


@dataclass
class Matching:
    """Both matching passes over the same candidates."""

    first: DataFrame  # one_to_one_match, with group columns
    second: DataFrame  # short_and_over_pay, with group columns


def _in_band() -> Column:
    return (F.col("expected_amount") > 0) & money.within_tolerance("expected_amount", "received_amount")


def first_pass(clean_commissions: DataFrame, staged_lines: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame, int]:
    """All candidates, the pairs matched inside the band, and the most receivables of one group."""
    candidates = candidate_pairs(clean_commissions, staged_lines, as_of)
    k = matching.largest_group(matchable_receivables(clean_commissions))
    return candidates, materialize(matching.greedy_match(candidates.where(_in_band()), k, slices=SLICES), "first-pass"), k


def match(clean_commissions: DataFrame, staged_lines: DataFrame, as_of: dt.date) -> Matching:
    """Match inside the band first, then what is left over outside it.

    Both are turns of one greedy matching, so the candidates are never written.
    """
    return match_on_dates(clean_commissions, staged_lines, [as_of])[as_of]


def match_on_dates(clean_commissions: DataFrame, staged_lines: DataFrame, dates: list[dt.date]) -> dict[dt.date, Matching]:
    """``match`` for each of ``dates``; the candidates are made and sorted once for all."""
    dates = sorted(set(dates))
    candidates = candidate_pairs(clean_commissions, staged_lines, dates[-1]).drop("day_diff")
    k = matching.largest_group(matchable_receivables(clean_commissions))
    turn = F.when(_in_band(), 0).otherwise(1)
    if len(dates) == 1:
        return {dates[0]: _by_turn(materialize(matching.greedy_match(candidates, k, turn, SLICES), "matched-pairs"))}
    since = F.size(F.filter(F.array(*map(F.lit, dates)), lambda day: day < F.col("received_date")))
    pairs = materialize(matching.greedy_match(candidates, k, turn, SLICES, since, len(dates)), "matched-pairs")
    of_date = {day: F.array_contains(matching.MATCHINGS, i) for i, day in enumerate(dates)}
    return {day: _by_turn(pairs.where(accepted).drop(matching.MATCHINGS)) for day, accepted in of_date.items()}


def _by_turn(pairs: DataFrame) -> Matching:
    short = F.col("received_amount") < F.col("expected_amount") * F.lit(money.SHORT_PAY_RATIO)
    return Matching(
        first=pairs.where(F.col(matching.TURN) == 0).drop(matching.TURN),
        second=pairs.where(F.col(matching.TURN) == 1).drop(matching.TURN).withColumn(
            "pay_type", F.when(short, F.lit("Short Pay")).otherwise(F.lit("Over Pay"))
        ),
    )


def one_to_one_match(m: Matching) -> DataFrame:
    return m.first.select(
        "policy_id", "commission_due_date", "txn_id", "expected_amount", "received_date", "received_amount", "confidence"
    )


def short_and_over_pay(m: Matching) -> DataFrame:
    return m.second.select(
        "policy_id",
        "commission_due_date",
        "txn_id",
        "expected_amount",
        "received_date",
        "received_amount",
        "confidence",
        "pay_type",
    )


def matched_pairs(m: Matching) -> DataFrame:
    """Both passes as one frame with a ``match_status``."""
    first = one_to_one_match(m).withColumn("match_status", F.lit("matched"))
    second = short_and_over_pay(m).select(
        "policy_id",
        "commission_due_date",
        "txn_id",
        "expected_amount",
        "received_date",
        "received_amount",
        "confidence",
        F.when(F.col("pay_type") == "Short Pay", F.lit("short_pay")).otherwise(F.lit("over_pay")).alias("match_status"),
    )
    return first.unionByName(second)


def documented_reconciled(clean_commissions: DataFrame, m: Matching, as_of: dt.date) -> DataFrame:
    """One row per receivable: matched, short_pay, over_pay or unmatched."""
    return reconciled_in_context(clean_commissions, m, as_of).select(*schemas.DOCUMENTED_RECONCILED.fieldNames())


def reconciled_in_context(clean_commissions: DataFrame, m: Matching, as_of: dt.date) -> DataFrame:
    """``documented_reconciled`` with what reports read of each receivable, so that they need not join it again."""
    pairs = matched_pairs(m).select(
        *matching.RECEIVABLE,
        "txn_id",
        F.col("received_date"),
        F.col("received_amount"),
        F.col("confidence"),
        F.col("match_status"),
    )
    joined = clean_commissions.select(*matching.RECEIVABLE, *CONTEXT, F.col("commission_amount").alias("expected_amount")).join(
        pairs, matching.RECEIVABLE, "left"
    )
    return joined.select(
        "policy_id",
        "commission_due_date",
        "txn_id",
        "expected_amount",
        "received_date",
        "received_amount",
        money.shortfall("expected_amount", "received_amount").alias("shortfall"),
        money.days_past_due("commission_due_date", "received_date", as_of).alias("dpd"),
        F.coalesce("confidence", F.lit(Decimal("0.00"))).cast(schemas.CONFIDENCE).alias("match_confidence"),
        F.coalesce("match_status", F.lit("unmatched")).alias("match_status"),
        *CONTEXT,
    )


def with_context(reconciled: DataFrame, clean_commissions: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``columns`` of each receivable to its row of ``reconciled``, by a join only if some are not there yet."""
    missing = [c for c in columns if c not in reconciled.columns]
    if not missing:
        return reconciled
    return reconciled.join(clean_commissions.select(*matching.RECEIVABLE, *missing), matching.RECEIVABLE)


def unmatched_deposits(staged_lines: DataFrame, m: Matching, as_of: dt.date) -> DataFrame:
    """Deposits up to ``as_of`` (or undated) that neither pass matched."""
    used = m.first.select("txn_id").unionByName(m.second.select("txn_id"))
    return (
        staged_lines.where((F.col("amount") > 0) & (F.col("txn_date").isNull() | (F.col("txn_date") <= F.lit(as_of))))
        .join(used, "txn_id", "left_anti")
    )


def data_as_of_date(raw_bank: DataFrame, today: dt.date) -> DataFrame:
    """The earlier of ``today`` and the latest bank date; ``today`` when no line is dated."""
    return raw_bank.agg(F.max("txn_date").alias("_latest")).select(
        F.least(F.lit(today), F.coalesce(F.col("_latest"), F.lit(today))).alias("as_of_date")
    )
