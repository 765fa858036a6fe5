"""Borrowing base per credit facility.

Coded rules (``eligible_receivables``, ``borrowing_base_summary``): each
receivable row is paired with every reconciled row of its (policy, due
date); a pair is eligible when its facility is known and the pair is
unpaid or was paid within the facility's delinquency cutoff.  The
concentration figure is reported but feeds nothing, as in the legacy
report.

Documented rules (``uncollected_eligible``, ``insurer_concentration``,
``capped_borrowing_base``): only receivables that are still uncollected
and not past their cutoff count, each insurer is capped at the facility's
concentration limit, and every facility gets a row.

Facilities are a small dimension, joined as Spark decides; every fact
table is aggregated per facility before it meets the facility terms.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions import money
from factorlake.plans.documented import with_context


def eligible_receivables(staged_commissions: DataFrame, reconciled: DataFrame, staged_facilities: DataFrame) -> DataFrame:
    """Eligible (receivable row, reconciled row) pairs under the coded rules; a bag."""
    rc = reconciled.select(
        "policy_id",
        "commission_due_date",
        F.col("received_date").alias("_received_date"),
        F.col("dpd").alias("_dpd"),
    )
    terms = staged_facilities.select("facility_id", "delinquency_cutoff_days")
    return (
        staged_commissions.select("facility_id", "policy_id", "commission_due_date", "commission_amount")
        .join(rc, ["policy_id", "commission_due_date"], "left")
        .join(terms, "facility_id", "inner")
        .where(F.col("_received_date").isNull() | (F.col("_dpd") <= F.col("delinquency_cutoff_days")))
        .select("facility_id", "policy_id", "commission_due_date", "commission_amount")
    )


def eligible_totals(staged_commissions: DataFrame, reconciled: DataFrame, staged_facilities: DataFrame) -> DataFrame:
    """Per facility, the sum of ``commission_amount`` over all eligible pairs, without forming the pairs.

    Every receivable row of one (policy, due date) key and facility meets the
    same reconciled rows, so its amount counts once per eligible reconciled
    row of the key.  Both sides are aggregated first: receivable amounts per
    (key, facility, cutoff), reconciled rows per (key, receipt state, dpd).
    The join then sees a few rows per key, and a key repeated on many rows
    costs no more than any other.  Summing ``eligible_receivables`` per
    facility gives the same totals.
    """
    key = ["policy_id", "commission_due_date"]
    terms = staged_facilities.select("facility_id", "delinquency_cutoff_days")
    amounts = (
        staged_commissions.select(*key, "facility_id", "commission_amount")
        .join(terms, "facility_id", "inner")
        .groupBy(*key, "facility_id", "delinquency_cutoff_days")
        .agg(F.sum("commission_amount").alias("_amount"))
    )
    unpaid = F.col("received_date").isNull()
    receipts = reconciled.groupBy(
        *key, unpaid.alias("_unpaid"), F.when(~unpaid, F.col("dpd")).alias("_dpd")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    joined = amounts.join(receipts, key, "left")
    # no reconciled row at all (a NULL due date never pairs): paired once with nothing, so unpaid
    eligible = F.col("_rows").isNull() | F.col("_unpaid") | (F.col("_dpd") <= F.col("delinquency_cutoff_days"))
    weight = F.coalesce(F.col("_rows"), F.lit(1))
    return (
        joined.where(eligible)
        .groupBy("facility_id")
        .agg(F.sum(F.col("_amount") * weight).cast("decimal(28,2)").alias("_total"))
    )


def facility_figures(
    totals: DataFrame, as_of: dt.date | Column, total_col: str, capped_col: str, base_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Advance, reserve, base and headroom from unrounded terms, each rounded once at the end.

    ``totals`` carries the facility terms next to its total columns; columns named in
    ``keep`` are passed on behind the facility.
    """
    advance = F.col(base_col) * F.col("max_advance_rate")
    reserve = F.col(base_col) * F.col("reserve_rate")
    base = advance - reserve
    return totals.select(
        "facility_id",
        *keep,
        F.lit(as_of).alias("as_of_date"),
        money.money(total_col).alias("total_eligible"),
        money.money(capped_col).alias("total_after_conc"),
        money.money(advance).alias("advance"),
        money.money(reserve).alias("reserve"),
        money.money(base).alias("borrowing_base"),
        money.money(base - F.col("current_outstanding")).alias("headroom"),
    )


def borrowing_base_summary(
    staged_commissions: DataFrame, reconciled: DataFrame, staged_facilities: DataFrame, as_of: dt.date
) -> DataFrame:
    """Coded borrowing base: one row per facility with an eligible pair.

    The concentration figure takes the limit as a percentage of the total
    and is only reported; advance and reserve use the uncapped total.
    """
    totals = eligible_totals(staged_commissions, reconciled, staged_facilities)
    capped = F.least(F.col("_total"), F.col("_total") * F.col("concentration_limit_pct") * money.one_percent())
    with_terms = totals.join(staged_facilities, "facility_id").withColumn("_capped", capped)
    return facility_figures(with_terms, as_of, "_total", "_capped", "_total")


# ------------------------------------------------------------ documented


def uncollected_eligible(
    documented_reconciled: DataFrame, clean_commissions: DataFrame, staged_facilities: DataFrame, as_of: dt.date
) -> DataFrame:
    """Unmatched receivables not past their facility's cutoff and written by ``as_of``."""
    terms = (
        staged_facilities.where(F.col("delinquency_cutoff_days").isNotNull()).select("facility_id", "delinquency_cutoff_days")
    )
    unmatched = documented_reconciled.where(F.col("match_status") == "unmatched")
    return (
        with_context(unmatched, clean_commissions, ["facility_id", "insurer", "written_date"])
        .join(terms, "facility_id")
        .where(F.col("dpd") <= F.col("delinquency_cutoff_days"))
        .where(F.col("written_date").isNull() | (F.col("written_date") <= F.lit(as_of)))
        .select(
            "facility_id",
            F.lower("insurer").alias("insurer_key"),
            "policy_id",
            "commission_due_date",
            F.col("expected_amount").alias("commission_amount"),
            "dpd",
        )
    )


def insurer_concentration(uncollected: DataFrame, staged_facilities: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per facility and insurer: eligible amount, the facility cap, capped and excess amounts.

    Columns named in ``per``, such as a date, keep cases apart: each has totals and caps of its own.

    One aggregate per (facility, insurer), then a window over the facility;
    the window sees only the aggregated rows, a handful per facility.
    """
    from pyspark.sql import Window

    per_insurer = uncollected.groupBy("facility_id", *per, "insurer_key").agg(
        F.coalesce(F.sum("commission_amount"), money.zero()).alias("_eligible")
    )
    limits = staged_facilities.select("facility_id", "concentration_limit_pct")
    facility_total = F.sum("_eligible").over(Window.partitionBy("facility_id", *per))
    with_total = per_insurer.withColumn("_facility_total", facility_total).join(limits, "facility_id", "left")
    cap = money.money(F.col("concentration_limit_pct") * F.col("_facility_total"))
    capped = F.when(F.col("_cap").isNull(), F.col("_eligible")).otherwise(F.least(F.col("_eligible"), F.col("_cap")))
    return (
        with_total.withColumn("_cap", cap)
        .withColumn("_capped", capped)
        .select(
            "facility_id",
            *per,
            "insurer_key",
            money.money("_eligible").alias("eligible_amount"),
            money.money("_facility_total").alias("facility_total"),
            F.col("_cap").alias("cap_amount"),
            money.money("_capped").alias("capped_amount"),
            money.money(F.col("_eligible") - F.col("_capped")).alias("excess_amount"),
        )
    )


def capped_borrowing_base(concentration: DataFrame, staged_facilities: DataFrame, as_of: dt.date) -> DataFrame:
    """Documented borrowing base on capped totals; every facility gets a row."""
    return capped_borrowing_bases(concentration.withColumn("as_of_date", F.lit(as_of)), staged_facilities, [as_of])


def capped_borrowing_bases(concentration: DataFrame, staged_facilities: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The capped borrowing base on each of ``dates``, from concentrations with an ``as_of_date``."""
    key = ["facility_id", "as_of_date"]
    totals = concentration.groupBy(*key).agg(F.sum("eligible_amount").alias("_total"), F.sum("capped_amount").alias("_capped"))
    every = staged_facilities.withColumn("as_of_date", F.explode(F.array(*map(F.lit, dates))))
    filled = every.join(totals, key, "left").withColumns(
        {"_total": F.coalesce("_total", money.zero()), "_capped": F.coalesce("_capped", money.zero())}
    )
    return facility_figures(filled, F.col("as_of_date"), "_total", "_capped", "_capped")


def borrowing_base_comparison(coded: DataFrame, documented: DataFrame, staged_facilities: DataFrame) -> DataFrame:
    """Base and headroom per facility under both rule sets, and their difference."""
    c = coded.select("facility_id", F.col("borrowing_base").alias("coded_base"), F.col("headroom").alias("coded_headroom"))
    d = documented.select(
        "facility_id", F.col("borrowing_base").alias("documented_base"), F.col("headroom").alias("documented_headroom")
    )
    return (
        staged_facilities.select("facility_id")
        .join(c, "facility_id", "left")
        .join(d, "facility_id", "left")
        .select(
            "facility_id",
            "coded_base",
            "coded_headroom",
            "documented_base",
            "documented_headroom",
            money.money(F.col("documented_base") - F.col("coded_base")).alias("base_difference"),
        )
    )

