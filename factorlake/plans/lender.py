"""Reports for the lender: how the borrowing base comes about, and what the loss of an insurer would cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import money
from factorlake.plans.borrowing_base import facility_figures
from factorlake.plans.documented import with_context

EXCLUSIONS = ["collected", "not_written", "past_cutoff"]


def borrowing_base_certificate(
    documented_reconciled: DataFrame, clean_commissions: DataFrame, concentration: DataFrame, capped_base: DataFrame, staged_facilities: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per facility: gross - collected - not_written - past_cutoff = eligible, less what is over the
    insurer limits, then borrowing base and headroom.

    A receivable counts under the first reason that excludes it.  Facilities without
    receivables are listed with 0.00; receivables of unknown facilities are left out.
    """
    terms = staged_facilities.select("facility_id", "delinquency_cutoff_days")
    rows = with_context(documented_reconciled, clean_commissions, ["facility_id", "written_date"]).join(terms, "facility_id")
    state = (
        F.when(F.col("match_status") != "unmatched", "collected")
        .when(F.col("written_date") > F.lit(as_of), "not_written")
        .when(F.col("dpd") <= F.col("delinquency_cutoff_days"), "eligible")
        .otherwise("past_cutoff")
    )
    amount = F.col("expected_amount")
    sums = [F.sum(F.when(F.col("state") == s, amount)).alias(s) for s in (*EXCLUSIONS, "eligible")]
    walk = rows.withColumn("state", state).groupBy("facility_id").agg(F.sum(amount).alias("gross"), *sums)
    over = concentration.groupBy("facility_id").agg(F.sum("excess_amount").alias("over_limit"))
    filled = [money.money(F.coalesce(c, money.zero())).alias(c) for c in ("gross", *EXCLUSIONS, "eligible", "over_limit")]
    return (
        capped_base.select("facility_id", "total_after_conc", "borrowing_base", "headroom")
        .join(walk, "facility_id", "left")
        .join(over, "facility_id", "left")
        .select("facility_id", *filled, "total_after_conc", "borrowing_base", "headroom")
    )


def insurer_loss_stress(concentration: DataFrame, capped_base: DataFrame, staged_facilities: DataFrame, as_of: dt.date) -> DataFrame:
    """Base and headroom of each facility without one of its insurers, for every insurer it has.

    Without an insurer the facility's total falls, and with it the cap of all the others.
    What they keep is the sum of those under the new cap, plus the cap for each one above it.
    Both come from running totals over the facility's insurers and its new caps in order of
    size, so insurers are never paired with each other.
    """
    limits = staged_facilities.select("facility_id", "concentration_limit_pct")
    left = F.col("facility_total") - F.col("eligible_amount")
    cases = concentration.select("facility_id", "insurer_key", "eligible_amount", "facility_total").join(limits, "facility_id")
    cases = cases.withColumn("cap", money.money(F.col("concentration_limit_pct") * left))
    lines = cases.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.col("eligible_amount").alias("size"), F.lit(1).alias("insurers"), F.lit(False).alias("is_case")),
                F.struct(F.col("cap").alias("size"), F.lit(0).alias("insurers"), F.lit(True).alias("is_case")),
            )
        ).alias("line"),
    ).select("*", "line.*")
    facility = Window.partitionBy("facility_id")
    up_to_size = facility.orderBy("size").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    under = F.sum(F.when(~F.col("is_case"), F.col("eligible_amount")).otherwise(money.zero())).over(up_to_size)
    above = F.sum("insurers").over(facility) - F.sum("insurers").over(up_to_size)
    capped = under + F.col("cap") * above - F.least("eligible_amount", "cap")
    after = lines.withColumn("_capped", F.when(F.col("cap").isNull(), left).otherwise(capped).cast("decimal(28,2)")).where("is_case")
    after = after.select("facility_id", "insurer_key", "_capped").join(staged_facilities, "facility_id")
    figures = facility_figures(after, as_of, "_capped", "_capped", "_capped", keep=["insurer_key"])
    before = capped_base.select("facility_id", F.col("borrowing_base").alias("_before"))
    return figures.join(before, "facility_id").select(
        "facility_id",
        "insurer_key",
        F.col("total_after_conc").alias("eligible_after"),
        F.col("borrowing_base").alias("base_after"),
        F.col("headroom").alias("headroom_after"),
        money.money(F.col("_before") - F.col("borrowing_base")).alias("base_loss"),
    )
