"""Cash that open receivables are expected to bring, from how each insurer has paid.

An insurer's payment curve says, for an instalment still unpaid a number of days after
its due date, which share of it arrives on each later day.  Instalments never paid stay
in the curve as money at risk, so a bad payer's open items are worth less.  Days can
only lie within the matching window, so a curve has fewer than a hundred of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.plans.documented import EARLIEST_DAYS, LATEST_DAYS, with_context

# Due dates of the history, in days before the as-of date: a year whose payment window is over.
HISTORY_DAYS = (91, 455)


def payment_curve(history: DataFrame) -> DataFrame:
    """(insurer_key, age, days, share): what arrives ``days`` after the due date of each unit still unpaid at ``age``.

    ``history`` has insurer_key, lag (NULL if unpaid), expected_amount and received_amount.
    """
    by_lag = history.groupBy("insurer_key", "lag").agg(F.sum("expected_amount").alias("expected"), F.sum("received_amount").alias("paid"))
    later = Window.partitionBy("insurer_key").orderBy(F.desc_nulls_first("lag")).rowsBetween(Window.unboundedPreceding, 0)
    # money at risk before each lag: all that was paid then or later, or never
    steps = by_lag.withColumn("at_risk", F.sum("expected").over(later)).where("lag IS NOT NULL")
    before = Window.partitionBy("insurer_key").orderBy("lag")
    steps = steps.withColumn("previous", F.coalesce(F.lag("lag").over(before), F.lit(EARLIEST_DAYS - 1)))
    ages = steps.select(F.col("insurer_key").alias("_insurer"), "at_risk", F.explode(F.sequence("previous", F.col("lag") - 1)).alias("age"))
    paid = steps.where("paid > 0").select("insurer_key", F.col("lag").alias("days"), "paid")
    joined = ages.join(paid, F.col("_insurer").eqNullSafe(F.col("insurer_key")) & (F.col("days") > F.col("age")))
    return joined.select("insurer_key", "age", "days", (F.col("paid").cast("double") / F.col("at_risk").cast("double")).alias("share"))


def cash_forecast(reconciled: DataFrame, clean_commissions: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected cash per facility and month from every unpaid instalment, due or not yet due.

    ``reconciled`` is the documented reconciliation for ``as_of``.  A NULL facility or
    insurer is a group of its own; insurers without history bring nothing.
    """
    rows = with_context(reconciled.where("expected_amount > 0"), clean_commissions, ["facility_id", "insurer"])
    rows = rows.withColumn("insurer_key", F.lower("insurer"))
    age = F.datediff(F.lit(as_of), "commission_due_date")
    history = rows.where(age.between(*HISTORY_DAYS)).withColumn("lag", F.datediff("received_date", "commission_due_date"))
    curve = payment_curve(history)

    # one row per facility, insurer and due date meets the curve, however many instalments fall on it
    unpaid = rows.where("match_status = 'unmatched'").groupBy("facility_id", "insurer_key", "commission_due_date").agg(F.sum("expected_amount").alias("owed"))
    unpaid = unpaid.withColumn("_age", F.greatest(age, F.lit(EARLIEST_DAYS - 1))).where(F.col("_age") < LATEST_DAYS)
    curve = curve.withColumnRenamed("insurer_key", "_insurer")
    due = unpaid.join(curve, F.col("insurer_key").eqNullSafe(F.col("_insurer")) & (F.col("_age") == F.col("age")))
    month = F.trunc(F.date_add("commission_due_date", F.col("days")), "month")
    return due.groupBy("facility_id", month.alias("month")).agg(F.sum(F.col("owed").cast("double") * F.col("share")).alias("expected_cash"))
