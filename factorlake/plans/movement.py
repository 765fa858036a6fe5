"""How eligible receivables moved between dates: a roll-forward, and exposure per insurer.

Inputs are results of the documented rules for single dates, so every figure here can be
traced to the report of its day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import money
from factorlake.operators.matching import RECEIVABLE

MOVEMENTS = ["newly_written", "reopened", "collected", "aged_out"]


def eligible_rollforward(
    opening: DataFrame, closing: DataFrame, closing_reconciled: DataFrame, clean_commissions: DataFrame, bases: tuple[DataFrame, DataFrame], staged_facilities: DataFrame, from_date: dt.date
) -> DataFrame:
    """Per facility: opening + newly_written + reopened - collected - aged_out = closing, and the change of the base.

    ``opening`` and ``closing`` are the uncollected eligible receivables of both dates,
    ``bases`` the capped borrowing bases.  A receivable that is open only later was written
    since ``from_date``, or its earlier deposit now settles another one.  One that is open
    only earlier has been paid since, or grew too old or otherwise ineligible.
    """
    columns = [*RECEIVABLE, "facility_id", "commission_amount"]
    both = opening.select(*columns, F.lit(1).alias("was"), F.lit(0).alias("is")).unionAll(closing.select(*columns, F.lit(0), F.lit(1)))
    state = both.groupBy(*columns).agg(F.max("was").alias("was"), F.max("is").alias("is"))
    moved = state.where("was <> is").join(clean_commissions.select(*RECEIVABLE, "written_date"), RECEIVABLE)
    moved = moved.join(closing_reconciled.select(*RECEIVABLE, "match_status"), RECEIVABLE)
    written, paid = F.col("written_date") > F.lit(from_date), F.col("match_status") != "unmatched"
    kind = F.when(F.col("is") == 1, F.when(written, "newly_written").otherwise("reopened")).otherwise(F.when(paid, "collected").otherwise("aged_out"))
    moved = moved.select("facility_id", "commission_amount", kind.alias("kind"))

    def total(when) -> F.Column:
        return F.sum(F.when(when, F.col("commission_amount")))

    amounts = state.groupBy("facility_id").agg(total(F.col("was") == 1).alias("opening"), total(F.col("is") == 1).alias("closing"))
    movements = moved.groupBy("facility_id").agg(*[total(F.col("kind") == m).alias(m) for m in MOVEMENTS])
    before, after = (b.select("facility_id", F.col("borrowing_base").alias(n)) for b, n in zip(bases, ("_before", "_after"), strict=True))
    rows = staged_facilities.select("facility_id")
    for part in (amounts, movements, before, after):
        rows = rows.join(part, "facility_id", "left")
    filled = [money.money(F.coalesce(c, money.zero())).alias(c) for c in ("opening", *MOVEMENTS, "closing")]
    return rows.select("facility_id", *filled, money.money(F.col("_after") - F.col("_before")).alias("base_change"))


def facility_exposure_by_insurer(concentrations: dict[dt.date, DataFrame], staged_facilities: DataFrame) -> DataFrame:
    """Exposure of each facility to each insurer against its cap, on every date.

    ``concentrations`` holds the insurer concentration of each date.  A pair found on any
    date has a row on all, with 0.00 where it is absent, so its share can be followed.
    """
    dates = sorted(concentrations)
    pair = ["facility_id", "insurer_key"]
    found = reduce(DataFrame.unionAll, [concentrations[d].select(*pair, F.lit(d).alias("as_of_date"), F.col("eligible_amount").alias("exposure")) for d in dates])
    grid = found.select(*pair).distinct().select(*pair, F.explode(F.array(*map(F.lit, dates))).alias("as_of_date"), money.zero().alias("exposure"))
    rows = found.unionAll(grid).groupBy(*pair, "as_of_date").agg(F.sum("exposure").alias("exposure"))
    rows = rows.withColumn("facility_total", F.sum("exposure").over(Window.partitionBy("facility_id", "as_of_date")))
    rows = rows.join(staged_facilities.select("facility_id", "concentration_limit_pct"), "facility_id", "left")
    rows = rows.withColumn("cap_amount", money.money(F.col("concentration_limit_pct") * F.col("facility_total")))
    share = F.when(F.col("facility_total") != 0, F.col("exposure").cast("double") / F.col("facility_total").cast("double"))
    rows = rows.withColumn("exposure_share", share)
    return rows.select(
        *pair,
        "as_of_date",
        money.money("exposure").alias("exposure"),
        money.money("facility_total").alias("facility_total"),
        "cap_amount",
        money.money(F.greatest(F.coalesce(F.col("exposure") - F.col("cap_amount"), money.zero()), money.zero())).alias("excess_amount"),
        "exposure_share",
        F.lag("exposure_share").over(Window.partitionBy(*pair).orderBy("as_of_date")).alias("previous_share"),
    )
