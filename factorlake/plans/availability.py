"""The capped borrowing base on many dates from one pass over the matching.

Matching every date anew repeats nearly all of the work, since a day changes little.
Two facts make one pass enough:

* Greedy matching in a fixed order is the one stable matching of that order.  It can be
  grown deposit by deposit: a new deposit takes its best receivable that is free or held by
  a worse pair, and the deposit it displaces goes on down its own list.
* A receivable therefore never gets free again.  One date per receivable, the day it is first
  settled, tells for every date whether it was open.

With its written date and its facility's cutoff, each receivable is eligible over one stretch
of days.  Amounts are added where stretches begin and taken off where they end, per facility
and insurer, so what runs per date are only those totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import money
from factorlake.operators import matching
from factorlake.plans import borrowing_base, documented

SETTLED = "policy_id string, commission_due_date date, settled_date date"
RANK = ["_o_band", *matching.ORDER]


def first_settled():
    """The pass over one partition, as a closure that needs nothing of this package in the workers.

    Rows come by group, then deposit in order of receipt, then rank.  Memory holds the
    deposits that settle something now, with the rest of their lists.
    """

    def run(batches):
        import pandas as pd

        held: dict = {}  # receivable -> (rank, list of the deposit that settles it, place in the list)
        group = deposit = None
        wishes: list = []
        settled: list = []

        def place(wishes, day):
            at = 0
            while at < len(wishes):
                rank, receivable = wishes[at]
                holder = held.get(receivable)
                if holder is None:
                    held[receivable] = (rank, wishes, at)
                    settled.append((*receivable, day))
                    return
                if rank < holder[0]:
                    held[receivable] = (rank, wishes, at)
                    _, wishes, at = holder
                at += 1

        day = None
        for pdf in batches:
            ranks = zip(*(pdf[c] for c in ("_o_band", "_o_conf", "_o_amount", "_o_days", "_o_due", "policy_id", "txn_id")))
            rows = zip(zip(pdf["_group_policy"], pdf["_group_currency"]), pdf["txn_id"], pdf["received_date"], ranks, zip(pdf["policy_id"], pdf["commission_due_date"]))
            for g, txn, received, rank, receivable in rows:
                if (g, txn) != (group, deposit):
                    place(wishes, day)
                    if g != group:
                        held.clear()
                    group, deposit, day, wishes = g, txn, received, []
                wishes.append((rank, receivable))
            yield pd.DataFrame(settled, columns=["policy_id", "commission_due_date", "settled_date"])
            settled.clear()
        place(wishes, day)
        yield pd.DataFrame(settled, columns=["policy_id", "commission_due_date", "settled_date"])

    return run


def settled_dates(candidates: DataFrame, receivables_per_group: int, slices: list[str] | None = None) -> DataFrame:
    """(policy_id, commission_due_date, settled_date): the first date on which each receivable is settled.

    Both matching passes count; receivables that nothing settles are absent.  Of one day's
    deposits, only the best ``receivables_per_group`` can ever settle a receivable, so a
    policy paid by thousands of remittances sends no more than that to its task.  ``slices``
    are columns by which ``candidates`` is already partitioned; choosing the best within each
    of them needs no shuffle.
    """
    in_band = (F.col("expected_amount") > 0) & money.within_tolerance("expected_amount", "received_amount")
    ranked = matching.order_columns(candidates).withColumn("_o_band", F.when(in_band, 0).otherwise(1))
    day = Window.partitionBy(*(slices or []), *matching.RECEIVABLE, "received_date").orderBy(*RANK)
    kept = ranked.withColumn("_rn", F.row_number().over(day)).where(F.col("_rn") <= receivables_per_group)
    kept = kept.select(*matching.GROUP, *matching.RECEIVABLE, "txn_id", "received_date", *[c for c in RANK if c.startswith("_o_")])
    ordered = kept.repartition(*matching.GROUP).sortWithinPartitions(*matching.GROUP, "received_date", "txn_id", *RANK)
    return ordered.mapInPandas(first_settled(), SETTLED)


def settled_by_date(clean_commissions: DataFrame, staged_lines: DataFrame, last: dt.date) -> DataFrame:
    """``settled_dates`` of all receivables from the deposits up to ``last``."""
    candidates = documented.candidate_pairs(clean_commissions, staged_lines, last)
    return settled_dates(candidates, matching.largest_group(documented.matchable_receivables(clean_commissions)), documented.SLICES)


def settlement_status(clean_commissions: DataFrame, settled: DataFrame, as_of: dt.date) -> DataFrame:
    """``expected_amount``, ``dpd``, ``match_status`` and context of every receivable on one date: settled or unmatched.

    ``dpd`` is that of an open receivable, also where it is settled.
    """
    is_settled = F.coalesce(F.col("settled_date") <= F.lit(as_of), F.lit(False))
    receivables = clean_commissions.select(*matching.RECEIVABLE, *documented.CONTEXT, F.col("commission_amount").alias("expected_amount"))
    return receivables.join(settled, matching.RECEIVABLE, "left").select(
        *matching.RECEIVABLE,
        *documented.CONTEXT,
        "expected_amount",
        money.days_past_due("commission_due_date", F.lit(None).cast("date"), as_of).alias("dpd"),
        F.when(is_settled, "settled").otherwise("unmatched").alias("match_status"),
    )


def eligible_on_dates(clean_commissions: DataFrame, settled: DataFrame, staged_facilities: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(facility_id, insurer_key, as_of_date, commission_amount): open eligible amounts on each date.

    One row per facility, insurer and date with an eligible receivable.
    """
    terms = staged_facilities.where("delinquency_cutoff_days >= 0").select("facility_id", "delinquency_cutoff_days")
    first, last = F.lit(min(dates)), F.lit(max(dates))
    begins = F.greatest(first, "written_date")
    # the first day on which it is no longer eligible
    ends = F.least("settled_date", F.date_add("commission_due_date", F.col("delinquency_cutoff_days") + 1))
    stretches = (
        clean_commissions.select(*matching.RECEIVABLE, "facility_id", F.lower("insurer").alias("insurer_key"), "commission_amount", "written_date")
        .join(settled, matching.RECEIVABLE, "left")
        .join(terms, "facility_id")
        .select("facility_id", "insurer_key", "commission_amount", begins.alias("begins"), ends.alias("ends"))
        .where((F.col("begins") < F.col("ends")) & (F.col("begins") <= last))
    )
    pair = ["facility_id", "insurer_key"]
    change = F.explode(
        F.array(
            F.struct(F.col("begins").alias("day"), F.lit(1).alias("rows"), F.col("commission_amount").alias("amount")),
            F.struct(F.col("ends").alias("day"), F.lit(-1).alias("rows"), (-F.col("commission_amount")).alias("amount")),
        )
    )
    changes = stretches.select(*pair, change.alias("c")).select(*pair, "c.*").groupBy(*pair, "day")
    changes = changes.agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("amount"), money.zero()).cast("decimal(28,2)").alias("amount"))
    asked = changes.select(*pair).distinct().select(*pair, F.explode(F.array(*map(F.lit, dates))).alias("day"))
    both = changes.withColumn("asked", F.lit(False)).unionByName(
        asked.select("*", F.lit(0).cast("long").alias("rows"), money.zero().cast("decimal(28,2)").alias("amount"), F.lit(True).alias("asked"))
    )
    so_far = Window.partitionBy(*pair).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumns({"rows": F.sum("rows").over(so_far), "amount": F.sum("amount").over(so_far)})
    return running.where("asked AND rows > 0").select(*pair, F.col("day").alias("as_of_date"), F.col("amount").cast("decimal(28,2)").alias("commission_amount"))


def insurer_concentrations(clean_commissions: DataFrame, staged_lines: DataFrame, staged_facilities: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The insurer concentration of every facility on each of ``dates``, from one matching of the deposits."""
    settled = settled_by_date(clean_commissions, staged_lines, max(dates))
    eligible = eligible_on_dates(clean_commissions, settled, staged_facilities, dates)
    return borrowing_base.insurer_concentration(eligible, staged_facilities, per=["as_of_date"])


def borrowing_bases(clean_commissions: DataFrame, staged_lines: DataFrame, staged_facilities: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The capped borrowing base of every facility on each of ``dates``, as a run for that date gives it."""
    dates = sorted(set(dates))
    concentration = insurer_concentrations(clean_commissions, staged_lines, staged_facilities, dates)
    return borrowing_base.capped_borrowing_bases(concentration, staged_facilities, dates)


def monthly_availability(bases: DataFrame) -> DataFrame:
    """Average and lowest base per facility and month of ``bases``, and the days on which it left no headroom.

    The lowest day is the earliest one with the lowest base.  Without a base, average and
    lowest are NULL and no day counts as short.
    """
    base = F.col("borrowing_base")
    lowest = F.min(F.when(base.isNotNull(), F.struct(base.alias("base"), F.col("as_of_date").alias("day"))))
    months = bases.groupBy("facility_id", F.trunc("as_of_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        money.money(F.avg(base)).alias("average_base"),
        lowest.alias("lowest"),
        F.count_if(F.col("headroom") < 0).cast("int").alias("days_short"),
    )
    return months.select("facility_id", "month", "days", "average_base", F.col("lowest.base").alias("lowest_base"), F.col("lowest.day").alias("lowest_day"), "days_short")
