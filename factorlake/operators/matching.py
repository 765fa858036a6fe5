"""Exact greedy one-to-one matching of receivables and deposits.

The rule: order all candidate pairs by a strict total order and accept a
pair when neither of its ends was accepted before.  Sequential as stated,
it is made distributed in three steps:

1. **Components.**  Candidates only link a receivable and a deposit of
   the same group (policy number and currency), so the greedy result is
   the union of independent greedy runs, one per group.  The join that
   makes the candidates leaves nearly every group in one partition, where
   it is matched at once.
2. **Exact pruning.**  Only a hot group (a group policy paid by member
   remittances) is cut into slices.  If a group holds ``k`` receivables, a
   receivable is accepted, if at all, at one of its first ``k`` candidates:
   each earlier candidate it skipped lost its deposit to a different
   receivable of the group.  Candidates beyond the first ``k`` are never
   accepted and cannot influence any other decision, so each slice drops
   them.  ``k`` is the largest group size, one scalar.
3. **Gathering.**  What is left, accepted pairs and at most ``k * k``
   candidates per slice of a hot group, is shuffled by group and matched
   again.  That settles the hot groups and changes nothing for the others,
   whose pairs no longer compete.

Both passes are sequential over sorted rows (``mapInArrow``) and keep only the
current group's used ends in memory.

Pairs can be given turns: those of an earlier turn are all tried before those of
a later one.  That is one more column in front of the order, so several turns
take no more passes over the candidates than one.

Several matchings can share the passes, such as those of several dates, if each
takes the candidates of the one before and more.  Each has used ends of its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIVABLE = ["policy_id", "commission_due_date"]
DEPOSIT = "txn_id"
GROUP = ["_group_policy", "_group_currency"]
TURN = "_turn"
SINCE = "_since"
MATCHINGS = "_matchings"


def order_columns(df: DataFrame) -> DataFrame:
    """Sort keys of the match order, all ascending and exact.

    Confidence descending, then absolute amount difference (in cents),
    absolute day difference, due date, policy id and deposit id.
    """
    return df.withColumns(
        {
            "_o_conf": (F.col("confidence") * 100).cast("int") * -1,
            "_o_amount": (F.abs(F.col("expected_amount") - F.col("received_amount")) * 100).cast("long"),
            "_o_days": F.abs(F.datediff("received_date", "commission_due_date")),
            "_o_due": F.datediff("commission_due_date", F.lit("1970-01-01").cast("date")),
        }
    )


ORDER = ["_o_conf", "_o_amount", "_o_days", "_o_due", "policy_id", "txn_id"]


def largest_group(receivables: DataFrame) -> int:
    """The most receivables any (policy number, currency) group holds; at least 1."""
    row = receivables.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()
    return int(row[0] or 1)


def prune_candidates(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each receivable's first ``k`` candidates in match order (exact; see module notes)."""
    w = Window.partitionBy(*GROUP, *RECEIVABLE).orderBy(TURN, *ORDER)
    ranked = order_columns(pairs).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return ranked.select(*pairs.columns)


def greedy_pass(receivables_per_group: int, matchings: int):
    """The greedy pass over one partition, as a closure.

    Built inside a function so that it is shipped to the Python workers by
    value and needs nothing of this package installed there.  Rows arrive
    sorted by group, then match order, and are numbered within each group; the
    used receivables and deposits are cleared at each number 1, so memory stays
    bounded by one group.  Where ``_whole`` is false, the rows are a slice of
    their group: nothing can be settled yet, and each receivable keeps its
    first ``receivables_per_group`` candidates.  ``_since`` is the first of the
    ``matchings`` that a candidate takes part in; the rows that any of them keeps
    are returned with the numbers of those that do.
    """

    def run(batches):
        taken_r: list[set] = [set() for _ in range(matchings)]
        taken_d: list[set] = [set() for _ in range(matchings)]
        kept: list[dict] = [{} for _ in range(matchings)]
        for batch in batches:
            found = []
            due = batch.column("commission_due_date").cast(pa.int32())
            columns = [*(batch.column(c) for c in ("_rn", "_whole", SINCE, "policy_id", "txn_id")), due]
            for number, whole, since, pid, txn, day in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in columns)):
                if number == 1:
                    for used in (*taken_r, *taken_d, *kept):
                        used.clear()
                receivable = (pid, day)
                keeping = []
                for m in range(since, matchings):
                    if whole:
                        if receivable not in taken_r[m] and txn not in taken_d[m]:
                            taken_r[m].add(receivable)
                            taken_d[m].add(txn)
                            keeping.append(m)
                    else:
                        before = kept[m].get(receivable, 0)
                        if before < receivables_per_group:
                            kept[m][receivable] = before + 1
                            keeping.append(m)
                found.append(keeping or None)
            numbers = pa.array(found, pa.list_(pa.int32()))
            rows = pa.RecordBatch.from_arrays([*batch.columns, numbers], names=[*batch.schema.names, MATCHINGS])
            yield rows.filter(numbers.is_valid())

    return run


def settle(pairs: DataFrame, by: list[str], whole: Column, k: int, matchings: int = 1) -> DataFrame:
    """One greedy pass over ``pairs``, which the window brings together ``by`` group or slice and sorts.

    Adds ``_matchings``, the numbers of the matchings that keep the row.
    """
    columns = pairs.columns
    number = F.row_number().over(Window.partitionBy(*by).orderBy(TURN, *ORDER))
    ordered = order_columns(pairs).withColumns({"_rn": number, "_whole": whole})
    ordered = ordered.select(*columns, "_rn", "_whole")
    schema = T.StructType([*ordered.schema, T.StructField(MATCHINGS, T.ArrayType(T.IntegerType()))])
    return ordered.mapInArrow(greedy_pass(k, matchings), schema).select(*columns, MATCHINGS)


def greedy_match(
    pairs: DataFrame,
    receivables_per_group: int,
    turn: Column | None = None,
    slices: list[str] | None = None,
    since: Column | None = None,
    matchings: int = 1,
) -> DataFrame:
    """Accepted pairs of the greedy one-to-one matching of ``pairs``.

    ``pairs`` needs the group columns, the receivable key, ``txn_id``,
    ``confidence``, ``expected_amount``, ``received_amount`` and
    ``received_date``; the result has the same columns.  With ``turn``, a whole
    number, pairs of a lower turn come first and the result has it as ``_turn``.
    ``slices`` are columns by which ``pairs`` is already partitioned: the group, the
    slice and how many slices the group has, NULL if it lies in one piece.  The first
    pass then needs no shuffle.

    With ``since``, there are several ``matchings``, numbered from 0, and each candidate
    takes part in those from that number on.  The result has every pair that any of them
    accepts, with the numbers of those in ``_matchings``.  That needs ``slices``.
    """
    columns = [c for c in pairs.columns if c not in (slices or []) or c in GROUP]
    turned = pairs.withColumns({TURN: F.lit(0) if turn is None else turn, SINCE: F.lit(0) if since is None else since})
    if slices:
        left = settle(turned, slices, F.col(slices[-1]).isNull(), receivables_per_group, matchings)
    elif since is None:
        left = prune_candidates(turned, receivables_per_group)
    else:
        raise ValueError("several matchings need candidates that are partitioned by slices")
    settled = settle(left.select(*columns, TURN, SINCE), GROUP, F.lit(True), receivables_per_group, matchings)
    return settled.select(*columns, *([] if turn is None else [TURN]), *([] if since is None else [MATCHINGS]))
