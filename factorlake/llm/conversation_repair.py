"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Every other one gets the cheapest edits that
make it sound.  Texts are only read and moved by Spark: turns are sorted by range, so a
long conversation spreads over many tasks, and each leaves a few bytes, its role and its
fault.  Those of one conversation meet in a task, where a branch-and-bound search finds
the edits, one letter for each.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.session import materialize

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
ROLES = {"u": "user", "a": "assistant"}  # what a turn can be made

# States of a conversation under repair: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("u", "u", "a", "u")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ENDS = (START, ASSISTANT)
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1


def choices(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn with this role's initial and fault, in the order of the letters."""
    out = [("D", DELETE, state)]
    if fault not in "bd":
        cost, wanted = CUT_OFF * (fault == "t"), NEXT_ROLE[state]
        if role == wanted or (role == "s" and state == START):
            out.append(("K", cost, AFTER[role]))
        out.append(("R", REROLE + cost, AFTER[wanted]))
    return out


def suffix_bounds(roles: str, faults: str) -> list[list[int]]:
    """Least cost of ending soundly from each turn on, for each state before it."""
    far = DELETE * len(roles) + 4 * INSERT

    def with_inserts(costs: list[int]) -> list[int]:
        for state in (USER, ASSISTANT, USER, SYSTEM, START):
            costs[state] = min(costs[state], INSERT + costs[AFTER[NEXT_ROLE[state]]])
        return costs

    bounds = [with_inserts([0 if state in ENDS else far for state in range(4)])]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        after = bounds[-1]
        bounds.append(with_inserts([min(cost + after[to] for _, cost, to in choices(state, role, fault)) for state in range(4)]))
    return bounds[::-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """(cost, audit): the cheapest edits that make a conversation sound, the first in ASCII order among equals.

    The search goes depth first, smallest letter first, so audits are met in ASCII
    order and only a cheaper one can replace the incumbent.  The same holds for the
    ways to reach one turn in one state, which the dominance table compares.
    """
    bounds = suffix_bounds(roles, faults)
    incumbent, best_end = bounds[0][START] + 1, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]  # turn, state, cost so far, (edits before, last edit)
    while stack:
        turn, state, cost, audit = stack.pop()
        if cost + bounds[turn][state] >= incumbent or cost >= reached.get((turn, state), incumbent):
            continue
        reached[turn, state] = cost
        if turn == len(roles) and state in ENDS:
            incumbent, best_end = cost, audit
            continue
        edits = [("I", INSERT, AFTER[NEXT_ROLE[state]], turn)]
        if turn < len(roles):
            edits += [(*choice, turn + 1) for choice in choices(state, roles[turn], faults[turn])]
        for letter, price, to, at in sorted(edits, reverse=True):
            stack.append((at, to, cost + price, (audit, letter)))
    letters = []
    while best_end:
        best_end, letter = best_end
        letters.append(letter)
    return incumbent, "".join(reversed(letters))


def steps(roles: str, lines: list[int], audit: str) -> list[dict]:
    """What each edit leaves: the turn's line, none if inserted, and its new role, none if kept or deleted."""
    out, state, turn = [], START, 0
    for letter in audit:
        role = roles[turn] if letter == "K" else NEXT_ROLE[state]
        state = state if letter == "D" else AFTER[role]
        out.append({"edit": letter, "role": ROLES[role] if letter in "IR" else None, "line": None if letter == "I" else lines[turn]})
        turn += letter != "I"
    return out


REPAIRS = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, steps array<struct<edit: string, role: string, line: bigint>>"
STEP = pa.struct([("edit", pa.string()), ("role", pa.string()), ("line", pa.int64())])


def _repair(batches):
    for batch in batches:
        found = {c: [] for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps")}
        for roles, faults, lines in zip(*(batch.column(c).to_pylist() for c in ("roles", "faults", "lines")), strict=True):
            for name, sign in (("blank", "b"), ("duplicate", "d"), ("truncated", "t")):
                found[name].append(faults.count(sign))
            found["illegal"].append(sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)))
            cost, audit = cheapest_edits(roles, faults)
            found["cost"].append(cost)
            found["audit"].append(audit)
            found["steps"].append(steps(roles, lines, audit))
        kinds = {"audit": pa.string(), "steps": pa.list_(STEP)}
        columns = {c: batch.column(c) for c in ("conversation", "gaps")} | {c: pa.array(v, kinds.get(c, pa.int64())) for c, v in found.items()}
        yield pa.RecordBatch.from_pydict(columns)


def _fault(first: Column) -> Column:
    """b: blank, d: duplicate, t: truncated, -: none of them."""
    return F.when(F.col("last") == "", "b").when(~first, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")


def repair(turns: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired ones.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``.  Turns are taken
    by number, NULL first, then by role and text.  The first fault of a turn counts: blank
    (nothing but white space), duplicate (role and text seen earlier), truncated (not
    ending in ``.``, ``!`` or ``?``).

    Report: ``gaps`` (numbers missing between the first and last turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, and ``audit``, the edits in order: K keeps a turn, R (2) makes it a
    user or assistant turn, D (3) deletes it, as blank and duplicate ones must be, I (2)
    inserts one without text.  A truncated turn that stays costs 1 more.

    Repaired turns: ``position`` (from 0), ``edit``, ``role``, ``text``; deleted turns and
    their positions are missing.

    Roles count by their first letter; others than s, u and a can't stay.  A NULL role or
    text counts as one space, and a NULL id is a conversation like any other.  No rows give
    no rows; other columns are not read.
    """
    rows = turns.select(
        F.col(id_column).alias("conversation"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), "role"]
    rows = rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    rows = materialize(rows.withColumn("line", F.monotonically_increasing_id()), "turns")

    facts = rows.select(
        "conversation",
        "line",
        "turn",
        F.when(F.substring("role", 1, 1).isin(*AFTER), F.substring("role", 1, 1)).otherwise("-").alias("initial"),
        F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"),
        F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"), 256).alias("content"),
    )
    firsts = facts.groupBy("conversation", "content").agg(F.min("line").alias("line")).select("line", F.lit(True).alias("first"))
    facts = facts.drop("content").join(firsts, "line", "left").withColumn("fault", _fault(F.col("first").isNotNull()))
    whole = facts.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("line", "turn", "initial", "fault"))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
    )
    joined = lambda field: F.array_join(F.col(f"turns.{field}"), "")
    numbers = F.size(F.array_distinct(F.array_compact("turns.turn")))
    whole = whole.select("conversation", F.coalesce(F.col("span") - numbers, F.lit(0)).alias("gaps"), F.col("turns.line").alias("lines"), joined("initial").alias("roles"), joined("fault").alias("faults"))
    kind = whole.schema["conversation"].dataType.simpleString()
    found = materialize(whole.mapInArrow(_repair, f"conversation {kind}, gaps long, {REPAIRS}"), "repairs")

    edits = found.select("conversation", F.posexplode("steps").alias("position", "step")).select("conversation", "position", "step.*")
    stay = edits.where(F.col("edit").isin("K", "R")).withColumnRenamed("role", "new_role").join(rows.select("line", "role", "text"), "line")
    stay = stay.select("conversation", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    added = edits.where("edit = 'I'").select("conversation", "position", "edit", "role", F.lit("").alias("text"))
    report = found.select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return tuple(df.withColumnRenamed("conversation", id_column) for df in (report, stay.unionAll(added)))


def _digest(batches):
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, turn in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if digest is None or conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest, gap = conversation, hashlib.sha256(), b""
            digest.update(gap + turn.encode())
            gap = b"\n"
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("conversation", "sha256"), zip(*done, strict=True), strict=True)))
    if digest:
        yield pa.RecordBatch.from_pydict({"conversation": [current], "sha256": [digest.hexdigest()]})


def transcript_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, sha256): digest of each conversation's ``role:text`` lines in order, joined by newlines.

    A digest has to read its text in order, so one task reads a conversation, a batch at a time.
    """
    lines = turns.select(F.col(id_column).alias("conversation"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "position")
    kind = lines.schema["conversation"].dataType.simpleString()
    return lines.mapInArrow(_digest, f"conversation {kind}, sha256 string").withColumnRenamed("conversation", id_column)
