"""Conversation repair against an exhaustive search, on chat turns made up for these tests."""

import hashlib
import heapq
import itertools
import random
import re

from factorlake.llm.conversation_repair import cheapest_edits, repair, transcript_digests

SOUND = re.compile("(s?(ua)+)?")


def exhaustive(roles, faults):
    """The cheapest edits, then the first in ASCII order, by trying all in that order."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, turn, out = heapq.heappop(queue)
        if turn == len(roles) and SOUND.fullmatch(out):
            return cost, audit
        if (turn, out) in done or len(out) > len(roles) + 2:
            continue
        done.add((turn, out))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", turn, out + role))
        if turn < len(roles):
            heapq.heappush(queue, (cost + 3, audit + "D", turn + 1, out))
            if faults[turn] not in "bd":
                more = cost + (faults[turn] == "t")
                heapq.heappush(queue, (more, audit + "K", turn + 1, out + roles[turn]))
                for role in "ua":
                    heapq.heappush(queue, (more + 2, audit + "R", turn + 1, out + role))


def test_edits_are_the_cheapest_and_first():
    for n in range(4):
        for roles in itertools.product("sua-", repeat=n):
            for faults in itertools.product("bt-", repeat=n):
                assert cheapest_edits("".join(roles), "".join(faults)) == exhaustive("".join(roles), "".join(faults)), (roles, faults)
    rng = random.Random(5)
    for _ in range(150):
        n = rng.randint(4, 7)
        roles, faults = "".join(rng.choices("sua-", k=n)), "".join(rng.choices("btd---", k=n))
        assert cheapest_edits(roles, faults) == exhaustive(roles, faults), (roles, faults)


def test_a_very_long_conversation_is_repaired():
    cost, audit = cheapest_edits("u" * 60_000, "-" * 60_000)
    assert cost == 60_000 and audit == "KR" * 30_000


def brute_force(rows):
    """{id: (report, repaired role:text lines)} of every conversation."""
    out = {}
    for conversation in {r[0] for r in rows}:
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conversation]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, seen = "", set()
        for _, role, text in turns:
            text_end = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1:]
            faults += "b" if not text_end else "d" if (role, text) in seen else "-" if text_end in ".!?" else "t"
            seen.add((role, text))
        roles = "".join(r[0] if r[:1] in ("s", "u", "a") else "-" for _, r, _ in turns)
        cost, audit = exhaustive(roles, faults)
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        left, lines, following = iter(turns), [], {"s": "u", "u": "a", "a": "u", "": "u"}
        for edit in audit:
            role, text = next(left)[1:] if edit != "I" else ("", "")
            if edit in "IR":
                role = {"u": "user", "a": "assistant"}[following[lines[-1][0] if lines else ""]]
            if edit != "D":
                lines.append(f"{role}:{text}")
        out[conversation] = ((gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit), lines)
    return out


def made_up_turns():
    rng = random.Random(8)
    texts = ["Hello.", "hello", "What now? ", "Yes!\n", "", " \t", None, "Because é…", "No.\x0b", "A. B", "ok "]
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else "user" if turn % 2 == 0 else "assistant"
            role = "system" if rng.random() < 0.15 else rng.choice([None, "", "Tool"]) if rng.random() < 0.1 else role
            rows.append((conversation, rng.choice([turn, turn, turn + 1, None]), role, rng.choice(texts)))
    return rows + rows[10:14] + [(70, None, "user", "x" * 200_000), (70, None, "user", "x" * 200_000 + ".")]


def test_report_and_turns_equal_brute_force(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, line int, audit string")
    report, repaired = repair(turns.repartition(4))
    want = brute_force(rows)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {c: w[0] for c, w in want.items()}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {c: w[1] for c, w in want.items() if w[1]}
    digests = {r[0]: r[1] for r in transcript_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_empty_table(spark):
    report, repaired = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == repaired.collect() == transcript_digests(repaired).collect() == []
