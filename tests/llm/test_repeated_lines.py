"""Line deduplication against a brute-force version, on made-up texts with odd rows."""

import random
import re

import numpy as np
import pytest

from factorlake.llm import repeated_lines
from factorlake.llm.repeated_lines import suspected, without_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def brute_force(rows, least=10):
    """{id: [(kept text, lines, dropped lines)]} by looking at every document for every line."""
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= least:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        lost = [i is not None and len(holders.get(key(line), ())) > 1 and min(holders[key(line)]) != i for line in lines]
        out.append((i, "\n".join(x for x, gone in zip(lines, lost, strict=True) if not gone), len(lines), sum(lost)))
    return sorted(out, key=str)


def made_up_rows():
    """Invented lines: common ones, near-equal ones, short ones, and odd documents."""
    rng = random.Random(2)
    pool = ["Terms of use apply", "  terms of USE apply\t", "terms of use  apply", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "short", "123456789", "1234567890", "a\x0bb c d e f g", "", " "]
    line = lambda: rng.choice(pool) if rng.random() < 0.6 else "".join(rng.choice("abc é中") for _ in range(rng.randint(0, 30)))
    rows = [(rng.randrange(10**12), "\n".join(line() for _ in range(rng.randint(1, 9)))) for _ in range(120)]
    rows += [(5, None), (6, ""), (7, "\n"), (8, "Terms of use apply\n\nTerms of use apply\n"), (-3, "only here, but twice\nonly here, but twice")]
    rows += [(None, "Terms of use apply"), (None, None), (9, "x" * 300_000 + "\n1234567890\r"), (10, "\x00nul in a line\n1234567890")]
    return rows + rows[3:5] + [(8, "another row of the same id\nTerms of use apply")]


@pytest.mark.parametrize("chunk", [1 << 10, 1 << 24])
def test_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeated_lines, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_lines, "FILTER_BYTES", 4 * chunk)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, chunk int, id string")
    got = without_repeated_lines(docs.repartition(5))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_no_repeat_escapes_the_filters():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(2**62), 2**62, 50_000)
    hashes[rng.integers(0, 50_000, 5_000)] = hashes[0]
    marked = rng.random(50_000) < 0.01
    values, count = np.unique(hashes, return_counts=True)
    due = np.isin(hashes, values[count > 1]) | marked
    found = suspected(hashes, marked, block=997)
    assert found[due].all() and found[~due].mean() < 0.1
