"""Movements between dates, exposure per insurer and published runs, on hand-worked rows."""

from decimal import Decimal

import pytest

from builders import D, facility, feeds, line, receivable
from factorlake import jobs
from factorlake.plans import documented, movement
from factorlake.sources import published

FROM, TO = D(2024, 3, 1), D(2024, 3, 31)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Feeds of two facilities and one without receivables; the cutoff is 30 days."""
    path = tmp_path_factory.mktemp("feeds")
    receivables = [
        receivable("OPEN", "POL1", due=D(2024, 3, 20), amount=100),  # open on both dates
        receivable("PAID", "POL2", due=D(2024, 2, 20), amount=200),  # paid between them
        receivable("OLD", "POL3", due=D(2024, 2, 1), amount=400),  # too old on the second
        receivable("NEW", "POL4", due=D(2024, 4, 1), amount=800, written=D(2024, 3, 15), insurer="Birch"),
        # the first deposit fits only the early instalment; a closer one takes its place later
        receivable("BACK", "POL5", due=D(2024, 3, 5), amount=1000, facility="F2"),
        receivable("BACK", "POL5", due=D(2024, 2, 28), amount=1015, facility="F2"),
        receivable("NONE", "POL6", due=D(2024, 3, 20), amount=None, facility="F2", insurer=None),
    ]
    lines = [
        line("T2", D(2024, 3, 10), 200, "DEP Alder COMM POL2"),
        line("T5", D(2024, 3, 1), 1005, "DEP Alder COMM POL5"),
        line("T6", D(2024, 3, 5), 1005, "DEP Alder COMM POL5", currency="USD"),
    ]
    for name, df in zip(("policy_commissions", "bank_transactions", "facilities"), feeds(spark, receivables, lines, [facility(), facility("F2"), facility("F3")]), strict=True):
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_rollforward_explains_the_change(spark, folder):
    rows = {r.facility_id: r for r in jobs.eligible_rollforward(spark, folder, FROM, TO).collect()}
    one = rows["F1"]
    assert (one.opening, one.newly_written, one.reopened, one.collected, one.aged_out, one.closing) == tuple(map(Decimal, (700, 800, 0, 200, 400, 900)))
    for r in rows.values():
        assert r.opening + r.newly_written + r.reopened - r.collected - r.aged_out == r.closing
    bases = [{r.facility_id: r.borrowing_base for r in jobs.capped_borrowing_base(spark, folder, day).collect()} for day in (FROM, TO)]
    assert {f: r.base_change for f, r in rows.items()} == {f: bases[1][f] - bases[0][f] for f in ("F1", "F2", "F3")}
    assert rows["F3"].closing == 0 == rows["F3"].opening


def test_a_receivable_whose_deposit_went_elsewhere_is_reopened(spark):
    schema = "policy_id string, commission_due_date date, facility_id string, commission_amount decimal(18,2)"
    state = lambda *names: spark.createDataFrame([(n, FROM, "F1", Decimal(10)) for n in names], schema)
    clean = spark.createDataFrame([("A", FROM, FROM), ("B", FROM, None), ("C", FROM, TO)], "policy_id string, commission_due_date date, written_date date")
    core = spark.createDataFrame([("A", FROM, "unmatched"), ("B", FROM, "unmatched"), ("C", FROM, "unmatched")], "policy_id string, commission_due_date date, match_status string")
    base = spark.createDataFrame([("F1", None)], "facility_id string, borrowing_base decimal(18,2)")
    row = movement.eligible_rollforward(state(), state("A", "B", "C"), core, clean, (base, base), base.select("facility_id"), FROM).first()
    assert (row.opening, row.newly_written, row.reopened, row.closing, row.base_change) == (0, 10, 20, 30, None)


def test_exposure_lists_every_pair_on_every_date(spark, folder):
    got = jobs.facility_exposure_by_insurer(spark, folder, [TO, FROM, TO]).collect()
    rows = {(r.facility_id, r.insurer_key, r.as_of_date): r for r in got}
    assert len(rows) == len(got) == 2 * len({(r.facility_id, r.insurer_key) for r in got})
    new = rows["F1", "birch", FROM]
    assert (new.exposure, new.facility_total, new.cap_amount, new.excess_amount, new.exposure_share, new.previous_share) == (0, 700, 280, 0, 0, None)
    later = rows["F1", "birch", TO]
    assert (later.exposure, later.facility_total, later.cap_amount, later.excess_amount, later.previous_share) == (800, 900, 360, 440, 0)
    assert later.exposure_share == 800 / 900 and rows["F1", "alder", TO].previous_share == 1
    assert rows["F2", None, TO].exposure == 0


def test_readers_find_whole_runs_only(spark, folder, tmp_path):
    root = str(tmp_path / "published")
    report = jobs.published_runs(spark, folder, [(FROM, True), (TO, False), (FROM, True), (TO, True)], root).collect()
    assert [(n, [r.as_of_date for r in report if r.run_number == n]) for n in (1, 2, 3)] == [(1, [FROM] * 3), (2, [FROM] * 3), (3, [TO] * 3)]
    assert {r.run_number for r in report if r.is_current} == {3}
    assert sorted(published.read_published(spark, root, "capped_borrowing_base").collect()) == sorted(jobs.capped_borrowing_base(spark, folder, TO).collect())
    first = {r.table_name: (r.rows, r.amount_total) for r in report if r.run_number == 1}
    assert first == {r.table_name: (r.rows, r.amount_total) for r in report if r.run_number == 2}

    def broken():
        yield "documented_reconciled_collections", spark.range(1)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        published.publish(spark, root, broken())
    assert len(published.published_runs(spark, root)) == 3
    assert published.read_published(spark, root, "complete_exceptions", 1).count() == first["complete_exceptions"][0]
    with pytest.raises(LookupError):
        published.read_published(spark, root, "complete_exceptions", 4)


def test_deposits_are_matched_once_for_all_dates(spark, folder, monkeypatch):
    made = []
    pairs = documented.candidate_pairs
    monkeypatch.setattr(documented, "candidate_pairs", lambda *args: made.append(args[-1]) or pairs(*args))
    jobs.facility_exposure_by_insurer(spark, folder, [TO, FROM])
    jobs.eligible_rollforward(spark, folder, FROM, TO)
    assert made == [TO, TO]
