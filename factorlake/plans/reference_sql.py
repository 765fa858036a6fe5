"""Reference SQL: independent formulations of the reports in plain SQL.

Each ``sql/<report>.sql`` file states what one report returns, in the
dialect of DuckDB over the three feeds registered as views named
``policy_commissions``, ``bank_transactions`` and ``facilities``.  They are
the tests' second opinion on the Spark jobs.  Shared layers (staging and
reconciliation) live in ``sql/*_layers.sql`` and are put in front of the
report as common table expressions.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "sql"

# Report -> shared layer files it builds on, in order.
LAYERS_FOR = {
    "parse_memo": ["documented_layers"],
    "clean_codes": ["documented_layers"],
    "graded_candidates": ["documented_layers"],
    "one_to_one_match": ["documented_layers"],
    "short_and_over_pay": ["documented_layers"],
    "unmatched_deposits": ["documented_layers"],
    "documented_reconciled_collections": ["documented_layers"],
    "uncollected_eligible": ["documented_layers"],
    "insurer_concentration": ["documented_layers"],
    "capped_borrowing_base": ["documented_layers"],
    "borrowing_base_certificate": ["documented_layers"],
    "insurer_loss_stress": ["documented_layers"],
    "complete_exceptions": ["documented_layers"],
    "exception_summary": ["documented_layers"],
    "receivable_aging": ["documented_layers"],
    "collections_by_insurer_month": ["documented_layers"],
    "policy_balance": ["documented_layers"],
    "oldest_first_cash_application": ["documented_layers"],
    "unmatched_deposit_suggestions": ["documented_layers"],
    "cash_forecast": ["documented_layers"],
    "stream_bank_ingest": ["documented_layers"],
    "stream_receivable_ingest": ["documented_layers"],
}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_layers"))


def reference_sql(report: str, as_of: dt.date, run_time: dt.datetime | None = None) -> str:
    """The SQL text of ``report`` with its parameters filled in."""
    layers = LAYERS_FOR.get(report, [])
    body = (SQL_DIR / f"{report}.sql").read_text().strip()
    if layers:
        prefix = ",\n".join((SQL_DIR / f"{name}.sql").read_text().strip() for name in layers)
        text = f"WITH RECURSIVE {prefix}\n{body}"
    else:
        text = body
    params = {"as_of": as_of.isoformat(), "run_time": (run_time or dt.datetime.combine(as_of, dt.time())).isoformat(sep=" ")}
    return Template(text).substitute(params)
