"""Staging: typed, parsed layers built from the raw feeds.

``stage_*`` reproduce the legacy staging exactly: every row kept, amounts
rounded to cents, text untouched, memos parsed by the coded rules.
``parse_memo`` and ``clean_codes`` are the documented staging: keys
validated with quarantine, codes cleaned, memos parsed robustly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions import memo, money
from factorlake.operators.validation import Validated, dedupe_and_quarantine
from factorlake.schemas import STAGED_BANK, STAGED_COMMISSIONS, STAGED_FACILITIES

BANK_KEY = ("txn_id",)
COMMISSION_KEY = ("policy_id", "commission_due_date")
FACILITY_KEY = ("facility_id",)


def stage_bank_transactions(raw_bank: DataFrame) -> DataFrame:
    """Bank lines typed to cents, with insurer and policy number parsed by the coded rules."""
    return raw_bank.select(
        "txn_id",
        F.col("txn_date").cast("date").alias("txn_date"),
        money.to_cents("amount").alias("amount"),
        "currency",
        "description",
        memo.coded_insurer("description").alias("insurer"),
        memo.coded_policy_number("description").alias("policy_number"),
        "account_id",
    )


def stage_policy_commissions(raw_commissions: DataFrame) -> DataFrame:
    """Receivables with the commission rounded to cents; all text unchanged."""
    return raw_commissions.select(
        *[
            money.to_cents(f.name).alias(f.name) if f.name == "commission_amount" else F.col(f.name).cast(f.dataType)
            for f in STAGED_COMMISSIONS.fields
        ]
    )


def stage_facilities(raw_facilities: DataFrame) -> DataFrame:
    """Facility terms: rates to 4 places, limit and balance to 2; the limit is kept as written."""
    return raw_facilities.select(
        "facility_id",
        "counterparty_name",
        money.to_rate("max_advance_rate").alias("max_advance_rate"),
        money.to_rate("reserve_rate").alias("reserve_rate"),
        money.to_pct("concentration_limit_pct").alias("concentration_limit_pct"),
        F.col("delinquency_cutoff_days").cast("int").alias("delinquency_cutoff_days"),
        money.to_cents("current_outstanding").alias("current_outstanding"),
        "currency",
    ).select(*STAGED_FACILITIES.fieldNames())


def clean_code(c: str, upper: bool) -> F.Column:
    trimmed = F.trim(F.col(c))
    return F.nullif(F.upper(trimmed) if upper else F.lower(trimmed), F.lit(""))


def parse_memo(raw_bank: DataFrame) -> Validated:
    """Documented bank staging: validated keys, clean currency, robust memo parsing."""
    checked = dedupe_and_quarantine(raw_bank, BANK_KEY)
    rows = checked.rows.select(
        "txn_id",
        "txn_date",
        money.to_cents("amount").alias("amount"),
        clean_code("currency", upper=True).alias("currency"),
        "description",
        memo.documented_insurer("description").alias("insurer"),
        memo.documented_policy_number("description").alias("policy_number"),
        "account_id",
    ).select(*STAGED_BANK.fieldNames())
    return Validated(rows=rows, quarantine=checked.quarantine)


def clean_codes(raw_commissions: DataFrame) -> Validated:
    """Documented receivable staging: validated keys, cents, clean status and currency."""
    checked = dedupe_and_quarantine(raw_commissions, COMMISSION_KEY)
    rows = checked.rows.withColumns(
        {
            "commission_amount": money.to_cents("commission_amount"),
            "status": clean_code("status", upper=False),
            "currency": clean_code("currency", upper=True),
            "insurer": F.trim(F.regexp_replace("insurer", memo.WHITESPACE_RUN, " ")),
        }
    ).select(*STAGED_COMMISSIONS.fieldNames())
    return Validated(rows=rows, quarantine=checked.quarantine)
