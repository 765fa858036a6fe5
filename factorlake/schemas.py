"""Declared table schemas and keys of every layer.

Raw tables hold the feeds as landed; decimals are ``decimal(38,18)``.
Staged tables narrow money to cents and rates to four places.  Output
tables use ``decimal(18,2)`` for money.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DECIMAL = T.DecimalType(38, 18)
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)
PCT = T.DecimalType(5, 2)
CONFIDENCE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw layer
RAW_BANK = _schema(
    ("txn_id", T.StringType()),
    ("txn_date", T.DateType()),
    ("amount", RAW_DECIMAL),
    ("currency", T.StringType()),
    ("description", T.StringType()),
    ("account_id", T.StringType()),
)

RAW_COMMISSIONS = _schema(
    ("policy_id", T.StringType()),
    ("facility_id", T.StringType()),
    ("insurer", T.StringType()),
    ("insured_name", T.StringType()),
    ("policy_number", T.StringType()),
    ("commission_due_date", T.DateType()),
    ("commission_amount", RAW_DECIMAL),
    ("written_date", T.DateType()),
    ("status", T.StringType()),
    ("currency", T.StringType()),
    ("expected_bank_memo", T.StringType()),
)

RAW_FACILITIES = _schema(
    ("facility_id", T.StringType()),
    ("counterparty_name", T.StringType()),
    ("max_advance_rate", RAW_DECIMAL),
    ("reserve_rate", RAW_DECIMAL),
    ("concentration_limit_pct", RAW_DECIMAL),
    ("delinquency_cutoff_days", T.IntegerType()),
    ("current_outstanding", RAW_DECIMAL),
    ("currency", T.StringType()),
)

# ------------------------------------------------------------- staged layer
STAGED_BANK = _schema(
    ("txn_id", T.StringType()),
    ("txn_date", T.DateType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("description", T.StringType()),
    ("insurer", T.StringType()),
    ("policy_number", T.StringType()),
    ("account_id", T.StringType()),
)

STAGED_COMMISSIONS = _schema(
    ("policy_id", T.StringType()),
    ("facility_id", T.StringType()),
    ("insurer", T.StringType()),
    ("insured_name", T.StringType()),
    ("policy_number", T.StringType()),
    ("commission_due_date", T.DateType()),
    ("commission_amount", MONEY),
    ("written_date", T.DateType()),
    ("status", T.StringType()),
    ("currency", T.StringType()),
    ("expected_bank_memo", T.StringType()),
)

STAGED_FACILITIES = _schema(
    ("facility_id", T.StringType()),
    ("counterparty_name", T.StringType()),
    ("max_advance_rate", RATE),
    ("reserve_rate", RATE),
    ("concentration_limit_pct", PCT),
    ("delinquency_cutoff_days", T.IntegerType()),
    ("current_outstanding", MONEY),
    ("currency", T.StringType()),
)

# --------------------------------------------------------- core and marts
RECONCILED = _schema(
    ("policy_id", T.StringType()),
    ("commission_due_date", T.DateType()),
    ("expected_amount", MONEY),
    ("received_date", T.DateType()),
    ("received_amount", MONEY),
    ("shortfall", MONEY),
    ("dpd", T.IntegerType()),
    ("match_confidence", CONFIDENCE),
)

BORROWING_BASE = _schema(
    ("facility_id", T.StringType()),
    ("as_of_date", T.DateType()),
    ("total_eligible", MONEY),
    ("total_after_conc", MONEY),
    ("advance", MONEY),
    ("reserve", MONEY),
    ("borrowing_base", MONEY),
    ("headroom", MONEY),
)

EXCEPTIONS = _schema(
    ("exception_type", T.StringType()),
    ("policy_id", T.StringType()),
    ("insurer", T.StringType()),
    ("commission_due_date", T.DateType()),
    ("expected_amount", MONEY),
    ("received_date", T.DateType()),
    ("received_amount", MONEY),
    ("notes", T.StringType()),
)

RUN_AUDIT = _schema(
    ("run_id", T.LongType()),
    ("run_date", T.TimestampNTZType()),
    ("records_raw", T.LongType()),
    ("records_stg", T.LongType()),
    ("records_core", T.LongType()),
    ("notes", T.StringType()),
)

DOCUMENTED_RECONCILED = _schema(
    ("policy_id", T.StringType()),
    ("commission_due_date", T.DateType()),
    ("txn_id", T.StringType()),
    ("expected_amount", MONEY),
    ("received_date", T.DateType()),
    ("received_amount", MONEY),
    ("shortfall", MONEY),
    ("dpd", T.IntegerType()),
    ("match_confidence", CONFIDENCE),
    ("match_status", T.StringType()),
)

COMPLETE_EXCEPTIONS = _schema(
    ("exception_type", T.StringType()),
    ("policy_id", T.StringType()),
    ("insurer", T.StringType()),
    ("commission_due_date", T.DateType()),
    ("expected_amount", MONEY),
    ("txn_id", T.StringType()),
    ("received_date", T.DateType()),
    ("received_amount", MONEY),
    ("dpd", T.IntegerType()),
)

BANK_AMOUNTS = T.StructType(
    RAW_BANK.fields
    + [T.StructField("amount_num", T.DoubleType(), True), T.StructField("amount_abs", T.DoubleType(), True)]
)

# ------------------------------------------------------------------- feeds
# Feed name -> (raw schema, key columns).
FEEDS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "bank_transactions": (RAW_BANK, ("txn_id",)),
    "policy_commissions": (RAW_COMMISSIONS, ("policy_id", "commission_due_date")),
    "facilities": (RAW_FACILITIES, ("facility_id",)),
}

# Layered tables the pipeline owns: layer -> table -> schema.
LAYERS: dict[str, dict[str, T.StructType]] = {
    "raw": {
        "bank_transactions": RAW_BANK,
        "policy_commissions": RAW_COMMISSIONS,
        "facilities": RAW_FACILITIES,
    },
    "stg": {
        "bank_transactions_clean": STAGED_BANK,
        "policy_commissions_clean": STAGED_COMMISSIONS,
        "facilities_clean": STAGED_FACILITIES,
        "bank_txn_amounts": BANK_AMOUNTS,
    },
    "core": {
        "reconciled_collections": RECONCILED,
        "documented_reconciled_collections": DOCUMENTED_RECONCILED,
    },
    "marts": {
        "borrowing_base_summary": BORROWING_BASE,
        "exceptions": EXCEPTIONS,
        "run_audit": RUN_AUDIT,
        "complete_exceptions": COMPLETE_EXCEPTIONS,
    },
}
