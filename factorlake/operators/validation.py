"""Feed validation: declared columns, typed landing and key checks.

Every check is a distributed aggregate; nothing is collected except the
handful of offending keys quoted in an error message.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake.session import materialize

# A column headed "date" stands in for txn_date.
HEADER_ALIASES = {"date": "txn_date"}


class FeedValidationError(ValueError):
    """A feed failed a load check; nothing was written."""


def header_alias(df: DataFrame) -> DataFrame:
    """Rename ``date`` to ``txn_date`` unless ``txn_date`` is already present."""
    renames = {old: new for old, new in HEADER_ALIASES.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def missing_columns(columns: list[str], schema: T.StructType) -> list[str]:
    """Declared columns absent from ``columns`` (exact, case-sensitive names)."""
    present = set(columns)
    for old, new in HEADER_ALIASES.items():
        if old in present:
            present.add(new)
    return [name for name in schema.fieldNames() if name not in present]


def required_columns_report(spark: SparkSession, feeds: dict[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """One row per (table_name, column_name) declared but absent from a feed."""
    rows = [
        (table, column)
        for table, (df, schema) in feeds.items()
        for column in missing_columns(df.columns, schema)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def conform_columns(df: DataFrame, schema: T.StructType, table: str = "feed") -> DataFrame:
    """Bind columns by name, fail on a missing one, drop extras, keep declared order."""
    df = header_alias(df)
    missing = missing_columns(df.columns, schema)
    if missing:
        raise FeedValidationError(f"{table} is missing required columns: {missing}")
    return df.select(*schema.fieldNames())


def _converted(df: DataFrame, field: T.StructField, safe: bool) -> Column:
    """``field``'s column converted to its declared type.

    Integer columns read as text go through a wide decimal first, so that
    ``'60.0'`` becomes 60.  ``safe`` gives NULL instead of an error.
    """
    c = F.col(field.name)
    steps = [field.dataType]
    if isinstance(field.dataType, T.IntegerType) and isinstance(df.schema[field.name].dataType, T.StringType):
        steps = [T.DecimalType(38, 18), field.dataType]
    for t in steps:
        c = c.try_cast(t) if safe else c.cast(t)
    return c


def typed_landing(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each column to its declared type; with ANSI casts a bad value fails the job."""
    return df.select(*[_converted(df, f, safe=False).alias(f.name) for f in schema.fields])


def unconvertible_rows(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows holding a non-NULL value that does not convert to its declared type."""
    bad = [
        F.col(f.name).isNotNull() & _converted(df, f, safe=True).isNull()
        for f in schema.fields
        if df.schema[f.name].dataType != f.dataType
    ]
    if not bad:
        return df.limit(0)
    return df.where(reduce(lambda a, b: a | b, bad))


def key_text(keys: list[str] | tuple[str, ...], schema: T.StructType) -> Column:
    """Key parts joined with ``|``; dates as YYYY-MM-DD and NULL as the text NULL."""
    parts = []
    for k in keys:
        c = F.col(k)
        if isinstance(schema[k].dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        parts.append(F.coalesce(c.cast("string"), F.lit("NULL")))
    return F.concat_ws("|", *parts)


def key_violations(df: DataFrame, keys: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Violated key tuples: any NULL part, or carried by more than one row.

    One aggregate over the key; partial aggregation keeps a hot key cheap.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(any_null | (F.col("rows") > 1))
        .select(
            F.lit(table).alias("table_name"),
            key_text(keys, df.schema).alias("key_text"),
            F.col("rows").cast("bigint").alias("rows"),
            F.when(any_null, F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
        )
    )


@dataclass
class Validated:
    """Rows that passed key validation and rows set aside for review."""

    rows: DataFrame
    quarantine: DataFrame


def dedupe_and_quarantine(df: DataFrame, keys: list[str] | tuple[str, ...]) -> Validated:
    """Drop identical repeats; quarantine NULL keys and keys on differing rows.

    Most keys sit on one row, and such rows need no comparison.  So only a hash of
    each key is shuffled at first, which finds the keys that may repeat; Spark
    broadcasts them while they are few.  Of their rows alone, the smallest and largest whole row
    per key are compared: they are equal exactly when every row of the key is
    identical.  Both aggregates combine map-side, so a key repeated on a third
    of all rows still costs one small row per partition in the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = df.where(~any_null).withColumn("_key", F.xxhash64(*keys))
    counts = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(counts.where("_rows > 1").select("_key"), "repeated-keys")
    single = keyed.join(repeated, "_key", "left_anti").select(*df.columns)
    several = keyed.join(repeated, "_key", "left_semi").select(*df.columns)
    grouped = several.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    once = grouped.where(same).select(*keys, *[F.col("_lo")[c].alias(c) for c in others]).select(*df.columns)
    conflicting = several.join(grouped.where(~same).select(*keys), list(keys), "left_semi")
    quarantine = conflicting.withColumn("quarantine_reason", F.lit("conflicting_rows")).unionByName(
        df.where(any_null).withColumn("quarantine_reason", F.lit("null_key"))
    )
    return Validated(rows=single.unionByName(once), quarantine=quarantine.select(*df.columns, "quarantine_reason"))


def assert_valid_keys(df: DataFrame, keys: list[str] | tuple[str, ...], table: str, sample: int = 5) -> None:
    """Raise ``FeedValidationError`` naming the table and offending keys, if any."""
    offenders = key_violations(df, keys, table).select("key_text", "reason").limit(sample).collect()
    if offenders:
        listed = ", ".join(f"{r['key_text']} ({r['reason']})" for r in offenders)
        raise FeedValidationError(f"{table}: key {tuple(keys)} violated, e.g. {listed}")
