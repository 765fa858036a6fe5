"""Joins that stay balanced when one key carries a large share of the rows.

A group policy paid by thousands of small member remittances puts a large
share of all bank lines on one (policy number, insurer) key.  A plain
shuffle join sends that key to a single task.  ``salted_join`` finds such
hot keys with one aggregate, spreads the hot key's rows of the large side
over several salt values (by a hash of the whole row, so a retried task
salts the same way) and copies the few matching rows of the small side to
every salt value.  Cold keys get salt 0 and join as usual.

Rows with a NULL in the key match nothing; they are spread over salts of their own.

A key is hot only above ``rows_per_split`` rows, so the table of hot keys has at most
``rows / rows_per_split`` rows.  It is written first: Spark then knows its size, broadcasts
it while it is small, and shuffles each side of the join just once, by the salted key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.session import materialize, skew_rows

SALT = "_salt"
SPLITS = "_splits"
NULL_KEY_SALTS = 1 << 20


def hot_keys(df: DataFrame, keys: list[str], rows_per_split: int) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and the number of splits each needs."""
    counts = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    splits = F.ceil(F.col("_n") / F.lit(rows_per_split)).cast("int")
    return counts.where(F.col("_n") > rows_per_split).select(*keys, splits.alias(SPLITS))


def salt_large_side(df: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Tag each row with a salt in ``[0, splits)``; rows of cold keys get 0 and no splits, rows without a whole key any salt."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    return df.join(hot, keys, "left").withColumn(
        SALT, F.pmod(row_hash, F.when(no_key, F.lit(NULL_KEY_SALTS)).otherwise(F.coalesce(SPLITS, F.lit(1))))
    )


def replicate_small_side(df: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Copy each row of a hot key once per salt value; other rows get salt 0."""
    return (
        df.join(hot, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SPLITS), F.lit(1)) - 1)))
        .drop(SPLITS)
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    condition: Column | None = None,
    how: str = "inner",
    rows_per_split: int | None = None,
    large_alias: str = "l",
    small_alias: str = "s",
    keep_salt: bool = False,
) -> DataFrame:
    """Join ``large`` and ``small`` on equal ``keys`` plus an optional residual condition.

    ``how`` is ``inner`` or ``left_semi``/``left_anti``/``left`` with
    ``large`` on the left (each large row meets every copy of the small
    rows only once, since it carries a single salt).  ``condition`` may
    refer to the two sides through ``large_alias`` and ``small_alias``.
    The key columns appear once in the result, taken from the large side.
    ``keep_salt`` adds the salt to an inner or left join: by it and the keys the
    result is partitioned, which later steps can use.  It also adds the number of
    splits of the key, NULL where all rows of the key lie together.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    spark = large.sparkSession
    per_split = rows_per_split or skew_rows(spark)
    hot = materialize(hot_keys(large, keys, per_split), "hot-keys")
    lhs = salt_large_side(large, hot, keys).alias(large_alias)
    rhs = replicate_small_side(small, hot, keys).alias(small_alias)
    on = [F.col(f"{large_alias}.{k}") == F.col(f"{small_alias}.{k}") for k in keys]
    on.append(F.col(f"{large_alias}.{SALT}") == F.col(f"{small_alias}.{SALT}"))
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    if condition is not None:
        cond = cond & condition
    joined = lhs.join(rhs, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(SALT, SPLITS)
    small_cols = [F.col(f"{small_alias}.{c}") for c in small.columns if c not in keys]
    large_cols = [F.col(f"{large_alias}.{c}") for c in large.columns]
    salt = [F.col(f"{large_alias}.{c}") for c in (SALT, SPLITS)] if keep_salt else []
    return joined.select(*large_cols, *small_cols, *salt)
