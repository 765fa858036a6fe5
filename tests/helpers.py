"""Comparison helpers: results are bags, compared as sorted text rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pandas as pd


def cell(v):
    if v is None or (isinstance(v, float) and v != v):
        return "<NULL>"
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, float):
        return f"{round(v, 9):.12g}"  # sums of doubles depend on their order in the last digits
    return str(v)


def bag(df: pd.DataFrame) -> pd.DataFrame:
    out = df.astype(object).where(pd.notna(df), None).map(cell)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def spark_bag(sdf) -> pd.DataFrame:
    return bag(sdf.toPandas())


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("policy_commissions", "bank_transactions", "facilities"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_bag(con, sql: str) -> pd.DataFrame:
    return bag(con.sql(sql).arrow().read_all().to_pandas())


def assert_same_bag(left: pd.DataFrame, right: pd.DataFrame) -> None:
    assert list(left.columns) == list(right.columns)
    if not left.equals(right):
        merged = left.merge(right, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; differences:\n{diff.head(10).to_string()}")
