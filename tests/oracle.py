"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (False, "num", round(float(v), 6))
    if isinstance(v, dt.datetime):
        return (False, "ts", v.isoformat())
    if isinstance(v, dt.date):
        return (False, "ts", v.isoformat())
    return (v is None, str(type(v)), "" if v is None else str(v))


def _sort_key(row):
    return tuple(_key(v) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Multiset equality of rows, with a tolerance on floats."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert x is not None and y is not None, (c, ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
