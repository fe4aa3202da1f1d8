"""Comparison of a Spark result with a DuckDB result, as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("flight_legs", "pnr_bookings", "pnr_remarks", "bag_tags", "airport_codes", "ssr_codes", "ontime_history")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if getattr(v, "ndim", 0):
        return tuple(_norm(x, digits) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _missing(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (float, int)):
        return v
    return None if pd.isna(v) else v


def rows(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(_missing(v), digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got, digits), rows(expected, digits)
    assert len(g) == len(e), (len(g), len(e))
    cols = list(got.columns)
    bad = [{cols[i]: (x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y} for a, b in zip(g, e) if a != b]
    assert not bad, (len(bad), bad[:5])
