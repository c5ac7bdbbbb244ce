"""Compare a Spark result with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "reviews", "ratings", "review_lines", "rating_lines", "accounts",
    "account_lines", "account_changes", "query_history",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(frame: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(r):
    def one(x):
        if x is None:
            return (0, "", 0)
        if isinstance(x, float):
            return (1, "n", round(x, 4))
        if isinstance(x, int) and not isinstance(x, bool):
            return (1, "n", float(x))
        if isinstance(x, tuple):
            return (2, "t", tuple(one(y) for y in x))
        return (3, type(x).__name__, x)

    return tuple(one(x) for x in r)


def assert_same(df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False,
                rel: float = 1e-6) -> None:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    expected = rows(duck(data_dir, sql), digits)
    got = spark_rows(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel)]
    assert not bad, bad[:3]
