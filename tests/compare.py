"""Comparing a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["search_terms", "stop_words", "search_responses", "video_responses", "channel_responses",
          "video_snapshots", "news_summaries"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Spark rows equal the expected rows (as multisets ordered by key)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_same(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
