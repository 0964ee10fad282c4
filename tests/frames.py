"""Helpers to compare Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("daily_prices", "landing_lines", "arrival_events", "extraction_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _same(a, b, rel=1e-7, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (dt.date, pd.Timestamp)) and isinstance(b, (dt.date, pd.Timestamp)):
        return _instant(a) == _instant(b)
    return a == b


def _instant(v) -> pd.Timestamp:
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys, rel=1e-7, abs_=1e-9):
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(duck_pdf.columns), (cols, list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    if not len(spark_pdf):
        return
    left = spark_pdf.copy()
    right = duck_pdf[cols].copy()
    if keys:
        for k in keys:
            left[k] = left[k].map(lambda v: _norm(v))
            right[k] = right[k].map(lambda v: _norm(v))
            left[k] = left[k].astype(str)
            right[k] = right[k].astype(str)
        left = left.sort_values(list(keys)).reset_index(drop=True)
        right = right.sort_values(list(keys)).reset_index(drop=True)
        assert left[list(keys)].equals(right[list(keys)]), "key sets differ"
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(left[c], right[c])):
            if not _same(a, b, rel, abs_):
                bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
