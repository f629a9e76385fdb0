"""Order-insensitive comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    def one(x):
        if x is None:
            return (0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (1, f"{float(x):.4f}")
        return (1, str(x))
    return tuple(one(x) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return str(a) == str(b)


def assert_same_rows(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(sql_pdf.columns)
    assert len(spark_pdf) == len(sql_pdf)
    a = sorted((tuple(_norm(x) for x in r) for r in spark_pdf.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_pdf.itertuples(index=False)), key=_key)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
