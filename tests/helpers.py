"""Comparison helpers for tests: DuckDB over the same Parquet tables, and
order-insensitive equality of results with a tolerance for float sums."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("app_users", "member_profiles", "vendor_profiles", "payout_subaccounts",
          "offered_services", "service_tiers", "bookings", "payments", "feedback",
          "chat_threads", "chat_messages", "request_log")


def duck(path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        file = Path(path) / f"{name}.parquet"
        if file.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4) if abs(v) < 1e12 else float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
                               else x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame):
    left = spark_rows(spark_df)
    right = rows_of(duck_df)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-3), (a, b)
            else:
                assert x == y, (a, b)
