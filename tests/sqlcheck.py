"""Run a job and compare its rows with a SQL statement evaluated by DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("txn_history", "txn_messages", "staged_lines", "export_lines", "txn_labels", "account_profiles")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0.0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((1, round(float(x), 6), ""))
        else:
            out.append((2, 0.0, str(x)))
    return tuple(out)


def differences(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows (any order, doubles to 1e-6 relative)."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(x) for x in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want.itertuples(index=False)), key=_key)
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing rows: {a} vs {b}"
    return None
