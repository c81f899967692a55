"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["day_sheets", "readings", "forecasts", "metric_log", "series_info", "source_catalog",
          "rest_days", "feature_catalog", "band_gains"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def mismatches(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-5) -> list[str]:
    """Differences between two results as readable lines (empty when they agree)."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"columns absent from SQL result: {missing}"]
    if len(spark_pdf) != len(duck_pdf):
        return [f"row counts differ: spark {len(spark_pdf)} sql {len(duck_pdf)}"]
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    out = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, (int, float)) and abs(x - y) <= tol * max(1.0, abs(y)):
                continue
            if isinstance(y, float) and isinstance(x, int) and abs(x - y) <= tol:
                continue
            out.append(f"{c}: spark={x!r} sql={y!r} row={ra[:3]}")
            break
        if len(out) > 5:
            break
    return out
