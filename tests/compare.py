"""Helpers for comparing a Spark result with a reference result, as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "price_list_rows", "season_stats_rows", "birth_dates", "auction_rows",
    "score_targets", "tuning_candidates", "club_strength",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        if abs(v) < 1:
            # Values near zero come from cancellations whose last bits depend on summation order.
            return round(v, digits + 1) + 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v).date()) if not isinstance(v, datetime.datetime) else str(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int = 9):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in t))


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 9):
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, t)) for t in rel.fetchall()]
    return rows_of(recs, columns, digits)


def diff(a, b, limit: int = 5) -> str:
    """Rows only in a and only in b, for an assertion message."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in reference: {only_b}"
