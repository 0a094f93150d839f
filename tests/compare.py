"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["chart_rows", "chart_payloads", "forecast_requests", "search_trials",
          "loss_history", "holdout_predictions", "model_bundles", "bundle_layers"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> int:
    """Spark rows equal the SQL rows as multisets (floats within ``tol``); returns count.

    Rows are compared as collected values, so null and NaN stay distinct.
    """
    got_cols = spark_df.columns
    got = sorted(rows_of(tuple(r) for r in spark_df.collect()), key=_key)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = sorted(rows_of(cur.fetchall()), key=_key)
    assert want_cols == got_cols, f"columns differ: {got_cols} vs {want_cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
