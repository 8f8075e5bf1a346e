"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("node_feats", "edge_list", "run_config", "model_ckpt", "step_log", "worker_grads", "eval_reports",
          "edge_updates")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def rows_equal(spark_rows, duck_rows, places=3):
    """Both row lists normalised and sorted by a coarsely rounded key."""
    a = sorted((_norm(tuple(r), 12) for r in spark_rows), key=lambda r: repr(_norm(r, places)))
    b = sorted((_norm(tuple(r), 12) for r in duck_rows), key=lambda r: repr(_norm(r, places)))
    return a, b


def assert_same(df, data_dir, sql, tol=1e-7):
    got, want = rows_equal(df.collect(), duck(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    bad = [(x, y) for x, y in zip(got, want) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
