"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("readings", "responses", "tag_catalog", "cells", "checkpoints", "tag_map", "turbine_samples")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_df, con, sql: str, key: list[str] | None = None, tol: float = 1e-6):
    """Assert both sides hold the same rows (as multisets when no key), floats within ``tol``."""
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    right_cols = rel.columns
    right_rows = rel.fetchall()
    idx = [right_cols.index(c) for c in cols]
    right = [tuple(_norm(r[i]) for i in idx) for r in right_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"

    def sort_key(row):
        return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)

    if key:
        kidx = [cols.index(k) for k in key]
        lmap = {tuple(r[i] for i in kidx): r for r in left}
        rmap = {tuple(r[i] for i in kidx): r for r in right}
        assert len(lmap) == len(left), "spark result repeats a key"
        assert lmap.keys() == rmap.keys(), f"keys differ: {list(lmap.keys() - rmap.keys())[:3]} / " \
                                           f"{list(rmap.keys() - lmap.keys())[:3]}"
        pairs = [(lmap[k], rmap[k]) for k in lmap]
    else:
        pairs = list(zip(sorted(left, key=sort_key), sorted(right, key=sort_key)))
    bad = [(a, b) for a, b in pairs if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]} (columns {cols})"
