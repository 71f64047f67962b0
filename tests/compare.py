"""Comparing a Spark result with a DuckDB statement of the same query, as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["sensor_readings", "trials", "reading_lines", "eval_requests", "activity_codes"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (str, bytes)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _same(a, b) -> bool:
    """Equal, or rounded to neighbouring values."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1.1e-9)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duck_rows(tables_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(v) for v in r) for r in drows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert all(map(_same, g, w)), f"first difference:\n got  {g}\n want {w}"
