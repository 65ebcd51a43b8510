"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["business_locations", "restaurant_inspections", "school_directory", "school_aliases",
          "waitlist_sheet", "prior_waitlist_feed", "disclosure_items", "job_postings"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(tables, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_df, con, sql: str) -> tuple[bool, str]:
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want_rel = con.sql(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rel.fetchall()), key=_key)
    cols_ok = [c.lower() for c in spark_df.columns] == [c.lower() for c in want_rel.columns]
    if not cols_ok:
        return False, f"columns differ: {spark_df.columns} vs {want_rel.columns}"
    if got == want:
        return True, ""
    gs, ws = set(got), set(want)
    return False, (f"{len(got)} vs {len(want)} rows; only spark: {sorted(gs - ws, key=_key)[:5]}; "
                   f"only duckdb: {sorted(ws - gs, key=_key)[:5]}")
