"""Compare a DataFrame with the result of checking SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["person", "encounter", "appointment", "diagnosis", "street_address", "geocode_ref",
          "encounter_plan", "sched_resource", "facility_site", "tract_stats", "rural_urban",
          "icd_dictionary"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_df(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, cols, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, sorted((tuple(_norm(r[i], digits) for i in idx) for r in data), key=_key)


def assert_same(df, tables_dir, sql, digits=6):
    cols, got = rows_of_df(df, digits)
    names, want = rows_of_sql(duck(tables_dir), sql, cols, digits)
    assert sorted(names) == sorted(cols), (names, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
