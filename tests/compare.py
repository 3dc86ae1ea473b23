"""Comparing a Spark result with a reference SQL result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LAKE_TABLES = [
    "raw_quotes", "raw_distributions", "raw_fundamentals", "raw_fund_list", "raw_filings",
    "quote_responses", "fund_list_responses", "filing_archives", "exchange_lines",
]


def reference_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v  # the session zone is UTC, so naive values are UTC already
            vals.append(v)
        out.append(tuple(vals))
    return df.columns, out


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    r_cols, r_rows = reference_rows(folder, sql)
    assert s_cols == r_cols, (s_cols, r_cols)
    a, b = normalise(s_rows, ordered), normalise(r_rows, ordered)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_r = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_s}; reference only {only_r}")
