"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

from shelfwise.plans import reference_sql


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, int):
        return ("n", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, source_dir: str, sql: str, show: int = 5):
    cols, expected = duck_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    e, g = normalized(expected), normalized(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:show]}; extra e.g. {list(extra)[:show]}"
    )
    return len(got)


def assert_matches_reference(df, source_dir: str, name: str):
    return assert_matches_sql(df, source_dir, reference_sql(name))
