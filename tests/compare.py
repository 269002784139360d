"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches(df, sql: str, data_dir: str, ordered_by: list[str] | None = None):
    """Rows equal as multisets (NULL-safe, floats to 6 places); when
    ``ordered_by`` is given the Spark rows must also be sorted by it (descending)."""
    cols, ref = duck(sql, data_dir)
    got = rows_of(df)
    assert list(df.columns) == cols, (df.columns, cols)
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert sorted(got, key=_sort_key) == sorted(ref, key=_sort_key), _diff(got, ref)
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got]
        assert keys == sorted(keys, reverse=True), "rows are not in the required order"
    return got


def _diff(got, ref):
    g, r = set(got), set(ref)
    return f"only spark: {sorted(g - r, key=_sort_key)[:5]} only reference: {sorted(r - g, key=_sort_key)[:5]} (counts {len(got)} vs {len(ref)})"
