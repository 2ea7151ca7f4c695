"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

SOURCE_TABLES = ["flights_raw", "weather_hourly", "weather_sites", "weather_feed_lines"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def rows_equal(a, b, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    """Multiset equality with a float tolerance, ignoring row order."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                continue
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and math.isclose(
                    float(x), float(y), rel_tol=rel, abs_tol=abs_):
                continue
            return False, f"first difference: {ra} vs {rb}"
    return True, ""
