"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "source_docs", "voucher_replica", "taxonomy_docs", "taxonomy_replica",
    "column_mappings", "dq_rules", "validation_raw", "diff_log",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return str(f)
        return round(f, places) if abs(f) < 1e12 else float(f"{f:.{places + 3}e}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def same_rows(got: list[tuple], expected: list[tuple], places: int = 6) -> tuple[bool, str]:
    g = Counter(tuple(_norm(v, places) for v in r) for r in got)
    e = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    if g == e:
        return True, ""
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    return False, f"got {sum(g.values())} rows, expected {sum(e.values())}; missing {missing}; extra {extra}"


def compare(df, con, sql: str, columns: list[str] | None = None, places: int = 6) -> tuple[bool, str]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    cols = columns or [c for c in names if c in df.columns]
    idx = [names.index(c) for c in cols]
    return same_rows(rows_of(df, cols), [tuple(r[i] for i in idx) for r in expected], places)


def json_equal(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return a is b
    return json.loads(a) == json.loads(b)
