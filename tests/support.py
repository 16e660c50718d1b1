"""Shared helpers: compare a Spark result with DuckDB SQL over the same raw
feeds, as multisets of rows with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from transitlens.sources.raw import FEEDS, feed_path

REL_TOL = 1e-9


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = feed_path(source_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, str) else (2, x) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    return a == b


def compare(spark_df, source_dir: str, sql: str) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when
    they agree).  Columns are matched by name; row order is ignored."""
    cols, expected = duckdb_rows(source_dir, sql)
    problems = []
    if sorted(cols) != sorted(spark_df.columns):
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    got.sort(key=_key)
    want.sort(key=_key)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} sql {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g}\n   sql {w}")
            if len(problems) > 5:
                break
    return problems
