"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "line_batches", "segment_labels")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= abs_ + rel * abs(b)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    cols = [c for c in spark_df.columns if c not in ignore]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duck(data_dir, sql)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in drows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    # Sort on the exact (non-float) columns first, then on rounded floats.
    exact = [i for i, v in enumerate(want[0]) if not isinstance(v, float)] if want else []

    def sort_key(row):
        return _key([row[i] for i in exact]) + _key(row)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b), f"column {c}: {a!r} != {b!r}\n got  {g}\n want {w}"
