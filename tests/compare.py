"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "ltvforge"

TABLES = ("retail_orders", "web_events", "customer_accounts", "region_map")


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def read_sql(relative: str) -> str:
    return (SQL_DIR / relative).read_text()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(spark_df, sql: str, source_dir: str, rel: float = 1e-7, abs_tol: float = 1e-6, columns=None):
    """Multiset equality of rows, floats within tolerance, columns matched by name."""
    cols, expected = duck_rows(sql, source_dir)
    columns = columns or cols
    got_df = spark_df.select(*columns)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    idx = [cols.index(c) for c in columns]
    exp = [tuple(_norm(r[i]) for i in idx) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    non_float = [i for i, c in enumerate(columns) if not any(isinstance(r[i], float) for r in exp[:50] + got[:50])]

    def key(r):
        return _sort_key([r[i] for i in non_float]) + _sort_key(r)

    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        for name, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{name}: {a} != {b} in {g} vs {e}"
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), f"{name}: {a} != {b}"
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{name}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{name}: {a!r} != {b!r} in {g} vs {e}"
