"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "applications", "borrowers", "account_months", "offers", "collection_actions", "product_holdings",
    "partners", "variable_layout", "range_codes", "override_rules", "grade_tiers", "loans", "instalments", "loan_payments",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same(spark_df, con, sql: str, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_raw]
    kpos = [cols.index(k) for k in key]

    def sort_key(row):
        return tuple((x is None, x) for x in (row[i] for i in kpos))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{c}: {a} vs {b} in {g} / {w}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{c}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {w}"
