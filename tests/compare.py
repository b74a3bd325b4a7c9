"""Row-set comparison of Spark results with DuckDB results, tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "invoice_headers", "erp_lines", "stock_report", "products", "print_runs",
          "customers", "operation_rules", "expense_series", "billing_items", "edition_aliases"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e6 else float(f"{f:.9e}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_duck(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in out), key=sort_key)


def close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6):
                    return False
            elif u != v:
                return False
    return True


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=sort_key)[:limit], "only_sql": sorted(sb - sa, key=sort_key)[:limit],
            "n_spark": len(a), "n_sql": len(b)}
