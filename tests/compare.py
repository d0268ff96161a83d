"""Result comparison for tests: multiset equality with a float tolerance,
across Spark rows and DuckDB tuples (nested structs and lists included)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = (
    "erp_documents", "billing_lines", "order_headers", "crm_invoices", "crm_item_pages", "crm_user_pages",
    "reps", "rep_import", "rep_changes", "ledger", "ledger_edits", "run_log",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.7g}") if abs(v) >= 1e-6 else 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return _norm(float(v))
    return v


def _key(row):
    return repr(row)


def assert_same_rows(spark_rows, duck_rows, label: str = ""):
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from SQL"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{label}: {len(bad)} differing rows, e.g. {bad[:3]}"
