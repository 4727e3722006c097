"""Test helpers: test-data folders, DuckDB over the landed tables, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every landed table of ``scale`` as a view named by dataset."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = data_dir(scale)
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return round(float(value), 6)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same multiset of rows."""
    cols = columns or [c for c in df.columns]
    got = rows_of_spark(df, cols)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
