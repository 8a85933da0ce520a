"""Multiset comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["handshake_reports", "report_json", "rollup_history", "driver_allowlist"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value
    return value


def rows(table, columns) -> list:
    data = table.select(list(columns)).to_pylist()
    return sorted((tuple(_norm(r[c]) for c in columns) for r in data), key=repr)


def spark_rows(sdf) -> tuple[list, list]:
    columns = sdf.columns
    data = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    return columns, sorted(data, key=repr)


def assert_same(sdf, expected):
    columns, got = spark_rows(sdf)
    assert list(expected.column_names) == columns, (list(expected.column_names), columns)
    exp = rows(expected, columns)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert _close(a, b), (a, b)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a) == str(b)
    return a == b
