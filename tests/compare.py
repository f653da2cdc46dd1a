"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = ["login_lines", "action_lines", "timeout_lines", "ip_ranges", "product_lines", "resource_snapshots", "site_registry"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return str(value)


def duckdb_rows(tables_dir: Path, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    got_cols = rel.columns
    assert got_cols == columns, (got_cols, columns)
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(frame):
    return [tuple(_norm(v) for v in row) for row in frame.collect()]


def assert_same_rows(spark_frame, tables_dir: Path, sql: str):
    expected = Counter(duckdb_rows(tables_dir, sql, spark_frame.columns))
    actual = Counter(spark_rows(spark_frame))
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
