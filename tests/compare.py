"""Multiset comparison of a Spark result with DuckDB running the cross-check SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("observations", "payloads", "forecasts", "locations")


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value + 0.0
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    return value


def _key(value):
    if isinstance(value, float):
        value = round(value, 4)
    return (value is not None, str(type(value)), value if value is not None else 0)


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    return columns, _sorted([tuple(_norm(v) for v in row) for row in df.collect()])


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    columns, got = spark_rows(spark_df)
    expected_columns, raw = duckdb_result(tables_dir, sql)
    assert expected_columns == columns, (expected_columns, columns)
    expected = _sorted([tuple(_norm(v) for v in row) for row in raw])
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(a, b) for a, b in zip(g, e)), f"first difference: spark={g} duckdb={e}"
