"""Multiset comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

TABLES = ("part_relations", "equiv_pairs", "equiv_groups", "catalog_lines", "search_log", "part", "lineitem", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty text when equal as multisets, else a short description."""
    got, want = spark_rows(df), duck_rows(con, sql)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"spark rows {sum(got.values())}, DuckDB rows {sum(want.values())}; extra {extra}; missing {missing}"
