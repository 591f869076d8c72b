"""Comparison helpers for tests: DuckDB over the same Parquet tables, and
multiset comparison of Spark rows."""

from __future__ import annotations

import collections
import datetime
import math
from decimal import Decimal

import duckdb

GRADEBOOK_TABLES = (
    "feed_documents",
    "override_lines",
    "weight_lines",
    "offerings",
    "assessments",
    "weights",
    "grade_changes",
)


def duck(folder: str, tables=GRADEBOOK_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows):
    a, b = bag(spark_rows), bag(expected_rows)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(b.values())}; extra={extra}; missing={missing}")
