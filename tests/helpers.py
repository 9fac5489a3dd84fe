"""Bag comparison of Spark results with plain Python or DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, Decimal):
        return norm(float(value)) if value != value.to_integral_value() else int(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def duckdb_rows(folder: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


ALL_TABLES = [
    "contact_landing", "contact_warehouse", "trip_records", "trip_warehouse", "customer_master", "customer_delta",
    "customer_history", "customer_dimension", "test_cases", "postal_records", "people_documents",
]


def assert_same_bag(spark_df, folder: str, sql: str):
    expected = bag(duckdb_rows(folder, sql, ALL_TABLES))
    got = spark_bag(spark_df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
