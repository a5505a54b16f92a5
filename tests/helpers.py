"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}"


def assert_same_large(spark, df, folder: str, sql: str, scratch: str):
    """Multiset equality through Parquet, for results too large to collect."""
    path = os.path.join(scratch, "expected.parquet")
    duck(folder).execute(f"COPY ({sql}) TO '{path}' (FORMAT parquet)")
    expected = spark.read.parquet(path)
    expected = expected.select(*[expected[c].cast(df.schema[c].dataType).alias(c) for c in df.columns])
    assert df.exceptAll(expected).isEmpty(), "rows missing from the reference result"
    assert expected.exceptAll(df).isEmpty(), "reference rows missing from the result"
