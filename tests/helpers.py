"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shopfloor.schema import SPECS


def data_root() -> Path:
    """The folder that holds the test tables."""
    return Path(os.environ["TEST_DATA_DIR"])


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(root: str, sql: str, tables=None) -> Counter:
    con = duckdb.connect()
    for name in tables or SPECS:
        path = f"{root}/{name}.parquet"
        if not os.path.exists(path):
            continue
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df: DataFrame, expected: Counter):
    got = spark_rows(df)
    if got != expected:
        extra = list((got - expected).items())[:5]
        missing = list((expected - got).items())[:5]
        raise AssertionError(
            f"rows differ: got {sum(got.values())} expected {sum(expected.values())}; "
            f"unexpected {extra}; missing {missing}"
        )
