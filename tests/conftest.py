"""Shared fixtures: one local Spark session, the input tables and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row, SparkSession

TABLES = ["user_behavior", "words", "payloads", "codebook", "coded_values", "number_pairs",
          "buyer_orders", "topic_messages", "random_rows"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("rillet-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rillet-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(value, dict_is_struct: bool = False):
    """Comparable, hashable form of a Spark or DuckDB value.

    Spark returns structs as Rows and maps as dicts; DuckDB returns structs
    as dicts (``dict_is_struct``).
    """
    if isinstance(value, Row):
        return tuple(norm(v, dict_is_struct) for v in value)
    if isinstance(value, dict):
        if dict_is_struct:
            return tuple(norm(v, dict_is_struct) for v in value.values())
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, dict_is_struct) for v in value)
    if isinstance(value, Decimal):
        return ("dec", value.normalize())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v, True) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter):
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want-got).values())} missing e.g. {missing}; "
                             f"{sum((got-want).values())} extra e.g. {extra}")
