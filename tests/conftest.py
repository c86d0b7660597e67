"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR", "")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfsearch-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def canonical(value):
    """A comparable form of a result value: floats rounded, lists as tuples, times in UTC."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.6g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.6g}")
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"create view \"{name[:-8]}\" as select * from read_parquet('{os.path.join(tables_dir, name)}')")
    return sorted((tuple(canonical(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
