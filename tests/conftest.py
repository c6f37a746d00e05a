"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ("categories", "carriers", "staff", "shop_suppliers", "shop_customers",
               "products", "promotions", "shop_orders", "order_lines", "stock_receipts",
               "sale_requests", "row_changes", "delivery_scans")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retail-spark-test-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("retail_spark_tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="retail-spark-out-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(root: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in duck(root).execute(sql).fetchall()),
                  key=repr)


def assert_matches_sql(df, root: str, sql: str):
    got, want = rows_of(df), sql_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
