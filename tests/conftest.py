"""Shared fixtures: one local Spark session and helpers to compare jobs with reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keyledger-tests-")
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("keyledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="keyledger-case-")


def _norm(value):
    if isinstance(value, float):
        return ("f", round(value, 6)) if not math.isnan(value) else ("nan",)
    if isinstance(value, decimal.Decimal):
        return ("f", round(float(value), 6))
    if isinstance(value, dt.datetime):
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if value is None:
        return ("n",)
    return ("v", value)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """The rows of ``df`` equal, as a multiset, those of ``sql`` run by DuckDB."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalise(got) == normalise(expected)
