"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from paysift.session import build_session

TABLES = ["payment_feed", "importance_feed", "finding_log", "progress_log"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="paysift-tests", shuffle_partitions=4)
    if session.sparkContext.getCheckpointDir() is None and \
            not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paysift-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else repr(round(f, 9))
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    """Spark result equals the SQL result over the same tables (as multisets); returns rows."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert g == w, (set(g) - set(w), set(w) - set(g))
    return len(g)


def plan_of(df) -> str:
    """The physical plan of a DataFrame as text."""
    return df._jdf.queryExecution().executedPlan().toString()
