"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is named by the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from catalogkit.session import build_session

TABLES = ["laptop_feed", "maker_names", "inventory", "id_probes", "price_probes", "cpu_current",
          "gpu_current", "screen_current", "laptop_current", "posts"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("catalogkit-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
