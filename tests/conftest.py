"""Shared fixtures: one local Spark session, table folders and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest

from mallflow.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Collected timestamps arrive as naive local times; read them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()
TABLES = ["person_info", "customer_info", "profile_changes", "tracker_readings"]


def tables_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    yield con


@pytest.fixture()
def scratch():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="mallflow-test-")


def rows_of(df) -> Counter:
    """Multiset of a DataFrame's rows as plain tuples (timestamps as naive UTC)."""
    return Counter(normalize(tuple(r)) for r in df.collect())


def normalize(row: tuple) -> tuple:
    out = []
    for v in row:
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            v = round(v, 9)
        if isinstance(v, list):
            v = tuple(v)
        if isinstance(v, bytearray):
            v = bytes(v)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module")
def spark_once(spark):
    """The session, at module scope, for property tests that draw many examples."""
    return spark
