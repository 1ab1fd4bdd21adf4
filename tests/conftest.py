"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB view helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from staylens.workspace import build_session

OWN_TABLES = [
    "hotels", "places", "weather", "hotel_weather", "bookings", "clickstream", "status_codes", "user_updates",
    "wine_red", "wine_white",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-test-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="staylens-scratch-")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())
