"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from drylands.session import build_session

TABLES = ["stations", "monthly_obs", "station_files", "sheet_rows", "requests", "forecast_log"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="drylands-test-")
    session = build_session("local[4]", "drylands-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "8g",
                                   # Small ensembles keep the suite quick; the
                                   # laws under test do not depend on size.
                                   "spark.drylands.forest.trees": "12",
                                   "spark.drylands.boosted.max_rounds": "15",
                                   "spark.drylands.zone_forest.trees": "12",
                                   "spark.drylands.zone_boosted.rounds": "6"})
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.001")
    return path


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows, digits=7):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df_rows), key=repr)


def assert_same(spark_df, data_dir, sql, digits=7):
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(duck(data_dir, sql), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
