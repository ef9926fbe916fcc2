"""Shared fixtures: one local Spark session, table folders, a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from rowsmith.session import build_session

PROJECT_TABLES = (
    "ticket_log", "loan_applications", "players", "subject_sheet", "staff_jobs",
    "payment_schedules", "movies", "article_feed", "bookings", "guests", "hotels",
    "weather_payloads",
)


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    """The small scale (sf0.01) table folder used for result checks."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rowsmith-tests-")
    session = build_session(
        master="local[*]", app_name="rowsmith-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A new folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="rowsmith-case-")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "replace") and hasattr(a, "tzinfo") and not isinstance(a, str):
        a = a.replace(tzinfo=None)
    if hasattr(b, "replace") and hasattr(b, "tzinfo") and not isinstance(b, str):
        b = b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"row {i} col {j}: {x!r} != {y!r}\nactual={a}\nexpected={e}"


class DuckTables:
    """DuckDB over the parquet tables of one folder, views named like the tables."""

    def __init__(self, folder: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                view = name[: -len(".parquet")]
                path = os.path.join(folder, name)
                self.con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> list[tuple]:
        return [tuple(_norm(v) for v in r) for r in self.con.execute(sql).fetchall()]


@pytest.fixture(scope="session")
def duck(sf_dir) -> DuckTables:
    return DuckTables(sf_dir)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in (tuple(x) for x in df.collect())]


@pytest.fixture
def check(duck):
    """check(df, sql, ordered=False): Spark result equals the DuckDB result."""

    def _check(df, sql, ordered=False):
        expected = duck.rows(sql)
        actual = spark_rows(df)
        assert_same_rows(actual, expected, ordered=ordered)
        return actual

    return _check
