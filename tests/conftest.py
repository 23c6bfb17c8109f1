"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import ensure_checkpoint_dir, local_session

TABLES = ["access_lines", "weblog", "visitors", "ip_regions", "subnets", "id_feed",
          "article_lines", "stop_words", "follows", "lookup_lines",
          "follow_lines"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("local[4]", 8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="quarry-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got, expected, ordered=False, rel=1e-9):
    got, expected = rows_of(got), rows_of(expected)
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (g, e)
            else:
                assert a == b, (g, e)
