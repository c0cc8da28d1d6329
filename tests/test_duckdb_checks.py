"""Each query with an independent DuckDB statement returns the same rows as that statement at sf0.01."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from emporium import queries
from emporium.plans.oracle import duckdb_statements
from emporium.schemas import EVENT_MESSAGES, RAW_TABLES

STATEMENTS = duckdb_statements()


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in [*RAW_TABLES.values(), EVENT_MESSAGES]:
        path = os.path.join(sf001, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _normal(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_duckdb(spark, duck, sf001, name):
    expected_frame = duck.execute(STATEMENTS[name]).fetchdf()
    columns = list(expected_frame.columns)
    expected = [tuple(_normal(v) for v in row)
                for row in duck.execute(STATEMENTS[name]).fetchall()]
    actual = [tuple(_normal(v) for v in row)
              for row in getattr(queries, name)(spark, sf001).select(*columns).collect()]
    assert len(actual) == len(expected)
    for got, want in zip(sorted(actual, key=_key), sorted(expected, key=_key)):
        assert all(_same(g, w) for g, w in zip(got, want)), (got, want)
