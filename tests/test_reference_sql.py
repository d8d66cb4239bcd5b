"""Spark queries against independent SQL statements of the same result (DuckDB)."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from hexcast.plans import queries as q
from hexcast.plans.reference_sql import QUERIES

TABLES = ["trips", "trip_files", "run_requests", "scored_slots"]


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # DuckDB hands dates to pandas as midnight timestamps.
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(columns, records):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, folder, con, name):
    got = getattr(q, name)(spark, folder)
    columns = got.columns
    expected = con.execute(QUERIES[name]).fetchdf()
    assert list(expected.columns) == columns
    got_rows = _rows(columns, [r.asDict() for r in got.collect()])
    exp_rows = _rows(columns, expected.to_dict("records"))
    assert len(got_rows) == len(exp_rows)
    assert got_rows == exp_rows
