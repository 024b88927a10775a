"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from ordertrace import jobs
from ordertrace.reference_sql import available, reference_sql
from ordertrace.sources.schemas import TABLES

FOLDERS = ["odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, folder, duck, name):
    rel = duck.execute(reference_sql(name))
    cols = [d[0] for d in rel.description]
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    df = getattr(jobs, name)(spark, folder)
    assert sorted(df.columns) == sorted(cols)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    assert got == expected, f"missing {missing} extra {extra}"
