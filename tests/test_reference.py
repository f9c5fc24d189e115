"""Spark jobs against the reference SQL, over the shared test tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from pricetrail.plans import baskets, prices
from pricetrail.plans import reference_sql as ref
from pricetrail.streaming.pages_stream import price_drop_alerts

TABLES = ("watchlists", "category_seeds", "set_requests", "fetched_pages")


def norm(v):
    """Plain comparable values; structs (rows or dicts) and lists become tuples."""
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_basket_snapshot_matches_reference_sql(spark, folder):
    cols, expected = duck(folder, ref.BASKET_SNAPSHOT_SQL)
    got = [r.asDict() for r in baskets.basket_snapshot_job(spark, folder).collect()]
    assert len(got) > 0
    assert rows_of(got, cols) == rows_of(expected, cols)
