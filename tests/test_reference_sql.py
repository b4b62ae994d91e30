"""Queries that SQL can state exactly agree with their reference SQL run in DuckDB."""

import decimal
import os

import duckdb
import pytest

from marketlens import jobs
from marketlens.oracles import reference_sql

TABLES = ("crawl_plan", "api_pages", "listing_pages", "product_pages", "catalog_legacy", "price_archive", "shop_pool", "sale_periods")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(reference_sql()[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert _rows(got) == _rows(want)
