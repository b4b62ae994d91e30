"""Catalog and history reports agree with direct pandas computations on a backfill."""

import os

import pandas as pd
import pytest

from marketlens.plans import reports
from marketlens.plans.load import backfill
from marketlens.plans.store import Warehouse
from marketlens.sources.landed import LandedTables


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("reports") / "wh"))
    bf = backfill(wh, LandedTables(spark, sf001), seed=11)
    return bf.catalog(), bf.history()


def test_top_revenue(built):
    catalog, _ = built
    got = [(r["rank"], r["name"], r["source"]) for r in reports.top_revenue(catalog, 5).collect()]
    pdf = catalog.toPandas()
    pdf = pdf[pdf.est_monthly_revenue.notna()]
    rows = sorted(
        pdf.itertuples(), key=lambda r: (-r.est_monthly_revenue, r.name.encode("utf-8"), (r.source is None, r.source or ""))
    )[:5]
    assert got == [(i + 1, r.name, r.source) for i, r in enumerate(rows)]


def test_rating_quality(built):
    catalog, _ = built
    got = {r["brand"]: (r["products"], r["reviews"], r["five_star"]) for r in reports.rating_quality(catalog).collect()}
    pdf = catalog.select("brand", "review_count", "rating_count_5s").toPandas()
    want = {
        b: (len(g), int(g.review_count.fillna(0).sum()), int(g.rating_count_5s.fillna(0).sum()))
        for b, g in pdf.groupby("brand", dropna=False)
    }
    assert {(None if pd.isna(k) else k): v for k, v in want.items()} == got


def test_price_trend_and_gap(built):
    _, history = built
    trend = {(r["name"], r["source"], r["crawl_date"]): (r["prev_date"], r["price_change"]) for r in reports.price_trend(history).collect()}
    pdf = history.select("name", "source", "crawl_date", "price").toPandas().sort_values("crawl_date")
    for (name, source), g in pdf.groupby(["name", "source"]):
        prev = None
        for r in g.itertuples():
            want_change = None if prev is None or pd.isna(prev[1]) or pd.isna(r.price) else int(r.price) - int(prev[1])
            assert trend[(name, source, r.crawl_date)] == ((prev[0] if prev else None), want_change)
            prev = (r.crawl_date, r.price)
    gaps = reports.cross_source_price_gap(history).collect()
    priced = pdf[pdf.price.notna()]
    both = priced.pivot_table(index=["name", "crawl_date"], columns="source", values="price", aggfunc="max").dropna()
    assert len(gaps) == len(both)
