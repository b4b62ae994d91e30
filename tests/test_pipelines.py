"""Laws of the source pipelines on the small tables with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.listings import api_listing_etl, html_listing_etl, batch_listings
from marketlens.plans import reports
from marketlens.sources.api import api_page_prefix
from marketlens.sources.landed import LandedTables


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    return folder


def test_prefix_stops_at_first_bad_page(spark, odd):
    t = LandedTables(spark, odd)
    kept = api_page_prefix(t.crawl_plan, t.api_pages).groupBy("crawl_date", "query").agg(
        F.max("page").alias("last"), F.count(F.lit(1)).alias("n")
    )
    assert kept.filter(F.col("last") != F.col("n")).count() == 0


def test_union_counts_and_order(spark, odd):
    t = LandedTables(spark, odd)
    a = api_listing_etl(t.crawl_plan, t.api_pages, t.shop_pool, 3).count()
    h = html_listing_etl(t.crawl_plan, t.listing_pages, t.product_pages, t.shop_pool, 3).count()
    u = batch_listings(t, 3)
    assert u.count() == a + h
    assert u.select("crawl_date", "seq").distinct().count() == a + h


def test_cards_capped_and_ratings_attached(spark, odd):
    caps = jobs.cap_per_query(spark, odd)
    plan = LandedTables(spark, odd).crawl_plan.filter("source = 'Lazada'").select("crawl_date", "query", "max_products").distinct()
    over = caps.join(plan, ["crawl_date", "query"]).filter("max_products > 0 AND rank > max_products")
    assert over.count() == 0
    assert jobs.attach_reviews(spark, odd).count() == caps.count()


def test_approx_distinct_within_error(spark, odd):
    listings = batch_listings(LandedTables(spark, odd), 1, impute=False)
    exact = listings.groupBy("crawl_date", "source").agg(F.countDistinct("name").alias("exact"))
    approx = reports.approx_distinct_products(listings).join(exact, ["crawl_date", "source"])
    assert approx.filter(F.abs(F.col("distinct_names") - F.col("exact")) > 0.05 * F.col("exact") + 1e-9).count() == 0


def test_quantiles_are_ordered_observed_prices(spark, sf001):
    q = jobs.approx_price_quantiles(spark, sf001)
    assert q.filter("p25 > p50 OR p50 > p75").count() == 0
    assert q.count() > 0
