"""Plan shape: Python runs only in the HTML card scan; scans prune columns and partitions."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from marketlens.operators.listings import api_listing_etl, html_clean_listings, html_listing_etl
from marketlens.plans.store import Warehouse
from marketlens.sources.jsonld import first_success_ratings
from marketlens.sources.landed import LandedTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_api_pipeline_has_no_python(spark, sf001):
    t = LandedTables(spark, sf001)
    plan = _plan(api_listing_etl(t.crawl_plan, t.api_pages, t.shop_pool, 1))
    assert not any(n in plan for n in PYTHON_NODES)


def test_whole_pages_are_never_shuffled(spark, sf001):
    t = LandedTables(spark, sf001)
    for df in (
        api_listing_etl(t.crawl_plan, t.api_pages, t.shop_pool, 1),
        html_listing_etl(t.crawl_plan, t.listing_pages, t.product_pages, t.shop_pool, 1),
    ):
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert shuffled and not any(re.search(r"\b(body|html|data|item)#", columns) for columns in shuffled)


def test_ratings_stay_in_the_jvm_and_prune_columns(spark, sf001):
    t = LandedTables(spark, sf001)
    df = first_success_ratings(t.product_pages)
    plan = _plan(df)
    assert not any(n in plan for n in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(status)" in plan or "GreaterThanOrEqual(status,200)" in plan
    assert "attempt" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_only_the_card_scan_uses_python(spark, sf001):
    t = LandedTables(spark, sf001)
    plan = _plan(html_clean_listings(t.crawl_plan, t.listing_pages, t.product_pages))
    assert plan.count("MapInPandas") == 1
    assert not any(n in plan for n in PYTHON_NODES if n != "MapInPandas")


def test_history_reads_prune_by_date(spark, work_dir):
    wh = Warehouse(spark, os.path.join(work_dir, "wh"))
    rows = spark.createDataFrame(
        [(1, "A", "S", 10, 1, dt.date(2025, 1, d), None, None, 0, None, None, None) for d in (1, 2, 3)],
        "id bigint, name string, source string, price int, sold_count int, crawl_date date, created_at timestamp_ntz, "
        "est_monthly_revenue bigint, review_count int, review_score decimal(3,2), brand string, category string",
    )
    wh.append_history(rows)
    df = wh.read_history().filter(F.col("crawl_date").isin([dt.date(2025, 1, 2)]))
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[[^\n]*crawl_date", plan) and df.count() == 1
