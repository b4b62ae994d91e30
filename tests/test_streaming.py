"""Streams equal their batch counterparts and survive restarts and replays."""

import os

from pyspark.sql import functions as F

from marketlens.jobs import LOAD_INPUTS
from marketlens.plans.load import backfill, run_summary
from marketlens.plans.reports import _good_landing
from marketlens.plans.store import Warehouse
from marketlens.sources.jsonld import first_success_ratings
from marketlens.sources.landed import LandedTables, search_landings
from marketlens.streaming.incremental import run_incremental
from marketlens.streaming.page_counts import run_page_counts
from marketlens.streaming.ratings import run_ratings


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_page_counts_equal_batch_and_restart(spark, sf001, work_dir):
    first = _sorted(run_page_counts(spark, sf001, work_dir))
    again = _sorted(run_page_counts(spark, sf001, work_dir))
    t = LandedTables(spark, sf001)
    landings = search_landings(t.api_pages, t.listing_pages).withColumn(
        "good", F.coalesce(_good_landing(F.col("source"), F.col("status"), F.col("content")), F.lit(False))
    )
    batch = landings.groupBy("crawl_date", "source").agg(
        F.count(F.lit(1)).alias("landings"),
        F.countDistinct("query", "page").alias("pages"),
        F.count_if("good").alias("good"),
        F.count_if(F.col("fetched_at") >= F.date_add("crawl_date", 1).cast("timestamp_ntz")).alias("late"),
    )
    assert first == _sorted(batch) == again


def test_ratings_equal_batch(spark, sf001, work_dir):
    got = run_ratings(spark, sf001, work_dir)
    t = LandedTables(spark, sf001)
    counts = t.product_pages.groupBy("crawl_date", "product_url").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("status").between(200, 299)).alias("successes")
    )
    want = counts.join(first_success_ratings(t.product_pages), ["crawl_date", "product_url"], "left").select(
        "crawl_date", "product_url", "fetches", "successes",
        F.coalesce("review_count", F.lit(0).cast("bigint")), F.coalesce("review_score", F.lit(0.0)),
        F.coalesce("found", F.lit(False)),
    )
    assert _sorted(got) == _sorted(want)


def test_incremental_equals_backfill(spark, sf001, work_dir):
    stream_wh = Warehouse(spark, os.path.join(work_dir, "stream"))
    summary = run_incremental(spark, sf001, stream_wh, seed=4)
    rerun = run_incremental(spark, sf001, stream_wh, seed=4)
    assert _sorted(summary) == _sorted(rerun)
    bf = backfill(Warehouse(spark, os.path.join(work_dir, "batch")), LandedTables(spark, sf001), seed=4)
    assert all(r["dropped"] == 0 for r in summary.collect())
    assert sorted(tuple(r)[:6] for r in summary.collect()) == _sorted(run_summary(bf))
    cat_cols = ["name", "source", "price", "sold_count", "review_count", "review_score", "brand", "category"]
    assert _sorted(stream_wh.read_catalog().select(*cat_cols)) == _sorted(bf.catalog().select(*cat_cols))


def test_incremental_waits_for_every_file_of_a_date(spark, data_root, work_dir):
    """Several dates, page tables cut into files, and one table far ahead of the others."""
    source, split = os.path.join(data_root, "sf0.01"), os.path.join(work_dir, "landed")
    t = LandedTables(spark, source)
    days = sorted(r["crawl_date"] for r in t.crawl_plan.select("crawl_date").distinct().collect())[:2]
    for name in LOAD_INPUTS:
        df = t.table(name)
        dated = name in ("crawl_plan", "api_pages", "listing_pages", "product_pages")
        df = df.filter(F.col("crawl_date").isin(*days)) if dated else df
        parts = {"listing_pages": 3, "product_pages": 2}.get(name, 1)
        df.repartition(parts).write.parquet(f"{split}/{name}.parquet")
    wh = Warehouse(spark, os.path.join(work_dir, "stream"))
    summary = run_incremental(spark, split, wh, max_files=1)
    bf = backfill(Warehouse(spark, os.path.join(work_dir, "batch")), LandedTables(spark, split))
    late = {r["run_date"]: r["dropped"] for r in summary.collect()}
    want = {r["run_date"]: tuple(r) for r in run_summary(bf).collect()}
    assert set(late) == set(want) == set(days)
    for r in summary.collect():
        if not late[r["run_date"]]:
            assert tuple(r)[:6] == want[r["run_date"]]
        assert r["html_rows"] > 0
