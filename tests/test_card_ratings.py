"""The streamed join of cards and ratings against the same join in batch, with restarts and closing dates."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.sources.html_cards import complete_cards, html_card_scan
from marketlens.sources.jsonld import first_success_ratings
from marketlens.sources.landed import LandedTables
from marketlens.streaming.card_ratings import PARTS, run_card_ratings

D1 = dt.date(2025, 3, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.drop("closed", "rated_at").collect())


def test_equals_the_batch_join_and_survives_a_restart(spark, sf001, work_dir):
    t = LandedTables(spark, sf001)
    in_time = F.col("fetched_at") < F.date_add("crawl_date", 4).cast("timestamp_ntz")
    cards = complete_cards(html_card_scan(t.listing_pages.filter(in_time)))
    ratings = first_success_ratings(t.product_pages.filter(in_time))
    want = cards.groupBy("crawl_date", "product_url").agg(F.min("fetched_at").alias("listed_at")).join(ratings, ["crawl_date", "product_url"], "left")
    want = want.select(
        "crawl_date", "product_url", "listed_at", F.coalesce("review_count", F.lit(0)), F.coalesce("review_score", F.lit(0.0)), F.col("found").isNotNull()
    )
    got = run_card_ratings(spark, sf001, work_dir)
    assert _rows(got) == _rows(want) == _rows(run_card_ratings(spark, sf001, work_dir))


def test_a_date_closes_while_later_pages_arrive(spark, work_dir):
    """Two crawl dates a month apart, landed one after the other; pages are made up for the test."""
    folder, card = f"{work_dir}/landed", '<div data-qa-locator="product-item"><a title="A" href="/{}">A</a><span class="ooOxS">1 ₫</span></div>'

    def land(day, hours, urls, fetches):
        at = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)
        pages = [(day, "q", 1, 1, "u", "".join(card.format(u) for u in urls), at)]
        spark.createDataFrame(pages, schemas.LISTING_PAGES).coalesce(1).write.mode("append").parquet(f"{folder}/listing_pages.parquet")
        fetched = [(i, day, f"/{u}", 1, status, "", at + dt.timedelta(hours=1)) for i, (u, status) in enumerate(fetches)]
        spark.createDataFrame(fetched, schemas.PRODUCT_PAGES).coalesce(1).write.mode("append").parquet(f"{folder}/product_pages.parquet")
        return {(r["crawl_date"], r["product_url"]): (r["rated"], r["closed"]) for r in run_card_ratings(spark, folder, f"{work_dir}/out").collect()}

    assert land(D1, 1, ["a", "b"], [("a", 500), ("b", 200), ("unlisted", 200)]) == {(D1, "/a"): (False, False), (D1, "/b"): (True, False)}
    assert land(D1, 30, ["b", "c"], [("c", 200)])[D1, "/c"] == (True, False)
    assert land(D1, 96, ["late"], [("a", 200)])[D1, "/a"] == (False, False)
    later = dt.date(2025, 4, 1)
    assert land(later, 1, ["a"], [("a", 404)]) == {
        (D1, "/a"): (False, True), (D1, "/b"): (True, True), (D1, "/c"): (True, True), (later, "/a"): (False, False)
    }


def test_state_is_kept_for_parts_of_a_date_not_for_products(spark, work_dir):
    """400 products of one date, of which every other one is rated; pages are made up for the test."""
    folder, at = f"{work_dir}/landed", dt.datetime(2025, 3, 1, 1)
    card = '<div data-qa-locator="product-item"><a title="A" href="/{}">A</a><span class="ooOxS">1 ₫</span></div>'
    html = "".join(card.format(i) for i in range(400))
    spark.createDataFrame([(D1, "q", 1, 1, "u", html, at)], schemas.LISTING_PAGES).write.parquet(f"{folder}/listing_pages.parquet")
    fetched = [(i, D1, f"/{i}", 1, 200, "", at) for i in range(0, 400, 2)]
    spark.createDataFrame(fetched, schemas.PRODUCT_PAGES).write.parquet(f"{folder}/product_pages.parquet")
    got = {r["product_url"]: (r["listed_at"], r["rated_at"]) for r in run_card_ratings(spark, folder, f"{work_dir}/out").collect()}
    assert got == {f"/{i}": (at, None if i % 2 else at) for i in range(400)}
    assert 0 < spark.read.format("statestore").load(f"{work_dir}/out/_checkpoint/card_ratings").count() <= PARTS
