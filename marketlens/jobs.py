"""Ready-to-run jobs: each takes a SparkSession and the folder of landed tables.

Jobs that write (loads, backfills, exports) work in a fresh folder under the session's
spark.checkpoint.dir, so runs never interfere. Defaults: seed 42, the latest planned
crawl date as run date, run time at midnight of the run date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import (
    clean_location as f_clean_location,
    clean_name as f_clean_name,
    parse_list_price as f_parse_list_price,
    parse_price_loose as f_parse_price_loose,
    parse_price_vnd as f_parse_price_vnd,
    parse_sold_loose as f_parse_sold_loose,
    parse_sold_strict as f_parse_sold_strict,
)
from marketlens.operators import batch as batch_ops
from marketlens.operators import catalog as cat
from marketlens.operators import enrich as en
from marketlens.operators import listings as li
from marketlens.operators import similar
from marketlens.operators.enrich import DEFAULT_PARAMS
from marketlens.plans import load, misread_prices as misread, offers, price_moves, product_names, reports, search_ranks, units
from marketlens.plans import span_report as span_reports
from marketlens.plans import unified_history as unified
from marketlens.plans.rollback import rollback_load as undo_loads
from marketlens.plans.store import SharedWarehouses, Warehouse, input_fingerprint
from marketlens.plans.tables import ensure_tables as ensure_tables_at
from marketlens.plans.tables import export_tables as export_tables_to
from marketlens.session import checkpoint_root, new_work_dir
from marketlens.sources import api as api_src
from marketlens.sources import html_cards, jsonld, landed, rendered_cards
from marketlens.sources.landed import API_SOURCE, HTML_SOURCE, LandedTables

SEED = load.DEFAULT_SEED


def _tables(spark: SparkSession, sf_dir: str) -> LandedTables:
    # Marketplace JSON repeats keys inside products, which the parser refuses unless told otherwise.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return LandedTables(spark, sf_dir)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def latest_plan_date(t: LandedTables) -> dt.date:
    return t.crawl_plan.agg(F.max("crawl_date")).first()[0]


# -- sources ----------------------------------------------------------------


def ingest_landed_pages(spark, sf_dir):
    return landed.ingest_landed_pages(spark, sf_dir, new_work_dir(spark, "ingest"))


def dedupe_landed_pages(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return landed.dedupe_landed_pages(t.api_pages, t.listing_pages)


def page_manifest(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return landed.page_manifest(t.crawl_plan, t.api_pages, t.listing_pages)


def cap_pages(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return landed.cap_pages(t.crawl_plan, t.api_pages, t.listing_pages)


def api_page_prefix(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return api_src.api_page_prefix(t.crawl_plan, t.api_pages)


def api_listing_scan(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return api_src.api_listing_scan(t.crawl_plan, t.api_pages)


def _api_fields(t):
    return api_src.api_records(t.crawl_plan, t.api_pages)


def api_fields(spark, sf_dir):
    return _api_fields(_tables(spark, sf_dir)).select(
        "crawl_date", "query", "page", "pos", "name_raw", "price_raw", "sold_raw", "review_count", "review_score",
        "original_price", "discount_rate", "shop_name", "shop_location", "shipping_fee_est", "stock_status",
    )


def html_card_scan(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return li.html_cards(t.crawl_plan, t.listing_pages)


def rendered_card_text(spark, sf_dir):
    return rendered_cards.rendered_card_text(landed.read_table(spark, sf_dir, "styled_pages"))


def complete_cards(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return html_cards.complete_cards(li.html_cards(t.crawl_plan, t.listing_pages))


def cap_per_query(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return li.html_kept_cards(t.crawl_plan, t.listing_pages)


def jsonld_rating(spark, sf_dir):
    return jsonld.jsonld_rating(_tables(spark, sf_dir).product_pages)


def attach_reviews(spark, sf_dir):
    t = _tables(spark, sf_dir)
    cards = jsonld.attach_reviews(li.html_kept_cards(t.crawl_plan, t.listing_pages), t.product_pages)
    return cards.select(
        "crawl_date", "query", "query_rank", "page", "pos", "product_url", "review_count", "review_score", "rated"
    )


def review_backfill(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return jsonld.review_backfill(li.html_kept_cards(t.crawl_plan, t.listing_pages), t.product_pages)


# -- column functions over the scanned values --------------------------------


def clean_name(spark, sf_dir):
    t = _tables(spark, sf_dir)
    raw = _api_fields(t).select("name_raw").unionByName(li.html_cards(t.crawl_plan, t.listing_pages).select("name_raw"))
    return raw.distinct().select("name_raw", f_clean_name(F.col("name_raw")).alias("name"))


def _per_api_row(spark, sf_dir, name, fn, raw):
    f = _api_fields(_tables(spark, sf_dir))
    return f.select("crawl_date", "query", "page", "pos", fn(F.col(raw)).alias(name))


def parse_price_loose(spark, sf_dir):
    return _per_api_row(spark, sf_dir, "price", f_parse_price_loose, "price_raw")


def parse_sold_loose(spark, sf_dir):
    return _per_api_row(spark, sf_dir, "sold_count", f_parse_sold_loose, "sold_raw")


def _distinct_card_values(spark, sf_dir, raw, name, fn):
    t = _tables(spark, sf_dir)
    vals = li.html_cards(t.crawl_plan, t.listing_pages).select(raw).distinct()
    return vals.select(raw, fn(F.col(raw)).alias(name))


def parse_price_vnd(spark, sf_dir):
    return _distinct_card_values(spark, sf_dir, "price_raw", "price", f_parse_price_vnd)


def parse_list_price(spark, sf_dir):
    return _distinct_card_values(spark, sf_dir, "original_price_raw", "original_price", f_parse_list_price)


def parse_sold_strict(spark, sf_dir):
    return _distinct_card_values(spark, sf_dir, "sold_raw", "sold_count", f_parse_sold_strict)


def clean_location(spark, sf_dir):
    return _distinct_card_values(spark, sf_dir, "shop_location_raw", "shop_location", f_clean_location)


def classify_brand(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return reports.classified_names(t.catalog_legacy, t.price_archive).select("name", "brand")


def classify_category(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return reports.classified_names(t.catalog_legacy, t.price_archive).select("name", "category")


def reclassify_catalog(spark, sf_dir):
    return reports.reclassify_catalog(_tables(spark, sf_dir).catalog_legacy)


# -- listings and enrichment -----------------------------------------------------


def api_listing_etl(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return li.api_listing_etl(t.crawl_plan, t.api_pages, t.shop_pool, SEED)


def html_listing_etl(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return li.html_listing_etl(t.crawl_plan, t.listing_pages, t.product_pages, t.shop_pool, SEED)


def enrich_listings(spark, sf_dir):
    t = _tables(spark, sf_dir)
    out = en.enrich_listings(li.clean_listings(t), t.shop_pool, SEED)
    return out.select(
        "crawl_date", "seq", "sold_count", "review_count", "review_score", "original_price", "discount_rate",
        "shop_name", "shop_location", "shipping_fee_est", "stock_status", "rating_count_1s", "rating_count_5s",
        "est_monthly_revenue", "imputed_fields",
    )


def estimate_from_similar(spark, sf_dir):
    t = _tables(spark, sf_dir)
    listings = _warehouse(spark, "similar").stage(li.clean_listings(t), "listings")
    return similar.enrich_from_similar(listings, t.shop_pool, SEED).select(
        "crawl_date", "seq", "sold_count", "review_count", "review_score", "original_price", "discount_rate",
        "shop_name", "shop_location", "shipping_fee_est", "stock_status", "rating_count_1s", "rating_count_5s",
        "est_monthly_revenue", "imputed_fields",
    )


def estimate_misses(spark, sf_dir):
    t = _tables(spark, sf_dir)
    hidden = _warehouse(spark, "misses").stage(similar.hide_observed(li.clean_listings(t)), "hidden")
    return similar.estimate_misses(hidden, t.shop_pool, SEED)


def _step(spark, sf_dir, step, cols):
    t = _tables(spark, sf_dir)
    out = en.enrich_until(li.clean_listings(t), t.shop_pool, SEED, last_step=step)
    return out.select("crawl_date", "seq", *cols)


def impute_sold(spark, sf_dir):
    return _step(spark, sf_dir, "impute_sold", ["sold_count", F.col("_filled_sold_count").alias("imputed")])


def impute_review_count(spark, sf_dir):
    return _step(spark, sf_dir, "impute_review_count", ["review_count", F.col("_filled_review_count").alias("imputed")])


def impute_review_score(spark, sf_dir):
    return _step(spark, sf_dir, "impute_review_score", ["review_score", F.col("_filled_review_score").alias("imputed")])


def rating_split(spark, sf_dir):
    return _step(spark, sf_dir, "rating_split", ["rating_count_5s", "rating_count_1s"])


def impute_list_price(spark, sf_dir):
    return _step(spark, sf_dir, "impute_list_price", ["original_price", F.col("_filled_original_price").alias("imputed")])


def discount_rate(spark, sf_dir):
    return _step(spark, sf_dir, "discount_rate", ["discount_rate"])


def impute_shipping(spark, sf_dir):
    return _step(spark, sf_dir, "impute_shipping", ["shipping_fee_est", F.col("_filled_shipping_fee_est").alias("imputed")])


def impute_shop(spark, sf_dir):
    return _step(
        spark, sf_dir, "impute_shop",
        ["shop_name", "shop_location", F.col("_filled_shop_name").alias("name_filled"),
         F.col("_filled_shop_location").alias("location_filled")],
    )


def impute_stock(spark, sf_dir):
    return _step(spark, sf_dir, "impute_stock", ["stock_status", F.col("_filled_stock_status").alias("imputed")])


def monthly_revenue(spark, sf_dir):
    return _step(spark, sf_dir, "monthly_revenue", ["est_monthly_revenue"])


# -- batches ----------------------------------------------------------------------


def union_sources(spark, sf_dir):
    return li.batch_listings(_tables(spark, sf_dir), SEED)


def loadable_rows(spark, sf_dir):
    return load.batch_rows(_tables(spark, sf_dir), SEED)


def validate_batch(spark, sf_dir):
    return batch_ops.validate_batch(load.batch_rows(_tables(spark, sf_dir), SEED))


def collapse_duplicates(spark, sf_dir):
    return batch_ops.collapse_duplicates(load.batch_rows(_tables(spark, sf_dir), SEED))


def match_catalog(spark, sf_dir, run_date: dt.date | None = None, seed: int = SEED):
    """run_date defaults to the latest planned crawl date, here and in the jobs below."""
    t = _tables(spark, sf_dir)
    day = replace(t, dates=(run_date or latest_plan_date(t),))
    return cat.match_catalog(t.catalog_legacy, batch_ops.collapse_duplicates(load.batch_rows(day, seed)))


def stamp_keys(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return cat.stamp_keys(li.batch_listings(t, SEED, impute=False), t.catalog_legacy)


def insert_if_absent(spark, sf_dir):
    t = _tables(spark, sf_dir)
    wh = _warehouse(spark, "insert-if-absent")
    wh.initialize(t.catalog_legacy, t.price_archive)
    legacy = t.catalog_legacy.filter(F.col("source").isNotNull() & F.col("crawled_at").isNotNull())
    candidates = legacy.select(
        cat.history_row_id(F.col("name"), F.col("source"), F.to_date("crawled_at")).alias("id"),
        "name", "source", "price", "sold_count", F.to_date("crawled_at").alias("crawl_date"),
        F.col("crawled_at").alias("created_at"),
    )
    kept = wh.stage(cat.insert_if_absent(candidates, wh.read_history()), "insert-if-absent")
    wh.append_history(cat.evolve_history_schema(kept))
    return kept.select("name", "source", "crawl_date", "price", "sold_count")


# -- loads ------------------------------------------------------------------------


def daily_load(spark, sf_dir, run_date: dt.date | None = None, seed: int = SEED):
    t = _tables(spark, sf_dir)
    return load.daily_load(_warehouse(spark, "daily-load"), t, run_date or latest_plan_date(t), seed)


def upsert_products(spark, sf_dir, run_date: dt.date | None = None, seed: int = SEED):
    t = _tables(spark, sf_dir)
    wh = _warehouse(spark, "upsert")
    load.daily_load_outcome(wh, t, run_date or latest_plan_date(t), seed)
    return wh.read_catalog()


def snapshot_history(spark, sf_dir, run_date: dt.date | None = None, seed: int = SEED):
    t = _tables(spark, sf_dir)
    outcome = load.daily_load_outcome(_warehouse(spark, "snapshot"), t, run_date or latest_plan_date(t), seed, keep_added=True)
    added = spark.createDataFrame([], schemas.PRICE_HISTORY) if outcome.added is None else outcome.added
    return added.select(
        "name", "source", "crawl_date", "price", "sold_count", "review_count", "review_score", "brand", "category",
        "created_at", "est_monthly_revenue",
    )


def rollback_load(spark, sf_dir, day: dt.date | None = None, seed: int = SEED):
    """Backfills a warehouse, then undoes its loads from ``day`` on; by default only the last one."""
    filled = load.backfill(_warehouse(spark, "rollback"), _tables(spark, sf_dir), seed)
    return undo_loads(filled.warehouse, day or max(filled.dates, default=dt.date.max))


def empty_batch_gate(spark, sf_dir):
    return load.empty_batch_gate(_tables(spark, sf_dir))


def _backfill(spark, sf_dir, label="backfill"):
    return load.backfill(_warehouse(spark, label), _tables(spark, sf_dir), SEED)


LOAD_INPUTS = ("crawl_plan", "api_pages", "listing_pages", "product_pages", "shop_pool", "catalog_legacy",
               "price_archive", "sale_periods")


def rules_digest() -> str:
    """A digest of this package's own code for listings and loads, so that a changed rule rebuilds stored loads."""
    root = Path(__file__).parent
    files = sorted(p for part in ("functions", "sources", "operators", "plans") for p in (root / part).glob("*.py"))
    return hashlib.sha256(b"".join(p.read_bytes() for p in files)).hexdigest()


def stored_warehouse(spark, sf_dir, seed=SEED) -> Warehouse:
    """The warehouse a backfill of these landed tables built; rebuilt when the inputs change.

    Reports read stored tables, as they would in production, instead of reloading.
    """
    key = input_fingerprint(spark, sf_dir, LOAD_INPUTS, f"{sf_dir}|seed={seed}|{DEFAULT_PARAMS}|{rules_digest()}")
    shared = SharedWarehouses(spark, f"{checkpoint_root(spark)}/marketlens-warehouses")
    return shared.get_or_build(key, lambda wh: load.backfill(wh, _tables(spark, sf_dir), seed))


def _stored_catalog(spark, sf_dir):
    return stored_warehouse(spark, sf_dir).read_catalog()


def _stored_history(spark, sf_dir):
    return stored_warehouse(spark, sf_dir).read_history()


def backfill_catalog(spark, sf_dir):
    return _backfill(spark, sf_dir).catalog()


def backfill_history(spark, sf_dir):
    return _backfill(spark, sf_dir).history().drop("id").select(
        "name", "source", "crawl_date", "price", "sold_count", "review_count", "review_score", "brand", "category",
        "created_at", "est_monthly_revenue",
    )


def run_summary(spark, sf_dir):
    return load.run_summary(_backfill(spark, sf_dir))


def catalog_count(spark, sf_dir):
    return load.catalog_count(_backfill(spark, sf_dir))


def new_and_unseen(spark, sf_dir):
    return load.new_and_unseen(_backfill(spark, sf_dir))


# -- table management ---------------------------------------------------------------


def ensure_tables(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return ensure_tables_at(
        spark,
        {
            "all_products": f"{t.base_dir}/catalog_legacy.parquet",
            "price_history": f"{t.base_dir}/price_archive.parquet",
            "sale_periods": f"{t.base_dir}/sale_periods.parquet",
        },
    )


def evolve_catalog_schema(spark, sf_dir):
    t = _tables(spark, sf_dir)
    wh = _warehouse(spark, "evolve-catalog")
    wh.initialize(t.catalog_legacy, t.price_archive.limit(0))
    return wh.read_catalog()


def evolve_history_schema(spark, sf_dir):
    t = _tables(spark, sf_dir)
    wh = _warehouse(spark, "evolve-history")
    wh.write_initial_history(t.price_archive)
    return wh.read_history().select(*schemas.HISTORY_COLUMNS)


def seed_sale_periods(spark, sf_dir):
    t = _tables(spark, sf_dir)
    wh = _warehouse(spark, "seed-periods")
    wh.append_periods(t.sale_periods)
    load.seed_periods(wh)
    return wh.read_periods()


def export_tables(spark, sf_dir):
    bf = _backfill(spark, sf_dir, "export")
    periods = bf.warehouse.read_periods()
    history = bf.history().drop("id")
    out = new_work_dir(spark, "export-out")
    return export_tables_to(spark, {"all_products": bf.catalog(), "price_history": history, "sale_periods": periods}, out)


# -- reports --------------------------------------------------------------------------


def top_revenue(spark, sf_dir):
    return reports.top_revenue(_stored_catalog(spark, sf_dir), 10)


def landed_price(spark, sf_dir):
    return reports.landed_price(_stored_catalog(spark, sf_dir))


def rating_quality(spark, sf_dir):
    return reports.rating_quality(_stored_catalog(spark, sf_dir))


def shop_leaderboard(spark, sf_dir):
    return reports.shop_leaderboard(_stored_catalog(spark, sf_dir))


def price_trend(spark, sf_dir):
    return reports.price_trend(_stored_history(spark, sf_dir))


def cross_source_price_gap(spark, sf_dir):
    return reports.cross_source_price_gap(_stored_history(spark, sf_dir))


def approx_price_quantiles(spark, sf_dir):
    return reports.approx_price_quantiles(_stored_history(spark, sf_dir))


def daily_category_price_index(spark, sf_dir):
    return reports.daily_category_price_index(_stored_history(spark, sf_dir))


def sale_period_prices(spark, sf_dir):
    wh = stored_warehouse(spark, sf_dir)
    return reports.sale_period_prices(wh.read_history(), wh.read_periods())


def price_intervals(spark, sf_dir):
    """Writes the stretches as a table and returns it."""
    wh = _warehouse(spark, "price-intervals")
    stretches = price_moves.price_intervals(_stored_history(spark, sf_dir))
    stretches.write.parquet(wh.path("price_intervals"))
    return spark.read.schema(stretches.schema).parquet(wh.path("price_intervals"))


def price_volatility(spark, sf_dir, first: dt.date | None = None, last: dt.date | None = None):
    return price_moves.price_volatility(_stored_history(spark, sf_dir), first, last)


def sale_effect(spark, sf_dir):
    wh = stored_warehouse(spark, sf_dir)
    return price_moves.sale_effect(wh.read_history(), wh.read_periods())


def match_offers(spark, sf_dir, least: float = 0.8):
    names = offers.offer_names(_stored_catalog(spark, sf_dir))
    return offers.match_offers(_warehouse(spark, "match-offers").stage(names, "names"), least)


def search_rank_moves(spark, sf_dir):
    t = _tables(spark, sf_dir)
    columns = ("query", "crawl_date", "page", "pos", f_clean_name(F.col("name_raw")).alias("name"))
    api = _api_fields(t).select(F.lit(API_SOURCE).alias("source"), *columns)
    html = html_cards.complete_cards(li.html_cards(t.crawl_plan, t.listing_pages)).select(F.lit(HTML_SOURCE).alias("source"), *columns)
    places = search_ranks.search_places(api.unionByName(html))
    return search_ranks.search_rank_moves(_warehouse(spark, "search-ranks").stage(places, "places"))


def renamed_products(spark, sf_dir, k: int = 2):
    return product_names.renamed_products(_stored_history(spark, sf_dir), k)


def restore_cut_names(spark, sf_dir):
    t = _tables(spark, sf_dir)
    cards = html_cards.complete_cards(li.html_cards(t.crawl_plan, t.listing_pages))
    listed = _api_fields(t).select(F.lit(API_SOURCE).alias("source"), "name_raw").union(cards.select(F.lit(HTML_SOURCE), "name_raw"))
    return product_names.restore_cut_names(listed)


def unify_history(spark, sf_dir, k: int = 2):
    """Writes which name belongs to which product, and the unified history by crawl date; returns the history."""
    t = _tables(spark, sf_dir)
    wh = _warehouse(spark, "unified-history")
    batch = batch_ops.collapse_duplicates(load.batch_rows(t, SEED, impute=False))
    days = wh.stage(unified.observed_days(batch, t.price_archive), "observed_days")
    products = unified.product_names(days, renamed_products(spark, sf_dir, k), restore_cut_names(spark, sf_dir))
    return wh.stage(unified.unify_history(days, wh.stage(products, "product_names")), "unified_history", "crawl_date")


def misread_prices(spark, sf_dir, factor: int = 10):
    """Writes the misread listings as a table, so that reports can leave them out, and returns it."""
    wh = _warehouse(spark, "misread-prices")
    listings = wh.stage(_plain_listings(spark, sf_dir).select("crawl_date", "seq", "name", "source", "price"), "listings")
    return wh.stage(misread.misread_prices(listings, factor), "misread_prices")


def price_drop_alerts(spark, sf_dir):
    return reports.price_drop_alerts(_tables(spark, sf_dir).price_archive, 10.0)


def history_gaps(spark, sf_dir):
    return reports.history_gaps(_tables(spark, sf_dir).price_archive)


def _plain_listings(spark, sf_dir):
    return li.batch_listings(_tables(spark, sf_dir), SEED, impute=False)


def brand_category_revenue(spark, sf_dir):
    return reports.brand_category_revenue(_plain_listings(spark, sf_dir))


def approx_distinct_products(spark, sf_dir):
    return reports.approx_distinct_products(_plain_listings(spark, sf_dir))


def sponsored_saturation(spark, sf_dir):
    return reports.sponsored_saturation(_plain_listings(spark, sf_dir))


def _observed_counts(spark, sf_dir):
    t = _tables(spark, sf_dir)
    groups = batch_ops.collapse_duplicates(load.batch_rows(t, SEED, impute=False))
    return units.observations(groups, t.price_archive)


def monthly_units(spark, sf_dir):
    return units.monthly_units(_observed_counts(spark, sf_dir))


def sale_calendar_units(spark, sf_dir):
    periods = cat.seed_sale_periods(spark, _tables(spark, sf_dir).sale_periods, dt.datetime(2025, 1, 1))
    return units.sale_calendar_units(_observed_counts(spark, sf_dir), periods)


def span_report(spark, sf_dir, first: dt.date = dt.date.min, last: dt.date = dt.date.max):
    """Stores a summary of every crawl date and answers a span from the summaries; by default all days."""
    listings, wh = _plain_listings(spark, sf_dir), _warehouse(spark, "day-summaries")
    days = sorted(r["crawl_date"] for r in _tables(spark, sf_dir).crawl_plan.select("crawl_date").distinct().collect())
    span_reports.summarise_days(wh, listings, days)
    return span_reports.span_report(wh, first, last)


def crawl_coverage(spark, sf_dir):
    t = _tables(spark, sf_dir)
    return reports.crawl_coverage(t.crawl_plan, t.api_pages, t.listing_pages)


def fetch_success_rate(spark, sf_dir):
    return reports.fetch_success_rate(_tables(spark, sf_dir).product_pages)


# -- streaming --------------------------------------------------------------------------


def streaming_page_counts(spark, sf_dir):
    from marketlens.streaming.page_counts import run_page_counts

    return run_page_counts(spark, sf_dir, new_work_dir(spark, "stream-pages"))


def streaming_ratings(spark, sf_dir):
    from marketlens.streaming.ratings import run_ratings

    return run_ratings(spark, sf_dir, new_work_dir(spark, "stream-ratings"))


def streaming_card_ratings(spark, sf_dir):
    from marketlens.streaming.card_ratings import run_card_ratings

    return run_card_ratings(spark, sf_dir, new_work_dir(spark, "stream-card-ratings")).drop("closed")


def incremental_load(spark, sf_dir):
    from marketlens.streaming.incremental import run_incremental

    return run_incremental(spark, sf_dir, _warehouse(spark, "incremental"), SEED)


def catalog_versions(spark, sf_dir):
    wh = stored_warehouse(spark, sf_dir)
    rows = spark.read.parquet(wh.path("all_products"))
    return reports.catalog_versions(wh.commits(), rows)
