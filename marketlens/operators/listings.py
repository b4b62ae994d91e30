"""Per-source listing pipelines, the combined batch and its loader shape.

Both sources produce the same clean record, tagged with its source and an arrival
order `seq = (source_rank, query_rank, page, pos)`, API source first. Rows of different
crawl dates never mix: every key and window includes crawl_date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import (
    classify_brand,
    classify_category,
    clean_location,
    clean_name,
    parse_list_price,
    parse_price_loose,
    parse_price_vnd,
    parse_sold_loose,
    parse_sold_strict,
)
from marketlens.operators.enrich import DEFAULT_PARAMS, ImputeParams, enrich_listings
from marketlens.sources.api import api_records
from marketlens.sources.html_cards import CardSelectors, DEFAULT_SELECTORS, FIELDS, cap_per_query, complete_cards, html_card_scan
from marketlens.sources.jsonld import attach_reviews
from marketlens.sources.landed import API_SOURCE, HTML_SOURCE, cap_landed_pages, html_landings, records_of

API_RANK, HTML_RANK = 0, 1

CLEAN_COLUMNS = (
    "crawl_date",
    "seq",
    "name",
    "price",
    "sold_count",
    "review_count",
    "review_score",
    "brand",
    "category",
    "source",
    "original_price",
    "discount_rate",
    "shop_name",
    "shop_location",
    "shipping_fee_est",
    "stock_status",
)
OUTPUT_COLUMNS = ("crawl_date", "seq") + schemas.LISTING_COLUMNS + ("imputed_fields",)


def _seq(source_rank: int):
    return F.struct(
        F.lit(source_rank).cast("int").alias("source_rank"),
        F.col("query_rank").cast("int").alias("query_rank"),
        F.col("page").cast("int").alias("page"),
        F.col("pos").cast("int").alias("pos"),
    )


def api_clean_listings(crawl_plan: DataFrame, api_pages: DataFrame) -> DataFrame:
    """API records cleaned and classified, before enrichment."""
    raw = api_records(crawl_plan, api_pages)
    name = clean_name(F.col("name_raw"))
    return raw.select(
        "crawl_date",
        "query",
        _seq(API_RANK).alias("seq"),
        name.alias("name"),
        parse_price_loose(F.col("price_raw")).alias("price"),
        parse_sold_loose(F.col("sold_raw")).alias("sold_count"),
        F.col("review_count").cast("bigint").alias("review_count"),
        F.col("review_score").cast("double").alias("review_score"),
        classify_brand(name).alias("brand"),
        classify_category(name).alias("category"),
        F.lit(API_SOURCE).alias("source"),
        F.col("original_price").cast("bigint").alias("original_price"),
        F.col("discount_rate").cast("int").alias("discount_rate"),
        "shop_name",
        "shop_location",
        "shipping_fee_est",
        "stock_status",
    )


def html_cards(crawl_plan: DataFrame, listing_pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Raw cards of the counting landings of the planned pages 1..N, one row per card."""
    return records_of(html_card_scan(listing_pages, selectors), cap_landed_pages(crawl_plan, html_landings(listing_pages))).select(
        "crawl_date", "query", "query_rank", "page", "pos", *FIELDS
    )


def html_kept_cards(crawl_plan: DataFrame, listing_pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Complete cards within each term's product cap."""
    return cap_per_query(complete_cards(html_cards(crawl_plan, listing_pages, selectors)), crawl_plan, HTML_SOURCE)


def html_clean_listings(
    crawl_plan: DataFrame, listing_pages: DataFrame, product_pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS
) -> DataFrame:
    """HTML cards with ratings, cleaned and classified, before enrichment."""
    cards = attach_reviews(html_kept_cards(crawl_plan, listing_pages, selectors), product_pages)
    name = clean_name(F.col("name_raw"))
    return cards.select(
        "crawl_date",
        "query",
        _seq(HTML_RANK).alias("seq"),
        name.alias("name"),
        parse_price_vnd(F.col("price_raw")).alias("price"),
        parse_sold_strict(F.col("sold_raw")).alias("sold_count"),
        F.col("review_count").cast("bigint").alias("review_count"),
        F.col("review_score").cast("double").alias("review_score"),
        classify_brand(name).alias("brand"),
        classify_category(name).alias("category"),
        F.lit(HTML_SOURCE).alias("source"),
        parse_list_price(F.col("original_price_raw")).alias("original_price"),
        F.lit(None).cast("int").alias("discount_rate"),
        F.lit(None).cast("string").alias("shop_name"),
        clean_location(F.col("shop_location_raw")).alias("shop_location"),
        F.lit(None).cast("bigint").alias("shipping_fee_est"),
        F.lit(None).cast("string").alias("stock_status"),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(*OUTPUT_COLUMNS)


def api_listing_etl(
    crawl_plan: DataFrame, api_pages: DataFrame, shop_pool: DataFrame, seed: int,
    impute: bool = True, params: ImputeParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Landed API pages to clean, classified, enriched listings in arrival order."""
    return _finish(enrich_listings(api_clean_listings(crawl_plan, api_pages), shop_pool, seed, impute, params))


def html_listing_etl(
    crawl_plan: DataFrame, listing_pages: DataFrame, product_pages: DataFrame, shop_pool: DataFrame, seed: int,
    impute: bool = True, params: ImputeParams = DEFAULT_PARAMS, selectors: CardSelectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Landed HTML and product pages to clean, classified, enriched listings."""
    clean = html_clean_listings(crawl_plan, listing_pages, product_pages, selectors)
    return _finish(enrich_listings(clean, shop_pool, seed, impute, params))


def clean_listings(tables, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Both sources' clean listings before enrichment."""
    api = api_clean_listings(tables.crawl_plan, tables.api_pages)
    html = html_clean_listings(tables.crawl_plan, tables.listing_pages, tables.product_pages, selectors)
    return api.unionByName(html)


def union_sources(api_rows: DataFrame, html_rows: DataFrame) -> DataFrame:
    """Both sources' listings as one batch; a column one side lacks is NULL."""
    return api_rows.unionByName(html_rows, allowMissingColumns=True)


def batch_listings(tables, seed: int, impute: bool = True, params: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    """union_sources of both enriched pipelines over every crawl date.

    Enrichment runs once over the union, which is equivalent row by row to enriching
    each source on its own and saves a second pass over the pool join.
    """
    enriched = enrich_listings(clean_listings(tables), tables.shop_pool, seed, impute, params)
    return enriched.select(*OUTPUT_COLUMNS)


REQUIRED_LOAD_COLUMNS = ("name", "price", "sold_count", "brand", "category", "source")
ZERO_DEFAULTS = ("review_count", "review_score", "rating_count_1s", "rating_count_5s", "est_monthly_revenue")


def loadable_rows(batch: DataFrame) -> DataFrame:
    """Shape a batch into the loader's seventeen columns.

    A batch lacking a required column loads nothing. Absent zero-default columns become 0
    and other absent columns NULL; a value present as NULL stays NULL.
    """
    if any(c not in batch.columns for c in REQUIRED_LOAD_COLUMNS):
        return batch.limit(0).select(*[F.lit(None).cast(t if isinstance(t, str) else t).alias(n) for n, t in [("crawl_date", "date"), ("seq", schemas.SEQ)] + list(schemas.LISTING_FIELDS)], F.array().cast("array<string>").alias("imputed_fields"))
    cols = [F.col("crawl_date"), F.col("seq")]
    for name, kind in schemas.LISTING_FIELDS:
        if name in batch.columns:
            cols.append(F.col(name).cast(kind).alias(name))
        elif name in ZERO_DEFAULTS:
            cols.append(F.lit(0).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    flags = F.col("imputed_fields") if "imputed_fields" in batch.columns else F.array().cast("array<string>")
    cols.append(flags.alias("imputed_fields"))
    return batch.select(*cols)
