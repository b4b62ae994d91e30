"""Declared schemas of the landed tables, the listing record and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CRAWL_PLAN = _s(
    ("crawl_date", DateType()),
    ("source", StringType()),
    ("query", StringType()),
    ("query_rank", IntegerType()),
    ("pages", IntegerType()),
    ("max_products", IntegerType()),
)

API_PAGES = _s(
    ("crawl_date", DateType()),
    ("query", StringType()),
    ("query_rank", IntegerType()),
    ("page", IntegerType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

LISTING_PAGES = _s(
    ("crawl_date", DateType()),
    ("query", StringType()),
    ("query_rank", IntegerType()),
    ("page", IntegerType()),
    ("url", StringType()),
    ("html", StringType()),
    ("fetched_at", TimestampNTZType()),
)

PRODUCT_PAGES = _s(
    ("fetch_id", LongType()),
    ("crawl_date", DateType()),
    ("product_url", StringType()),
    ("attempt", IntegerType()),
    ("status", IntegerType()),
    ("html", StringType()),
    ("fetched_at", TimestampNTZType()),
)

STYLED_PAGES = _s(
    ("snap_id", LongType()),
    ("crawl_date", DateType()),
    ("query", StringType()),
    ("page", IntegerType()),
    ("html", StringType()),
    ("captured_at", TimestampNTZType()),
)

CATALOG_LEGACY = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("price", IntegerType()),
    ("sold_count", IntegerType()),
    ("brand", StringType()),
    ("source", StringType()),
    ("crawled_at", TimestampNTZType()),
)

PRICE_ARCHIVE = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("source", StringType()),
    ("price", IntegerType()),
    ("sold_count", IntegerType()),
    ("crawl_date", DateType()),
    ("created_at", TimestampNTZType()),
)

SHOP_POOL = _s(
    ("source", StringType()),
    ("slot", IntegerType()),
    ("shop_name", StringType()),
    ("shop_location", StringType()),
)

SALE_PERIODS = _s(
    ("id", LongType()),
    ("period_name", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("period_type", StringType()),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
)

LANDED = {
    "crawl_plan": CRAWL_PLAN,
    "api_pages": API_PAGES,
    "listing_pages": LISTING_PAGES,
    "product_pages": PRODUCT_PAGES,
    "styled_pages": STYLED_PAGES,
    "catalog_legacy": CATALOG_LEGACY,
    "price_archive": PRICE_ARCHIVE,
    "shop_pool": SHOP_POOL,
    "sale_periods": SALE_PERIODS,
}

SEQ = StructType(
    [
        StructField("source_rank", IntegerType(), True),
        StructField("query_rank", IntegerType(), True),
        StructField("page", IntegerType(), True),
        StructField("pos", IntegerType(), True),
    ]
)

# The seventeen load columns of a clean listing, in loader order.
LISTING_FIELDS: tuple[tuple[str, object], ...] = (
    ("name", StringType()),
    ("price", LongType()),
    ("sold_count", LongType()),
    ("review_count", LongType()),
    ("review_score", "double"),
    ("brand", StringType()),
    ("category", StringType()),
    ("source", StringType()),
    ("original_price", LongType()),
    ("discount_rate", IntegerType()),
    ("shop_name", StringType()),
    ("shop_location", StringType()),
    ("shipping_fee_est", LongType()),
    ("stock_status", StringType()),
    ("rating_count_1s", LongType()),
    ("rating_count_5s", LongType()),
    ("est_monthly_revenue", LongType()),
)
LISTING_COLUMNS = tuple(n for n, _ in LISTING_FIELDS)

# Stored current-product table, without the added flag column.
ALL_PRODUCTS = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("price", IntegerType()),
    ("sold_count", IntegerType()),
    ("brand", StringType()),
    ("source", StringType()),
    ("crawled_at", TimestampNTZType()),
    ("review_count", IntegerType()),
    ("review_score", DecimalType(3, 2)),
    ("category", StringType()),
    ("original_price", IntegerType()),
    ("discount_rate", IntegerType()),
    ("shop_name", StringType()),
    ("shop_location", StringType()),
    ("shipping_fee_est", IntegerType()),
    ("stock_status", StringType()),
    ("rating_count_1s", IntegerType()),
    ("rating_count_5s", IntegerType()),
    ("est_monthly_revenue", LongType()),
)
CATALOG = StructType(ALL_PRODUCTS.fields + [StructField("imputed_fields", ArrayType(StringType()), True)])
CATALOG_COLUMNS = tuple(CATALOG.fieldNames())

PRICE_HISTORY = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("source", StringType()),
    ("price", IntegerType()),
    ("sold_count", IntegerType()),
    ("crawl_date", DateType()),
    ("created_at", TimestampNTZType()),
    ("est_monthly_revenue", LongType()),
    ("review_count", IntegerType()),
    ("review_score", DecimalType(3, 2)),
    ("brand", StringType()),
    ("category", StringType()),
)
HISTORY_COLUMNS = tuple(PRICE_HISTORY.fieldNames())

SALE_PERIODS_TABLE = SALE_PERIODS

BOOL = BooleanType()
