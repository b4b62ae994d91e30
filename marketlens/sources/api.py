"""JSON API search pages: the good-page prefix, one row per data element, raw fields.

Bodies are parsed once with try_parse_json into a VARIANT; `data` is read as
ARRAY<VARIANT>, which copes with mixed elements (objects, scalars, nulls).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.landed import API_SOURCE, api_landings, counting_landings, planned_pages, records_of


def _vget(v: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(v, path, kind)


def sql_null_if_json_null(v: Column) -> Column:
    """A JSON null held in a variant becomes a SQL NULL."""
    return F.when(~F.is_variant_null(v), v)


def data_array(body: Column) -> Column:
    """The body's top-level `data` array as ARRAY<VARIANT>; NULL if not JSON or not an array."""
    return _vget(F.try_parse_json(body), "$.data", "array<variant>")


def good_api_page(status: Column, data: Column) -> Column:
    """A landed API page is good when its status is 2xx and it holds a data array."""
    return status.between(200, 299) & data.isNotNull()


def api_page_prefix(crawl_plan: DataFrame, api_pages: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Per planned API term and day, the pages before the first bad or missing page.

    An empty `data` list is good and does not stop the term. Returns crawl_date, query,
    query_rank, page, items (and the landing's fetched_at when keep_landing).
    """
    plan = planned_pages(crawl_plan.filter(F.col("source") == API_SOURCE)).select(
        "crawl_date", "query", F.col("query_rank").alias("_plan_rank"), "page"
    )
    # Of a page's body only the number of its elements is shuffled.
    sizes = api_landings(api_pages).withColumn("content", F.array_size(data_array(F.col("content"))))
    landed = counting_landings(sizes).select(
        "crawl_date", "query", "page", "query_rank", "fetched_at", F.col("content").alias("items"), "status"
    )
    pages = plan.join(landed, ["crawl_date", "query", "page"], "left").withColumn(
        "_bad", ~F.coalesce(good_api_page(F.col("status"), F.col("items")), F.lit(False))
    )
    term = Window.partitionBy("crawl_date", "query")
    first_bad = F.min(F.when(F.col("_bad"), F.col("page"))).over(term)
    kept = pages.withColumn("_first_bad", first_bad).filter(
        F.col("_first_bad").isNull() | (F.col("page") < F.col("_first_bad"))
    )
    cols = [
        "crawl_date",
        "query",
        F.coalesce("query_rank", "_plan_rank").alias("query_rank"),
        "page",
        "items",
    ]
    if keep_landing:
        cols.append("fetched_at")
    return kept.select(*cols)


def api_items(api_pages: DataFrame) -> DataFrame:
    """One row per element of each landed page's data array: pos is the 0-based index."""
    return api_pages.select(
        "crawl_date", "query", "query_rank", "page", "fetched_at", F.posexplode(data_array(F.col("body"))).alias("pos", "item")
    )


def api_listing_scan(crawl_plan: DataFrame, api_pages: DataFrame) -> DataFrame:
    """The elements of the pages that api_page_prefix keeps."""
    return records_of(api_items(api_pages), api_page_prefix(crawl_plan, api_pages, keep_landing=True)).select(
        "crawl_date", "query", "query_rank", "page", "pos", "item"
    )


def api_records(crawl_plan: DataFrame, api_pages: DataFrame) -> DataFrame:
    """api_fields of api_listing_scan, with the fields read before anything is shuffled."""
    return records_of(api_fields(api_items(api_pages)), api_page_prefix(crawl_plan, api_pages, keep_landing=True))


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def _number_or_zero_as(v: Column, kind: str) -> Column:
    return F.coalesce(_vget(v, "$", kind), F.lit(0).cast(kind))


def api_fields(scan: DataFrame) -> DataFrame:
    """Project the raw API record from each object element of a scan; others give no row.

    name_raw: the name if a string, else ''. price_raw: as given. sold_raw:
    quantity_sold.value when quantity_sold is a non-empty object, else the number 0.
    original_price: a non-zero original_price, else list_price. shop_name: the nested
    store name (NULL if any level is missing). Review fields default to 0. Other columns of the
    scan are kept.
    """
    item = F.col("item")
    name_v = _vget(item, "$.name")
    qs = _vget(item, "$.quantity_sold")
    qs_value = sql_null_if_json_null(_vget(item, "$.quantity_sold.value"))
    orig = sql_null_if_json_null(_vget(item, "$.original_price"))
    orig_num = F.coalesce(_vget(orig, "$", "bigint"), _vget(orig, "$", "double").try_cast("bigint"))
    orig_is_number = F.schema_of_variant(orig).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    list_v = sql_null_if_json_null(_vget(item, "$.list_price"))
    list_num = F.coalesce(_vget(list_v, "$", "bigint"), _vget(list_v, "$", "double").try_cast("bigint"))
    objects = scan.filter(_is_object(item))
    return objects.select(
        *[c for c in scan.columns if c != "item"],
        F.when(F.schema_of_variant(name_v) == "STRING", _vget(name_v, "$", "string"))
        .otherwise(F.lit(""))
        .alias("name_raw"),
        sql_null_if_json_null(_vget(item, "$.price")).alias("price_raw"),
        F.when(
            _is_object(qs) & (F.schema_of_variant(qs) != "OBJECT<>"), qs_value
        ).otherwise(F.parse_json(F.lit("0"))).alias("sold_raw"),
        F.nvl(
            F.nullif(F.when(orig_is_number, orig_num), F.lit(0).cast("bigint")), list_num
        ).alias("original_price"),
        _vget(item, "$.discount_rate", "int").alias("discount_rate"),
        _vget(item, "$.seller_product_detail.store_info.name", "string").alias("shop_name"),
        _number_or_zero_as(sql_null_if_json_null(_vget(item, "$.review_count")), "bigint").alias("review_count"),
        _number_or_zero_as(sql_null_if_json_null(_vget(item, "$.rating_average")), "double").alias("review_score"),
        F.lit(None).cast("string").alias("shop_location"),
        F.lit(None).cast("bigint").alias("shipping_fee_est"),
        F.lit(None).cast("string").alias("stock_status"),
    )
