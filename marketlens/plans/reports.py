"""Analytical reports over listings, the catalog, the price history and the crawl itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import classify_brand, classify_category, clean_name
from marketlens.sources.api import data_array, good_api_page
from marketlens.sources.html_cards import has_card
from marketlens.sources.landed import API_SOURCE, HTML_SOURCE, counting_landings, planned_pages, search_landings

def _zero():
    return F.lit(0).cast("bigint")


def top_revenue(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest estimated monthly revenue (ties by name, source)."""
    order = [F.col("est_monthly_revenue").desc(), F.col("name").asc(), F.col("source").asc_nulls_last()]
    top = catalog.filter(F.col("est_monthly_revenue").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name", "source", "brand", "category", "est_monthly_revenue",
    )


def landed_price(catalog: DataFrame) -> DataFrame:
    """Price plus estimated shipping, by source and category."""
    landed = F.col("price").cast("bigint") + F.col("shipping_fee_est").cast("bigint")
    return catalog.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(landed).alias("priced"),
        F.min(landed).alias("min_landed"),
        F.avg(landed).alias("avg_landed"),
    )


def rating_quality(catalog: DataFrame) -> DataFrame:
    """Each brand's five-star and one-star share of its reviews."""
    g = catalog.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("review_count"), _zero()).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("rating_count_5s"), _zero()).cast("bigint").alias("five_star"),
        F.coalesce(F.sum("rating_count_1s"), _zero()).cast("bigint").alias("one_star"),
    )
    return g.withColumns(
        {
            "five_share": F.try_divide(F.col("five_star").cast("double"), F.nullif("reviews", _zero())),
            "one_share": F.try_divide(F.col("one_star").cast("double"), F.nullif("reviews", _zero())),
        }
    )


def _previous(history: DataFrame) -> DataFrame:
    """Adds the previous snapshot's values; rows without a date neither have nor are a previous one."""
    dated = F.col("crawl_date").isNotNull()
    w = Window.partitionBy("name", "source", dated).orderBy("crawl_date")
    return history.withColumns(
        {
            "prev_date": F.when(dated, F.lag("crawl_date").over(w)),
            "prev_price": F.when(dated, F.lag("price").over(w)),
            "_prev_sold": F.when(dated, F.lag("sold_count").over(w)),
        }
    )


def price_trend(history: DataFrame) -> DataFrame:
    """Change in price and units sold since each product's previous snapshot."""
    p = _previous(history)
    return p.select(
        "name", "source", "crawl_date", "price", "prev_date", "prev_price",
        (F.col("price").cast("bigint") - F.col("prev_price").cast("bigint")).alias("price_change"),
        (F.col("sold_count").cast("bigint") - F.col("_prev_sold").cast("bigint")).alias("sold_change"),
    )


def price_drop_alerts(history: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Snapshots whose price fell by at least threshold_pct since the previous one."""
    p = _previous(history.filter(F.col("crawl_date").isNotNull()))
    drop = (F.col("prev_price").cast("bigint") - F.col("price").cast("bigint")).cast("double") * F.lit(100.0) / F.col(
        "prev_price"
    ).cast("double")
    return (
        p.filter(F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("prev_price") > 0))
        .withColumn("drop_pct", drop)
        .filter(F.col("drop_pct") >= F.lit(float(threshold_pct)))
        .select("name", "source", "crawl_date", "prev_date", "prev_price", "price", "drop_pct")
    )


def period_days(periods: DataFrame) -> DataFrame:
    """One row per day of each well-formed period (both ends included).

    Turning the range condition into an equi-join on the day keeps the join a hash
    join however many periods there are; a period ending before it starts has no days.
    """
    return periods.filter(F.col("start_date") <= F.col("end_date")).select(
        "period_name", "period_type", "start_date", "end_date",
        F.explode(F.sequence("start_date", "end_date")).alias("crawl_date"),
    )


def sale_period_prices(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Snapshot prices by sale period and category; overlapping periods each count a row."""
    days = period_days(periods)
    return (
        history.select("crawl_date", "category", "price")
        .join(days, "crawl_date")
        .groupBy("period_name", "category")
        .agg(
            F.first("period_type").alias("period_type"),
            F.count(F.lit(1)).alias("snapshots"),
            F.count("price").alias("priced"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
        )
    )


def brand_category_revenue(listings: DataFrame) -> DataFrame:
    """Listings, units and estimated revenue by source, brand and category."""
    return listings.groupBy("source", "brand", "category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("sold_count"), _zero()).cast("bigint").alias("sold"),
        F.coalesce(F.sum("est_monthly_revenue"), _zero()).cast("bigint").alias("revenue"),
    )


def cross_source_price_gap(history: DataFrame) -> DataFrame:
    """Same-name products priced on both marketplaces on the same day."""
    both = (
        history.filter(F.col("price").isNotNull() & F.col("source").isin(API_SOURCE, HTML_SOURCE))
        .groupBy("name", "crawl_date")
        .agg(
            F.max(F.when(F.col("source") == API_SOURCE, F.col("price"))).alias("tiki_price"),
            F.max(F.when(F.col("source") == HTML_SOURCE, F.col("price"))).alias("lazada_price"),
        )
        .filter(F.col("tiki_price").isNotNull() & F.col("lazada_price").isNotNull())
    )
    gap = F.col("lazada_price").cast("bigint") - F.col("tiki_price").cast("bigint")
    return both.select(
        "name", "crawl_date", "tiki_price", "lazada_price", gap.alias("gap"),
        F.when(gap > 0, F.lit(API_SOURCE)).when(gap < 0, F.lit(HTML_SOURCE)).otherwise(F.lit("equal")).alias("cheaper"),
    )


def shop_leaderboard(catalog: DataFrame) -> DataFrame:
    """Shops ranked within each marketplace by their products' estimated revenue."""
    g = (
        catalog.filter(F.col("source").isNotNull() & F.col("shop_name").isNotNull())
        .groupBy("source", "shop_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("est_monthly_revenue"), _zero()).cast("bigint").alias("revenue"),
            F.count_if(F.coalesce(F.array_contains("imputed_fields", "shop_name"), F.lit(False))).alias("imputed_products"),
        )
    )
    w = Window.partitionBy("source").orderBy(F.col("revenue").desc(), F.col("shop_name").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def _good_landing(source, status, content):
    return F.when(source == API_SOURCE, good_api_page(status, data_array(content))).otherwise(has_card(content))


def crawl_coverage(crawl_plan: DataFrame, api_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Per day and source: planned terms and pages, landed, usable, late and repeated landings."""
    landings = search_landings(api_pages, listing_pages)
    flagged = landings.withColumn(
        "_good", F.coalesce(_good_landing(F.col("source"), F.col("status"), F.col("content")), F.lit(False))
    ).drop("content")
    picked = flagged.groupBy("source", "crawl_date", "query", "page").agg(
        F.max_by("_good", "fetched_at").alias("_good")
    )
    manifest = planned_pages(crawl_plan).join(picked, ["source", "crawl_date", "query", "page"], "left")
    planned = manifest.groupBy("crawl_date", "source").agg(
        F.countDistinct("query").alias("terms"),
        F.count(F.lit(1)).alias("expected"),
        F.count("_good").alias("landed"),
        F.count_if(F.coalesce("_good", F.lit(False))).alias("usable"),
    )
    per_page = flagged.groupBy("source", "crawl_date", "query", "page").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("fetched_at") >= F.date_add("crawl_date", 1).cast("timestamp_ntz")).alias("_late"),
    )
    extra = per_page.groupBy("crawl_date", "source").agg(
        F.sum("_late").cast("bigint").alias("late"), F.sum(F.col("_n") - 1).cast("bigint").alias("repeats")
    )
    return planned.join(extra, ["crawl_date", "source"], "left").select(
        "crawl_date", "source", "terms", "expected", "landed", "usable",
        F.coalesce("late", _zero()).alias("late"), F.coalesce("repeats", _zero()).alias("repeats"),
    )


def fetch_success_rate(product_pages: DataFrame) -> DataFrame:
    """Per day: attempts, successes, timeouts, retries, URLs and URLs left unrated."""
    ok = F.col("status").between(200, 299)
    per_url = product_pages.groupBy("crawl_date", "product_url").agg(
        F.count(F.lit(1)).alias("_a"),
        F.count_if(ok).alias("_s"),
        F.count_if(F.col("status") == 0).alias("_t"),
        F.count_if(F.col("attempt") == 2).alias("_r"),
    )
    g = per_url.groupBy("crawl_date").agg(
        F.sum("_a").cast("bigint").alias("attempts"),
        F.sum("_s").cast("bigint").alias("successes"),
        F.sum("_t").cast("bigint").alias("timeouts"),
        F.sum("_r").cast("bigint").alias("retries"),
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("_s") == 0).alias("urls_unrated"),
    )
    return g.withColumn("success_share", F.col("successes").cast("double") / F.col("attempts").cast("double"))


def approx_distinct_products(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact listing counts and HyperLogLog++ distinct-name estimates per day and source."""
    return listings.groupBy("crawl_date", "source").agg(
        F.count(F.lit(1)).alias("listings"), F.approx_count_distinct("name", rsd).alias("distinct_names")
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per month and category (values that occur in the group)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        history.filter(F.col("price").isNotNull())
        .groupBy(F.trunc("crawl_date", "month").alias("month"), "category")
        .agg(F.count(F.lit(1)).alias("snapshots"), q.alias("_q"))
        .select(
            "month", "category", "snapshots",
            F.col("_q")[0].cast("int").alias("p25"), F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def daily_category_price_index(history: DataFrame) -> DataFrame:
    """Average price per day, source and category, indexed to the group's first average."""
    g = history.groupBy("crawl_date", "source", "category").agg(
        F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"), F.avg("price").alias("avg_price")
    )
    w = Window.partitionBy("source", "category").orderBy(F.asc_nulls_last("crawl_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.first("avg_price", ignorenulls=True).over(w)
    return g.withColumn("index", F.try_divide(F.col("avg_price"), F.nullif(base, F.lit(0.0))))


def history_gaps(history: DataFrame) -> DataFrame:
    """Per product: first and last day, days seen, NULL prices and the longest gap."""
    dated = history.filter(F.col("crawl_date").isNotNull())
    days = dated.select("name", "source", "crawl_date").distinct()
    w = Window.partitionBy("name", "source").orderBy("crawl_date")
    gaps = days.withColumn("_gap", F.datediff("crawl_date", F.lag("crawl_date").over(w))).groupBy("name", "source").agg(
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        F.count(F.lit(1)).alias("days_seen"),
    )
    base = dated.groupBy("name", "source").agg(
        F.min("crawl_date").alias("first_date"),
        F.max("crawl_date").alias("last_date"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
    )
    keys = (base["name"].eqNullSafe(gaps["name"])) & (base["source"].eqNullSafe(gaps["source"]))
    return base.join(gaps, keys).select(
        base["name"], base["source"], "first_date", "last_date", "days_seen", "null_prices", "max_gap_days"
    )


def sponsored_saturation(listings: DataFrame) -> DataFrame:
    """How many of each day's result slots the most frequent product takes."""
    per_name = listings.groupBy("crawl_date", "source", "name").agg(F.count(F.lit(1)).alias("_n"))
    g = per_name.groupBy("crawl_date", "source").agg(
        F.sum("_n").cast("bigint").alias("slots"),
        F.min_by(F.struct("name", "_n"), F.struct((-F.col("_n")).alias("a"), F.col("name").alias("b"))).alias("_top"),
    )
    return g.select(
        "crawl_date", "source", "slots", F.col("_top.name").alias("top_name"), F.col("_top._n").alias("top_slots"),
        (F.col("_top._n").cast("double") / F.col("slots").cast("double")).alias("top_share"),
    )


def reclassify_catalog(catalog: DataFrame) -> DataFrame:
    """Stored brands against the current rules; changed when missing or different."""
    name = clean_name(F.col("name"))
    brand = classify_brand(name)
    return catalog.select(
        "id", "name", F.col("brand").alias("old_brand"), brand.alias("brand"), classify_category(name).alias("category"),
        (F.col("brand").isNull() | (F.col("brand") != brand)).alias("changed"),
    )


def classified_names(*tables: DataFrame) -> DataFrame:
    """Distinct cleaned names of the given tables with their brand and category."""
    names = None
    for t in tables:
        n = t.select(clean_name(F.col("name")).alias("name")).filter(F.col("name").isNotNull())
        names = n if names is None else names.unionByName(n)
    names = names.distinct()
    return names.select("name", classify_brand(F.col("name")).alias("brand"), classify_category(F.col("name")).alias("category"))


def catalog_versions(commits: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Committed catalog versions with their load date and row count, newest first.

    catalog_rows is the whole versioned catalog folder (with its version and run
    partition columns); only committed (version, run) pairs are reported.
    """
    committed = commits.filter(F.col("table_name") == "all_products").select("version", "run", "version_date", "committed_at")
    sizes = catalog_rows.groupBy("version", "run").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("source").isNull()).alias("null_source_products"),
        F.count_if(F.size("imputed_fields") > 0).alias("products_with_estimates"),
    )
    return committed.join(sizes, ["version", "run"], "left").select(
        "version", "version_date", "committed_at",
        F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
        F.coalesce("null_source_products", F.lit(0).cast("bigint")).alias("null_source_products"),
        F.coalesce("products_with_estimates", F.lit(0).cast("bigint")).alias("products_with_estimates"),
    )
