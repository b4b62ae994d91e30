"""How prices moved: stretches of one price, volatility, and what sale periods really did.

Products are told apart by exact name and source. History rows without a date are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.reports import period_days

PRODUCT = ("name", "source")


def _dated(history: DataFrame) -> DataFrame:
    return history.filter(F.col("crawl_date").isNotNull())


def price_intervals(history: DataFrame) -> DataFrame:
    """One row per stretch of snapshots with the same price.

    NULL is a price of its own here. Days without a snapshot don't end a stretch, and a price that
    returns later starts a new one.
    """
    by_date = Window.partitionBy(*PRODUCT).orderBy("crawl_date", "id")
    rows = _dated(history).select("id", *PRODUCT, "crawl_date", "price")
    starts = (F.row_number().over(by_date) == 1) | ~F.lag("price").over(by_date).eqNullSafe(F.col("price"))
    numbered = rows.withColumn("_starts", starts.cast("int")).withColumn("_stretch", F.sum("_starts").over(by_date))
    return numbered.groupBy(*PRODUCT, "_stretch").agg(
        F.min("crawl_date").alias("from_date"),
        F.max("crawl_date").alias("to_date"),
        F.max("price").alias("price"),
        F.count(F.lit(1)).alias("snapshots"),
    ).drop("_stretch")


def price_volatility(history: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per product how often its price changed and how far apart its prices were, from first to last day.

    Snapshots without a price above 0 don't count: none was read there.
    """
    rows = _dated(history).filter("price > 0")
    if first is not None:
        rows = rows.filter(F.col("crawl_date") >= F.lit(first))
    if last is not None:
        rows = rows.filter(F.col("crawl_date") <= F.lit(last))
    before = F.lag("price").over(Window.partitionBy(*PRODUCT).orderBy("crawl_date", "id"))
    spread = (F.max("price").cast("double") - F.min("price")) * 100 / F.min("price")
    return rows.withColumn("_changed", F.coalesce(F.col("price") != before, F.lit(False))).groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("_changed").alias("changes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        spread.alias("spread_pct"),
    )


def sale_effect(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Per sale period and product seen in it: prices before, during and after, and units sold.

    Each snapshot first learns the nearest price before and after it. The first snapshot inside a period
    then knows the price before the period, and the last one the price after it, so that periods may
    overlap and no snapshot is compared with more than its neighbours.
    """
    day = F.unix_date("crawl_date")
    earlier = Window.partitionBy(*PRODUCT).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*PRODUCT).orderBy(-day).rangeBetween(Window.unboundedPreceding, -1)
    read = F.when(F.col("price") > 0, F.col("price"))
    rows = _dated(history).select(*PRODUCT, "crawl_date", read.alias("price"), F.col("sold_count").cast("bigint").alias("sold"))
    known = rows.withColumns(
        {
            "_before": F.last("price", ignorenulls=True).over(earlier),
            "_sold_before": F.last("sold").over(earlier),
            "_after": F.last("price", ignorenulls=True).over(later),
        }
    )
    effect = known.join(period_days(periods), "crawl_date").groupBy("period_name", "start_date", "end_date", *PRODUCT).agg(
        F.min_by("_before", "crawl_date").alias("price_before"),
        F.min("price").alias("sale_price"),
        F.max_by("_after", "crawl_date").alias("price_after"),
        (F.max_by("sold", "crawl_date") - F.min_by("_sold_before", "crawl_date")).alias("units"),
    )
    drop = (F.col("price_before").cast("double") - F.col("sale_price")) * 100 / F.col("price_before")
    return effect.select("period_name", *PRODUCT, "price_before", "sale_price", "price_after", drop.alias("drop_pct"), "units")
