"""Reports over any span of days from small daily summaries instead of all listings.

A day's summary holds exact counts and two mergeable sketches for each source and category: one of the names, one of the prices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.store import UNDONE, Warehouse, new_run

NAMES = 14  # a name sketch has 2**14 registers, which keeps counts within 5 percent at six standard errors
PRICES = 1000  # a price sketch of this size keeps ranks within 0.3 percent
TABLE = "day_summaries"
SUMMARY = "source string, category string, listings bigint, priced bigint, names binary, prices binary, load string, crawl_date date"


def summarise_days(wh: Warehouse, listings: DataFrame, days: list[dt.date]) -> None:
    """Store the summaries of ``days``; those stored for the same days before are replaced in the same write."""
    price = F.when(F.col("price") > 0, F.col("price").cast("long"))
    summaries = listings.filter(F.col("crawl_date").isin(days)).groupBy("crawl_date", "source", "category").agg(
        F.count(F.lit(1)).alias("listings"), F.count(price).alias("priced"),
        F.hll_sketch_agg(F.coalesce("name", F.lit("")), F.lit(NAMES)).alias("names"), F.kll_sketch_agg_bigint(price, F.lit(PRICES)).alias("prices"),
    )
    run, replaced = new_run(), [r for r in wh.committed(TABLE) if r["version_date"] in set(days)]
    summaries.withColumn("load", F.lit(run)).write.mode("append").partitionBy("load", "crawl_date").parquet(wh.path(TABLE))
    wh.commit([(TABLE, 0, day, run) for day in days] + [(UNDONE, 0, r["version_date"], r["run"]) for r in replaced])


def span_report(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Listings, priced listings, distinct names and price quartiles by source and category from ``first`` to ``last``.

    ``listings`` and ``priced`` are exact. ``products`` is within 5 percent; a name listed on several days counts once. Each quartile is a price that
    occurs, at a rank within 1 percent of the exact one, and NULL if nothing has a price above 0.
    """
    shown = [f"{r['run']}/{r['version_date']}" for r in wh.committed(TABLE) if first <= r["version_date"] <= last]
    if not shown:
        return wh.spark.createDataFrame([], "source string, category string, listings long, priced long, products long, p25 long, p50 long, p75 long")
    days = wh.spark.read.schema(SUMMARY).parquet(wh.path(TABLE)).filter(F.concat_ws("/", "load", "crawl_date").isin(shown))
    spans = days.groupBy("source", "category").agg(
        F.sum("listings").alias("listings"), F.sum("priced").alias("priced"), F.hll_sketch_estimate(F.hll_union_agg("names")).alias("products"),
        F.kll_merge_agg_bigint(F.when(F.col("priced") > 0, F.col("prices"))).alias("prices"),
    )
    quartiles = [F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(share))).alias(name) for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))]
    return spans.select("source", "category", "listings", "priced", "products", *quartiles)
