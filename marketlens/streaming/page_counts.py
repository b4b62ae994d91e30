"""Running per-day, per-source counts of landed search pages while pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans.reports import _good_landing
from marketlens.sources.landed import api_landings, html_landings
from marketlens.streaming.sinks import latest_per_key, read_landed_stream, write_batch

PAGE_KEYS = ["crawl_date", "source", "query", "page"]


def landing_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Both search-page tables as one stream of flagged landings (content dropped early)."""
    api = read_landed_stream(spark, base_dir, "api_pages", schemas.API_PAGES, max_files)
    html = read_landed_stream(spark, base_dir, "listing_pages", schemas.LISTING_PAGES, max_files)
    both = api_landings(api).unionByName(html_landings(html))
    return both.select(
        *PAGE_KEYS,
        F.coalesce(_good_landing(F.col("source"), F.col("status"), F.col("content")), F.lit(False)).alias("good"),
        (F.col("fetched_at") >= F.date_add("crawl_date", 1).cast("timestamp_ntz")).alias("late"),
    )


def run_page_counts(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """Run (or resume) the stream to the end of available input; return the final counts.

    The per-page aggregation is a built-in streaming aggregate whose state is checkpointed;
    every micro-batch emits the pages it updated, which a replay rewrites identically.
    """
    per_page = landing_stream(spark, base_dir).groupBy(*PAGE_KEYS).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if("good").alias("good"),
        F.count_if("late").alias("late"),
    )
    out = f"{work_dir}/page_counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    q = (
        per_page.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/_checkpoint/page_counts")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return final_page_counts(spark, out)


def final_page_counts(spark: SparkSession, out: str) -> DataFrame:
    pages = latest_per_key(spark, out, PAGE_KEYS)
    return pages.groupBy("crawl_date", "source").agg(
        F.sum("landings").cast("bigint").alias("landings"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("good").cast("bigint").alias("good"),
        F.sum("late").cast("bigint").alias("late"),
    )
