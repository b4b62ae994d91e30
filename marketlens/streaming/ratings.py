"""Each product URL's daily rating, maintained as product pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.sources.jsonld import with_rating
from marketlens.streaming.sinks import latest_per_key, read_landed_stream, write_batch

KEYS = ["crawl_date", "product_url"]


def run_ratings(spark: SparkSession, base_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the ratings stream to the end of available input; return the table.

    Ratings are read from JSON-LD on the map side; the streaming aggregate keeps per key
    the rating of the successful fetch with the smallest (fetched_at, fetch_id), so an
    earlier fetch that arrives later replaces the chosen one.
    """
    pages = read_landed_stream(spark, base_dir, "product_pages", schemas.PRODUCT_PAGES, max_files)
    ok = F.col("status").between(200, 299)
    rated = with_rating(pages.select(*KEYS, "status", "fetched_at", "fetch_id", "html"), out="_rating", only_if=ok)
    flagged = rated.select(
        *KEYS,
        ok.alias("ok"),
        F.when(ok, F.struct("fetched_at", "fetch_id")).alias("_order"),
        F.when(ok, F.col("_rating")).alias("_r"),
    )
    agg = flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("ok").alias("successes"),
        F.min_by("_r", "_order").alias("_r"),
    )
    out = f"{work_dir}/ratings"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(
                *KEYS, "fetches", "successes",
                F.coalesce("_r.review_count", F.lit(0).cast("bigint")).alias("review_count"),
                F.coalesce("_r.review_score", F.lit(0.0)).alias("review_score"),
                F.coalesce("_r.found", F.lit(False)).alias("found"),
            ),
            out,
            batch_id,
        )

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/_checkpoint/ratings")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_per_key(spark, out, KEYS)
