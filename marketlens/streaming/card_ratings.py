"""Listed products joined with their ratings while both still stream in.

Each product of a crawl date is known by its earliest listing and its earliest successful fetch. A change is reported at
once. When the crawl date is over, a timer reports its products a last time, rated or not, and drops their state. State is
kept for parts of a date, not for single products, so that Python is called some times a date however many products it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens import schemas
from marketlens.sources.html_cards import complete_cards, html_card_scan
from marketlens.sources.jsonld import with_rating
from marketlens.streaming.sinks import latest_per_key, read_landed_stream, write_batch

KEYS = ["crawl_date", "product_url"]
PARTS = 4  # of each crawl date; a checkpoint is bound to this number
EVENT = (
    "crawl_date date, part int, product_url string, at timestamp, closes long, "
    "micros long, fetch_id long, review_count long, review_score double"
)
FACTS = ["product_url", "micros", "fetch_id", "review_count", "review_score"]
STATE = "product_url array<string>, micros array<long>, fetch_id array<long>, review_count array<long>, review_score array<double>"
RESULT = "crawl_date date, product_url string, listed_at long, rated_at long, review_count long, review_score double, rated boolean, closed boolean"
NEVER = 2**63 - 1  # as a fetch_id it marks a listing


def _first(events: pd.DataFrame) -> pd.DataFrame:
    """The earliest listing and the earliest fetch of each product."""
    ordered = events.sort_values(["micros", "fetch_id"])
    return ordered[~pd.DataFrame({"url": ordered["product_url"], "listing": ordered["fetch_id"] == NEVER}).duplicated()]


def _earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first event of each product, so that a product on every page sends few rows, and the latest time of all pages.

    That one has no product. It moves the stream's clock on, even if only failed or late fetches arrive.
    """
    for batch in batches:
        clock = batch.nlargest(1, "at").assign(crawl_date=None, part=None, product_url=None)
        first = batch[batch["counts"]].sort_values(["micros", "fetch_id"]).drop_duplicates(KEYS)
        yield pd.concat([first, clock]).drop(columns="counts")


def _events(rows: DataFrame, lateness_days: int, disorder: str) -> DataFrame:
    """Events in time for their crawl date. Each stream has a watermark of its own; the slower one decides."""
    at, closes = F.col("fetched_at").cast("timestamp"), F.date_add("crawl_date", lateness_days).cast("timestamp")
    part = F.pmod(F.xxhash64("product_url"), F.lit(PARTS)).cast("int")
    timed = rows.withColumns({"at": at, "closes": F.unix_millis(closes), "micros": F.unix_micros(at), "part": part})
    counts = F.coalesce(F.col("ok") & F.col("product_url").isNotNull() & (F.col("at") < closes), F.lit(False)).alias("counts")
    return timed.select(*[c.split()[0] for c in EVENT.split(", ")], counts).mapInPandas(_earliest, EVENT).withWatermark("at", disorder)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if pd.isna(key[0]):
        return
    known = pd.DataFrame(dict(zip(FACTS, state.get))) if state.exists else None
    closed = state.hasTimedOut
    if closed:
        state.remove()
    else:
        changed = set()
        for batch in batches:
            known = _first(batch[FACTS] if known is None else pd.concat([known, batch[FACTS]]))
            changed.update(batch["product_url"])
            closes = int(batch["closes"].iloc[0])
        state.update(tuple(known[c].tolist() for c in FACTS))
        state.setTimeoutTimestamp(closes)
        known = known[known["product_url"].isin(changed)]
    listing = known["fetch_id"] == NEVER
    listed, fetched = known[listing], known[~listing].set_index("product_url")
    # A fill value for each column, since missing values would turn whole numbers into floating ones.
    rating = {c: fetched[c].reindex(listed["product_url"], fill_value=v).array for c, v in (("micros", NEVER), ("review_count", 0), ("review_score", 0.0))}
    yield pd.DataFrame(
        {
            "crawl_date": key[0], "product_url": listed["product_url"].array, "listed_at": listed["micros"].array, "rated_at": rating["micros"],
            "review_count": rating["review_count"], "review_score": rating["review_score"], "rated": rating["micros"] != NEVER, "closed": closed,
        }
    )


def run_card_ratings(
    spark: SparkSession, base_dir: str, work_dir: str, lateness_days: int = 4, disorder: str = "4 days", max_files: int | None = None
) -> DataFrame:
    """Run (or resume) the join to the end of available input; one row per crawl date and listed product.

    Pages fetched ``lateness_days`` or more after their crawl date don't count. ``disorder`` tells how much older than the newest page
    a page may be when it arrives; a date closes when that much time has passed after its last day. ``rated`` tells whether a fetch
    succeeded, ``rated_at`` when the first one did. Of dates still open at the end of input, the state so far is returned.
    """
    cards = complete_cards(html_card_scan(read_landed_stream(spark, base_dir, "listing_pages", schemas.LISTING_PAGES, max_files)))
    listed = cards.withColumns({"ok": F.lit(True), "fetch_id": F.lit(NEVER), "review_count": F.lit(0).cast("long"), "review_score": F.lit(0.0)})
    pages = read_landed_stream(spark, base_dir, "product_pages", schemas.PRODUCT_PAGES, max_files)
    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    fetched = with_rating(pages, only_if=ok).select(*KEYS, "fetched_at", ok.alias("ok"), "fetch_id", "_r.review_count", "_r.review_score")
    events = _events(listed, lateness_days, disorder).union(_events(fetched, lateness_days, disorder))
    out = f"{work_dir}/card_ratings"
    joined = events.groupBy("crawl_date", "part").applyInPandasWithState(_update, RESULT, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    query = (
        joined.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
        .option("checkpointLocation", f"{work_dir}/_checkpoint/card_ratings")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    times = {c: F.timestamp_micros(F.when(F.col(c) != NEVER, F.col(c))).cast("timestamp_ntz") for c in ("listed_at", "rated_at")}
    return latest_per_key(spark, out, KEYS).withColumns(times)
