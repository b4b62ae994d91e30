"""Where products stand in search results, and how they moved since the previous crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = ("source", "query")


def search_places(listings: DataFrame) -> DataFrame:
    """Each name's best place and number of listings, per source, search term and day.

    ``listings`` has source, query, crawl_date, page, pos and name. Listings without a name take up places too.
    """
    order = Window.partitionBy(*TERM, "crawl_date").orderBy("page", "pos")
    return listings.withColumn("_place", F.row_number().over(order)).groupBy(*TERM, "crawl_date", "name").agg(
        F.min("_place").cast("int").alias("place"), F.count(F.lit(1)).alias("slots")
    )


def search_rank_moves(places: DataFrame) -> DataFrame:
    """Places of each day beside those of the term's previous day with listings.

    ``places`` are rows of ``search_places``; store them first, as they are read more than once. A name that
    dropped out has a row with no place; one that entered has no previous place.
    """
    by_date = Window.partitionBy(*TERM).orderBy("crawl_date")
    days = places.select(*TERM, "crawl_date").distinct().withColumns(
        {"prev_date": F.lag("crawl_date").over(by_date), "next_date": F.lead("crawl_date").over(by_date)}
    )
    named = places.filter("name <> ''").join(days, [*TERM, "crawl_date"])
    now = named.select(*TERM, "crawl_date", "name", "place", "slots", "prev_date", F.lit(None).cast("int").alias("prev_place"))
    # Yesterday's places are also facts about the next day, where the name may be gone.
    then = named.filter("next_date is not null").select(
        *TERM, F.col("next_date").alias("crawl_date"), "name", F.lit(None).cast("int").alias("place"),
        F.lit(0).cast("bigint").alias("slots"), F.col("crawl_date").alias("prev_date"), F.col("place").alias("prev_place"),
    )
    both = now.unionByName(then).groupBy(*TERM, "crawl_date", "name").agg(
        F.max("place").alias("place"), F.sum("slots").alias("slots"), F.max("prev_date").alias("prev_date"), F.max("prev_place").alias("prev_place")
    )
    return both.withColumn("move", F.col("prev_place") - F.col("place"))
