"""The price history with one line for each product, whatever names it was listed under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.components import components


def observed_days(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """One row for each source, name and day with a listing or an archived price: the last one's values.

    ``batch`` holds collapsed listings, whose last is the one with the greatest ``last_seq``; they come before
    archived prices, whose last has the greatest ``id``. ``rows`` counts both. Rows without a name or a day are left out.
    """
    listed = batch.select("source", "name", "crawl_date", F.col("price").cast("long"), F.col("sold_count").cast("long"), "last_seq", F.lit(None).cast("long").alias("id"))
    stored = archive.select("source", "name", "crawl_date", F.col("price").cast("long"), F.col("sold_count").cast("long"), F.lit(None).cast(batch.schema["last_seq"].dataType).alias("last_seq"), F.col("id").cast("long"))
    rows = listed.union(stored).filter("name <> '' and crawl_date is not null")
    # Nulls come first in the order of structs, so any listing is later than all archived prices.
    late = F.struct("last_seq", "id", "price", "sold_count")
    return rows.groupBy("source", "name", "crawl_date").agg(F.max(late).alias("last"), F.count(F.lit(1)).alias("rows"))


def product_names(days: DataFrame, renamed: DataFrame, restored: DataFrame) -> DataFrame:
    """``source``, ``name`` and ``product_name``: which product each name of ``days`` belongs to.

    Names are one product if ``renamed`` pairs them (``name_a``, ``name_b``) or ``restored`` gives one as the other's
    ``full_name``, directly or through further names, even ones that ``days`` lacks. A product is called by its name
    with the most rows, of several by the first in code point order.
    """
    pairs = renamed.select("source", F.col("name_a").alias("x"), F.col("name_b").alias("y")).union(
        restored.filter("full_name is not null").select("source", "name", "full_name")
    )
    ends = (F.struct("source", F.col(x).alias("name")).alias(to) for x, to in (("x", "a"), ("y", "b")))
    linked = components(pairs.select(*ends)).select("id.source", "id.name", F.col("component.name").alias("at"))
    names = days.groupBy("source", "name").agg(F.sum("rows").alias("rows"))
    # Most names are linked with no other and are their own product.
    placed = names.join(linked, ["source", "name"], "left").withColumn("at", F.coalesce("at", "name"))
    called = placed.groupBy("source", "at").agg(F.min(F.struct(-F.col("rows"), "name")).getField("name").alias("product_name"))
    return placed.join(called, ["source", "at"]).select("source", "name", "product_name")


def unify_history(days: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each product and day on which one of its names was observed, with the last name, price and units sold.

    ``names`` counts the names that the product had that day.
    """
    last = F.struct("last.last_seq", "last.id", F.col("name").alias("listed_name"), "last.price", "last.sold_count")
    return (
        days.join(products, ["source", "name"])
        .groupBy("source", "product_name", "crawl_date").agg(F.max(last).alias("last"), F.count(F.lit(1)).alias("names"))
        .select("source", "product_name", "crawl_date", "last.listed_name", "last.price", "last.sold_count", "names")
    )
