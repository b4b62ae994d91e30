"""Listings whose price was read wrongly, such as prices given in thousands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["name", "source"]


def misread_prices(listings: DataFrame, factor: int = 10) -> DataFrame:
    """Listings at least ``factor`` times below or above their product's usual price, the lower median of all its listings.

    Products need three listings with a price above 0. Listings are first counted by product and price, so that a product
    on every search page is as cheap as any other. ``listings`` should be stored, since they are read twice.
    """
    rows = listings.filter("name <> '' and price > 0").select("crawl_date", "seq", *PRODUCT, "price")
    counts = rows.groupBy(*PRODUCT, "price").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy(*PRODUCT).orderBy("price"))
    usual = counts.withColumns({"reached": reached, "all": F.sum("n").over(Window.partitionBy(*PRODUCT))}).groupBy(*PRODUCT).agg(
        F.min(F.when(F.col("reached") * 2 >= F.col("all"), F.col("price"))).alias("usual_price"),
        F.max("all").alias("all"), F.min("price").alias("lowest"), F.max("price").alias("highest"),
    )
    # Whole quotients compare exactly and can't overflow.
    far = usual.filter((F.col("all") >= 3) & F.expr(f"highest div {int(factor)} >= lowest")).select(*PRODUCT, "usual_price")
    wrong = F.expr(f"price <= usual_price div {int(factor)} or price div {int(factor)} >= usual_price")
    return rows.join(far, PRODUCT).filter(wrong).select(
        "crawl_date", "seq", *PRODUCT, "price", "usual_price", (F.col("price") / F.col("usual_price")).alias("ratio")
    )
