"""Estimates taken from the most similar listing instead of random draws.

A similar listing is one of the same day, marketplace and category with the nearest price. Only observed values are lent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import enrich as en
from marketlens.operators.enrich import DEFAULT_PARAMS, ImputeParams

GROUP = ["crawl_date", "source", "category"]
FIELDS = ("sold_count", "review_count", "review_score", "original_price")


def _observed(field: str) -> Column:
    above = F.col("original_price") > F.col("price") if field == "original_price" else F.lit(True)
    return (F.col(field) > 0) & above


def nearest_donors(listings: DataFrame) -> DataFrame:
    """For each price of a group, the nearest listing that has each field: ``donor_<field>`` with its ``seq``, ``price`` and ``value``.

    Ties go to the smallest ``seq``. Listings of one price are first reduced to one donor a field, so that even a group with
    a third of all listings is sorted by its distinct prices only.
    """
    lent = {
        field: F.min(F.when(_observed(field), F.struct("seq", "price", F.col(field).alias("value")))).alias(field) for field in FIELDS
    }
    prices = listings.filter("price > 0").groupBy(*GROUP, F.col("price").alias("at")).agg(*lent.values())
    upwards, downwards = Window.partitionBy(*GROUP).orderBy("at"), Window.partitionBy(*GROUP).orderBy(F.desc("at"))

    def nearest(field: str) -> Column:
        sides = [F.last(field, ignorenulls=True).over(w) for w in (upwards, downwards)]
        ranked = [F.when(d.isNotNull(), F.struct(F.abs(d["price"] - F.col("at")).alias("gap"), d["seq"].alias("seq"), d.alias("donor"))) for d in sides]
        return F.least(*ranked)["donor"].alias(f"donor_{field}")

    return prices.select(*GROUP, F.col("at").alias("price"), *map(nearest, FIELDS))


def _scaled_list_price(price: Column, donor: Column) -> Column:
    """The donor's list price in proportion to the prices, exact, rounded down to a thousand."""
    whole = "decimal(19,0)"
    worth, share = price.cast(whole) * donor["value"].cast(whole), donor["price"].cast(whole) * F.lit(1000).cast("decimal(4,0)")
    return (F.try_divide(worth - worth % share, share) * 1000).try_cast("bigint")


def enrich_from_similar(listings: DataFrame, shop_pool: DataFrame, seed: int, params: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    """All enrichment steps in their order; four fields take a similar listing's value where there is one, else the draw.

    ``listings`` should be stored, since they are read twice. Listings without a price above 0 always take the draw.
    """
    rows = listings.join(nearest_donors(listings), [*GROUP, "price"], "left")

    def lend(df: DataFrame, field: str) -> DataFrame:
        donor = F.col(f"donor_{field}")
        value = _scaled_list_price(F.col("price"), donor) if field == "original_price" else donor["value"]
        return df.withColumn(field, F.when(F.col(f"_filled_{field}") & donor.isNotNull(), value).otherwise(F.col(field)))

    rows = lend(en.impute_sold(rows, seed, params), "sold_count")
    rows = lend(en.impute_review_count(rows, seed, params), "review_count")
    rows = en.rating_split(lend(en.impute_review_score(rows, seed, params), "review_score"))
    rows = en.discount_rate(lend(en.impute_list_price(rows, seed, params), "original_price"))
    rows = en.impute_stock(en.impute_shop(en.impute_shipping(rows, seed, params), seed, shop_pool), seed, params)
    return en.flags_to_array(en.monthly_revenue(rows)).drop(*[f"donor_{field}" for field in FIELDS])


def hide_observed(listings: DataFrame, parts: int = 5) -> DataFrame:
    """Hides one in ``parts`` of the observed values of each field and keeps them as ``hidden_<field>``.

    A hash of the product and day decides, so that no repeated listing of a product lends the value that is hidden in another.
    """
    hidden = {f: F.when(_observed(f) & (F.pmod(F.xxhash64("crawl_date", "source", "name", F.lit(f)), F.lit(parts)) == 0), F.col(f)) for f in FIELDS}
    kept = listings.withColumns({f"hidden_{f}": value for f, value in hidden.items()})
    return kept.withColumns({f: F.when(F.col(f"hidden_{f}").isNull(), F.col(f)) for f in FIELDS})


def estimate_misses(hidden: DataFrame, shop_pool: DataFrame, seed: int) -> DataFrame:
    """How far estimates miss values that ``hide_observed`` hid: by similar listings and by random draws.

    Means show what a few badly wrong donors do, such as listings whose price was misread; approximate medians show the usual miss.
    """

    def misses(estimated: DataFrame, method: str) -> DataFrame:
        pairs = F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("estimate"), F.col(f"hidden_{f}").cast("double").alias("value"))
            for f in FIELDS
        ]))
        shown = estimated.filter("price > 0").select(pairs.alias("p")).select("p.*").filter("value is not null")
        return shown.select("field", F.lit(method).alias("method"), F.abs(F.col("estimate") - F.col("value")).alias("miss"))

    both = misses(enrich_from_similar(hidden, shop_pool, seed), "similar").union(misses(en.enrich_listings(hidden, shop_pool, seed), "drawn"))
    miss = {method: F.when(F.col("method") == method, F.col("miss")) for method in ("similar", "drawn")}
    return both.groupBy("field").agg(
        F.count(miss["similar"]).alias("hidden"),
        *[F.avg(value).alias(f"{method}_miss") for method, value in miss.items()],
        *[F.percentile_approx(value, 0.5).alias(f"{method}_median") for method, value in miss.items()],
    )
