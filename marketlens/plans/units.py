"""Units really sold, told from how a product's lifetime count grows between the days on which it was seen.

Between two observations the count is taken to grow evenly over the days. Nothing is assumed before the first or after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["name", "source"]


def observations(groups: DataFrame, archive: DataFrame) -> DataFrame:
    """One observed count for each product and day: a day's collapsed listings, else the archive row with the greatest id."""
    columns = [*PRODUCT, "crawl_date", "price", "sold_count"]
    seen = groups.select(*columns, F.lit(1).alias("_rank"), F.lit(0).cast("long").alias("_id"))
    seen = seen.union(archive.select(*columns, F.lit(0), "id")).filter("name <> '' and sold_count > 0 and crawl_date is not null")
    best = F.max_by(F.struct(F.col("price").cast("long").alias("price"), F.col("sold_count").cast("long").alias("count")), F.struct("_rank", "_id"))
    return seen.groupBy(*PRODUCT, "crawl_date").agg(best.alias("_best")).select(*PRODUCT, "crawl_date", "_best.*")


def _count_at(day: Column) -> Column:
    """The count on a day between the ends of a stretch."""
    share = F.date_diff(day, F.col("start")) / F.date_diff(F.col("end"), F.col("start"))
    return F.when(day == F.col("end"), F.col("end_count")).otherwise(F.col("start_count") + share * (F.col("end_count") - F.col("start_count")))


def growth_by_month(seen: DataFrame) -> DataFrame:
    """Stretches between neighbouring observations, cut at month ends, with the counts at both ends and the latest price."""
    days = Window.partitionBy(*PRODUCT).orderBy("crawl_date")
    price = F.last(F.when(F.col("price") > 0, F.col("price")), ignorenulls=True).over(days)
    stretches = seen.select(
        *PRODUCT, F.col("crawl_date").alias("start"), F.lead("crawl_date").over(days).alias("end"), price.alias("price"),
        F.col("count").cast("double").alias("start_count"), F.lead("count").over(days).cast("double").alias("end_count"),
    ).filter("end is not null")
    months = F.sequence(F.trunc("start", "month"), F.trunc(F.date_sub("end", 1), "month"), F.make_interval(months=F.lit(1)))
    cut = stretches.withColumn("month", F.explode(months))
    first, last = F.greatest("start", "month"), F.least("end", F.add_months("month", 1))
    return cut.select(
        *PRODUCT, "month", "price", first.alias("_start"), last.alias("_end"), _count_at(first).alias("start_count"), _count_at(last).alias("end_count")
    ).withColumnsRenamed({"_start": "start", "_end": "end"})


def monthly_units(seen: DataFrame) -> DataFrame:
    """Units and revenue of each product and calendar month between its first and last observation.

    ``units`` may be negative where a shop corrected its count. ``revenue`` takes the latest price above 0 seen before ``to_date``.
    """
    grown = growth_by_month(seen).groupBy(*PRODUCT, "month").agg(
        F.min("start").alias("from_date"), F.max("end").alias("to_date"),
        (F.max_by("end_count", "end") - F.min_by("start_count", "start")).alias("units"), F.max_by("price", "end").alias("price"),
    )
    return grown.select(*PRODUCT, "month", "from_date", "to_date", "units", (F.col("units") * F.col("price")).alias("revenue"))


def sale_calendar(periods: DataFrame) -> DataFrame:
    """The calendar cut where a sale begins or ends: segments of days that the same periods cover, or none.

    Periods may overlap; each day from the first covered one to the last lies in one segment. ``periods`` is a small table.
    """
    real = periods.filter("start_date <= end_date").select("period_name", "start_date", "end_date")
    cuts = real.select(F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("from_date")).distinct()
    days = cuts.withColumn("to_date", F.date_sub(F.lead("from_date").over(Window.orderBy("from_date")), 1)).filter("to_date is not null")
    covered = days.join(real, (F.col("start_date") <= F.col("from_date")) & (F.col("end_date") >= F.col("to_date")), "left")
    return covered.groupBy("from_date", "to_date").agg(F.array_sort(F.collect_set("period_name")).alias("periods"))


def sale_calendar_units(seen: DataFrame, periods: DataFrame) -> DataFrame:
    """Products seen in each segment of the sale calendar, the units they sold there, and units a day."""
    calendar = sale_calendar(periods)
    after = F.date_add("to_date", 1)
    months = F.sequence(F.trunc("from_date", "month"), F.trunc("to_date", "month"), F.make_interval(months=F.lit(1)))
    by_month = calendar.select("from_date", after.alias("_after"), F.explode(months).alias("month"))
    shared = growth_by_month(seen).join(by_month, "month").filter((F.col("start") < F.col("_after")) & (F.col("end") > F.col("from_date")))
    grown = _count_at(F.least("end", "_after")) - _count_at(F.greatest("start", "from_date"))
    sold = shared.groupBy("from_date", *PRODUCT).agg(F.sum(grown).alias("units")).groupBy("from_date").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units").alias("units")
    )
    units = F.coalesce("units", F.lit(0.0))
    return calendar.join(sold, "from_date", "left").select(
        "from_date", "to_date", "periods", F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        units.alias("units"), (units / (F.date_diff("to_date", "from_date") + 1)).alias("units_per_day"),
    )
