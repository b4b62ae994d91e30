"""Batch checks and the collapse of repeated product keys within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.enrich import FILL_ORDER

# Columns an upsert keeps from a product's first row, and those it refreshes from the last.
KEPT = (
    "brand",
    "category",
    "review_score",
    "shop_name",
    "shop_location",
    "shipping_fee_est",
    "rating_count_1s",
    "rating_count_5s",
)
REFRESHED = (
    "price",
    "sold_count",
    "review_count",
    "original_price",
    "discount_rate",
    "stock_status",
    "est_monthly_revenue",
)
KEPT_FLAGS = tuple(c for c in FILL_ORDER if c in KEPT)
REFRESHED_FLAGS = tuple(c for c in FILL_ORDER if c in REFRESHED)

INT32_COLUMNS = (
    "price",
    "sold_count",
    "review_count",
    "original_price",
    "discount_rate",
    "shipping_fee_est",
    "rating_count_1s",
    "rating_count_5s",
)
RULES = ("name_null", "int_overflow", "score_overflow")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


class BatchRejected(ValueError):
    """Raised when a day's batch breaks a stored column limit; nothing is written."""


def violation_flags(df: DataFrame) -> dict:
    out_of_range = None
    for c in INT32_COLUMNS:
        cond = F.coalesce((F.col(c) < _INT_MIN) | (F.col(c) > _INT_MAX), F.lit(False))
        out_of_range = cond if out_of_range is None else out_of_range | cond
    score = F.coalesce(F.abs(F.round(F.col("review_score"), 2)) >= 10, F.lit(False))
    return {"name_null": F.col("name").isNull(), "int_overflow": out_of_range, "score_overflow": score}


def validate_batch(rows: DataFrame) -> DataFrame:
    """Violations per (crawl_date, rule) for every date with rows (all three rules)."""
    flags = violation_flags(rows)
    per_date = rows.groupBy("crawl_date").agg(*[F.count_if(flags[r]).alias(r) for r in RULES])
    stack = ", ".join(f"'{r}', {r}" for r in RULES)
    return per_date.select("crawl_date", F.expr(f"stack({len(RULES)}, {stack}) AS (rule, violations)")).select(
        "crawl_date", "rule", F.col("violations").cast("bigint")
    )


def failed_dates(rows: DataFrame) -> list:
    """Crawl dates whose batch breaks a rule (a small driver-side list for the error)."""
    flags = violation_flags(rows)
    bad = rows.filter(flags["name_null"] | flags["int_overflow"] | flags["score_overflow"])
    return [r["crawl_date"] for r in bad.select("crawl_date").distinct().collect()]


def require_valid(rows: DataFrame) -> None:
    dates = failed_dates(rows)
    if dates:
        raise BatchRejected(f"batch rejected for crawl dates {sorted(dates)}; nothing was written")


def merge_flags(kept_flags, refreshed_flags) -> F.Column:
    """Flags of kept columns from one row and of refreshed columns from another, in step order."""
    return F.filter(
        F.array(*[F.lit(n) for n in FILL_ORDER]),
        lambda x: (F.array_contains(F.array(*[F.lit(k) for k in KEPT_FLAGS]), x) & F.array_contains(F.coalesce(kept_flags, F.array().cast("array<string>")), x))
        | (F.array_contains(F.array(*[F.lit(k) for k in REFRESHED_FLAGS]), x) & F.array_contains(F.coalesce(refreshed_flags, F.array().cast("array<string>")), x)),
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """One group per (crawl_date, name, source): kept columns from the first row by seq,
    refreshed columns from the last, as row-by-row upserts would leave them.

    A NULL-source row never matches, so it is its own group. min_by/max_by aggregate
    partially, so a product repeated across many slots combines before the shuffle.
    """
    lone = F.when(F.col("source").isNull(), F.col("seq"))
    first = F.struct(*[F.col(c) for c in KEPT], F.col("imputed_fields").alias("flags"), F.col("seq"))
    last = F.struct(*[F.col(c) for c in REFRESHED], F.col("imputed_fields").alias("flags"), F.col("seq"))
    g = rows.groupBy("crawl_date", "name", "source", lone.alias("_lone")).agg(
        F.min_by(first, F.col("seq")).alias("_f"),
        F.max_by(last, F.col("seq")).alias("_l"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.select(
        "crawl_date",
        F.col("_f.seq").alias("first_seq"),
        F.col("_l.seq").alias("last_seq"),
        "rows",
        "name",
        "source",
        "_l.price",
        "_l.sold_count",
        "_l.review_count",
        "_f.review_score",
        "_f.brand",
        "_f.category",
        "_l.original_price",
        "_l.discount_rate",
        "_f.shop_name",
        "_f.shop_location",
        "_f.shipping_fee_est",
        "_l.stock_status",
        "_f.rating_count_1s",
        "_f.rating_count_5s",
        "_l.est_monthly_revenue",
        merge_flags(F.col("_f.flags"), F.col("_l.flags")).alias("imputed_fields"),
    )
