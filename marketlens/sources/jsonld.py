"""Product-page ratings from JSON-LD, and their attachment to HTML cards.

Everything here is built-in Spark: blocks are found with regexp_extract_all, parsed with
try_parse_json into variants, and searched with higher-order array functions, so it runs
in the JVM with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import strip_unicode

# Script elements whose type attribute is written in double quotes as
# application/ld+json, in any case, with content spanning lines.
JSONLD_BLOCK = r'(?is)<script[^>]*?\stype="application/ld\+json"[^>]*>(.*?)</script>'


def _obj(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _non_empty_object(v: Column) -> Column:
    return _obj(v) & (F.schema_of_variant(v) != "OBJECT<>")


def _as_number(v: Column) -> Column:
    """A JSON value read as a double: missing, null or '' is 0; otherwise NULL if unreadable."""
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(0.0))
        .when(F.schema_of_variant(v).isin("STRING") & (text == ""), F.lit(0.0))
        .otherwise(F.try_variant_get(v, "$", "double"))
    )


def first_usable_candidate(html: Column) -> Column:
    """STRUCT<ok, review_count, review_score> of the first usable aggregateRating, or NULL."""
    blocks = F.filter(F.transform(F.regexp_extract_all(html, F.lit(JSONLD_BLOCK), 1), strip_unicode), lambda b: b != "")
    parsed = F.transform(
        blocks,
        lambda b: F.coalesce(F.try_parse_json(b), F.try_parse_json(F.rtrim(F.ltrim(b, F.lit("<!-")), F.lit("->")))),
    )
    candidates = F.flatten(
        F.transform(
            parsed,
            lambda v: F.when(_obj(v), F.array(v))
            .when(
                F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False)),
                F.filter(F.try_variant_get(v, "$", "array<variant>"), _obj),
            )
            .otherwise(F.array().cast("array<variant>")),
        )
    )

    def score(c: Column) -> Column:
        ar = F.try_variant_get(c, "$.aggregateRating", "variant")
        count = _as_number(F.try_variant_get(ar, "$.reviewCount", "variant"))
        value = _as_number(F.try_variant_get(ar, "$.ratingValue", "variant"))
        whole = count.try_cast("bigint")  # NULL for NaN, infinite and too large counts
        ok = _non_empty_object(ar) & whole.isNotNull() & value.isNotNull()
        return F.struct(
            ok.alias("ok"),
            F.when(ok, whole).alias("review_count"),
            F.when(ok, value).alias("review_score"),
        )

    return F.try_element_at(F.filter(F.transform(candidates, score), lambda s: s["ok"]), F.lit(1))


def rating_from_first(first: Column) -> Column:
    """The final rating struct from the first usable candidate (zeros when there is none)."""
    return F.struct(
        F.coalesce(first["review_count"], F.lit(0).cast("bigint")).alias("review_count"),
        F.coalesce(first["review_score"], F.lit(0.0)).alias("review_score"),
        F.coalesce(first["ok"], F.lit(False)).alias("found"),
    )


def with_rating(df: DataFrame, html: str = "html", out: str = "_r", only_if: Column | None = None) -> DataFrame:
    """Add the rating struct; the JSON-LD search runs once per page, in its own projection,
    and only on rows meeting only_if when given (others get NULL)."""
    first = first_usable_candidate(F.col(html))
    if only_if is not None:
        first = F.when(only_if, first)
    return df.withColumn("_first", first).withColumn(
        out, rating_from_first(F.col("_first"))
    ).drop("_first")


def jsonld_rating(product_pages: DataFrame) -> DataFrame:
    """One row per product page fetch: fetch_id, review_count, review_score, found."""
    return with_rating(product_pages.select("fetch_id", "html")).select(
        "fetch_id", "_r.review_count", "_r.review_score", "_r.found"
    )


def first_success_ratings(product_pages: DataFrame) -> DataFrame:
    """Per (crawl_date, product_url), the rating of the first 2xx fetch by (fetched_at, fetch_id).

    Ratings are computed on the map side, so only a few small columns are shuffled; min_by
    combines partially, so a URL that recurs on every page does not make a hot reducer.
    """
    ok = with_rating(
        product_pages.filter(F.col("status").between(200, 299)).select(
            "crawl_date", "product_url", "fetched_at", "fetch_id", "html"
        )
    ).drop("html")
    return ok.groupBy("crawl_date", "product_url").agg(
        F.min_by(F.col("_r"), F.struct("fetched_at", "fetch_id")).alias("_r")
    ).select("crawl_date", "product_url", "_r.review_count", "_r.review_score", "_r.found")


def attach_reviews(cards: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Every card with the rating of its URL's first successful fetch that day, else zeros."""
    ratings = first_success_ratings(product_pages).select(
        "crawl_date", "product_url", F.col("review_count").alias("_rc"), F.col("review_score").alias("_rs"),
        F.lit(True).alias("_rated"),
    )
    return cards.join(ratings, ["crawl_date", "product_url"], "left").select(
        *[c for c in cards.columns],
        F.coalesce("_rc", F.lit(0).cast("bigint")).alias("review_count"),
        F.coalesce("_rs", F.lit(0.0)).alias("review_score"),
        F.coalesce("_rated", F.lit(False)).alias("rated"),
    )


def review_backfill(cards: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Ratings from later fetches for cards whose first successful fetch that day had none to read.

    A later fetch counts if it succeeded on the same day and its rating can be read, even one of zeros.
    Without such a fetch the card is returned with zeros and filled = false.
    """
    order = F.struct("fetched_at", "fetch_id")
    found = F.col("_r.found")
    rating = F.struct("fetch_id", "_r.review_count", "_r.review_score")
    ok = with_rating(
        product_pages.filter(F.col("status").between(200, 299)).select(
            "crawl_date", "product_url", "fetched_at", "fetch_id", "html"
        )
    ).drop("html")
    per_url = ok.groupBy("crawl_date", "product_url").agg(
        F.min_by(found, order).alias("_first_found"), F.min_by(rating, F.when(found, order)).alias("_later")
    )
    return cards.join(per_url.filter(~F.col("_first_found")), ["crawl_date", "product_url"]).select(
        "crawl_date", "query", "page", "pos", "product_url", "_later.fetch_id",
        F.coalesce("_later.review_count", F.lit(0).cast("bigint")).alias("review_count"),
        F.coalesce("_later.review_score", F.lit(0.0)).alias("review_score"),
        F.col("_later").isNotNull().alias("filled"),
    )


def jsonld_rating_expr(html: Column) -> Column:
    """The rating struct as one expression (for places that cannot add a projection)."""
    return rating_from_first(first_usable_candidate(html))
