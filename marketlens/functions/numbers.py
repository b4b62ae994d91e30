"""Parsers for prices and sold counts as the two marketplaces write them.

API values arrive as variants (number, string or null); HTML values as rendered text.
All parsers accept ASCII digits only and never fail on dirty input: a number too large for a
BIGINT counts as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE")


def _truncate_number(v: Column) -> Column:
    """A JSON number truncated toward zero, as BIGINT; 0 if it doesn't fit."""
    return F.coalesce(
        F.try_variant_get(v, "$", "bigint"),
        F.try_variant_get(v, "$", "double").try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )


def _digits_only(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "").try_cast("bigint")


def parse_price_loose(price_raw: Column) -> Column:
    """API price: a number is truncated; a string keeps only its digits; else 0. Never NULL."""
    kind = _variant_kind(price_raw)
    as_text = F.try_variant_get(price_raw, "$", "string")
    return (
        F.when(_is_number(kind), _truncate_number(price_raw))
        .when(kind == "STRING", F.coalesce(_digits_only(as_text), F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
    )


def parse_price_vnd(price_text: Column) -> Column:
    """HTML price: drop dots, Unicode spaces and the dong sign; a signed integer remains or 0.

    Commas are not removed, so comma-grouped prices give 0.
    """
    rest = F.regexp_replace(price_text, r"(?U)[.\s₫]", "")
    return F.when(
        rest.rlike(r"^[+-]?[0-9]+$"), F.coalesce(rest.try_cast("bigint"), F.lit(0).cast("bigint"))
    ).otherwise(F.lit(0).cast("bigint"))


def parse_list_price(text: Column) -> Column:
    """HTML list price: the digits read as an integer; no digit or zero gives NULL."""
    return F.nullif(_digits_only(text), F.lit(0).cast("bigint"))


def _first_number_run(s: Column) -> Column:
    return F.regexp_extract(s, r"[0-9.]+", 0)


def _has_thousands(s: Column) -> Column:
    return s.contains("k") | s.contains("K")


def _text_sold_loose(s: Column) -> Column:
    value = _first_number_run(s).try_cast("double")
    scaled = F.when(_has_thousands(s), value * F.lit(1000.0)).otherwise(value)
    return F.coalesce(scaled.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_sold_loose(sold_raw: Column) -> Column:
    """API sold count from a variant: numbers truncate; text reads its first digits-and-dots
    run as a decimal and multiplies by 1000 when k or K occurs anywhere; else 0."""
    kind = _variant_kind(sold_raw)
    as_text = F.try_variant_get(sold_raw, "$", "string")
    return (
        F.when(_is_number(kind), _truncate_number(sold_raw))
        .when(kind == "STRING", _text_sold_loose(as_text))
        .otherwise(F.lit(0).cast("bigint"))
    )


def parse_sold_strict(sold_text: Column) -> Column:
    """HTML sold text: with k or K the run may be decimal (times 1000, truncated);
    without it the run must be a whole integer; anything else gives 0."""
    run = _first_number_run(sold_text)
    thousands = F.coalesce(
        (run.try_cast("double") * F.lit(1000.0)).try_cast("bigint"), F.lit(0).cast("bigint")
    )
    whole = F.when(run.rlike(r"^[0-9]+$"), run.try_cast("bigint"))
    return F.coalesce(
        F.when(_has_thousands(sold_text), thousands).otherwise(whole), F.lit(0).cast("bigint")
    )
