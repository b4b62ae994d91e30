"""Column functions: text cleaning, number parsing, classification and seeded draws.

Every function maps Columns to a Column using built-in Spark expressions, so they run
inside whole-stage code generation with no Python workers.
"""

from marketlens.functions.classify import (
    BRAND_RULES,
    CATEGORY_RULES,
    classify_brand,
    classify_category,
    classify_by_rules,
)
from marketlens.functions.draws import draw
from marketlens.functions.numbers import (
    parse_list_price,
    parse_price_loose,
    parse_price_vnd,
    parse_sold_loose,
    parse_sold_strict,
)
from marketlens.functions.text import clean_location, clean_name, strip_unicode

__all__ = [
    "BRAND_RULES",
    "CATEGORY_RULES",
    "classify_brand",
    "classify_by_rules",
    "classify_category",
    "clean_location",
    "clean_name",
    "draw",
    "parse_list_price",
    "parse_price_loose",
    "parse_price_vnd",
    "parse_sold_loose",
    "parse_sold_strict",
    "strip_unicode",
]
