"""Keyword rules that label products with a brand and a category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand keyword rules in priority order: the first brand with a keyword that occurs
# anywhere in the lower-cased name wins.
BRAND_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apple", ("iphone", "macbook", "ipad", "apple")),
    ("Samsung", ("samsung", "galaxy", "note", "tab")),
    ("Xiaomi", ("xiaomi", "redmi", "mi")),
    ("OPPO", ("oppo", "reno", "find x")),
    ("Huawei", ("huawei", "mate", "p20", "honor")),
    ("Asus", ("asus", "zenfone", "rog")),
    ("Lenovo", ("lenovo", "thinkpad", "yoga")),
    ("Dell", ("dell", "xps", "inspiron")),
    ("HP", ("hp", "pavilion", "envy")),
)
BRAND_DEFAULT = "Unknown"

# Category keyword rules in priority order (phone, laptop, tablet); matching is
# accent-sensitive and uses precomposed keywords.
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Điện thoại", ("điện thoại", "iphone")),
    ("Laptop", ("laptop", "macbook", "thinkpad", "xps")),
    ("Máy tính bảng", ("máy tính bảng", "ipad", "galaxy tab")),
)
CATEGORY_DEFAULT = "Accessory"


def classify_by_rules(
    name: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str
) -> Column:
    """First label whose keyword is a substring of lower(name); else the default.

    Compiles to one CASE WHEN, which stops at the first matching rule.
    """
    lowered = F.lower(name)
    expr = None
    for label, keywords in rules:
        hit = None
        for keyword in keywords:
            cond = lowered.contains(keyword)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def classify_brand(name: Column, rules=BRAND_RULES, default: str = BRAND_DEFAULT) -> Column:
    return classify_by_rules(name, rules, default)


def classify_category(name: Column, rules=CATEGORY_RULES, default: str = CATEGORY_DEFAULT) -> Column:
    return classify_by_rules(name, rules, default)
