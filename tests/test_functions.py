"""Parsers, cleaning, classification and draws on hand-worked cases."""

import hashlib

from pyspark.sql import functions as F

from marketlens.functions import (
    classify_brand,
    classify_category,
    clean_location,
    clean_name,
    draw,
    parse_list_price,
    parse_price_loose,
    parse_price_vnd,
    parse_sold_loose,
    parse_sold_strict,
)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_price_texts(spark):
    texts = ["16.390.000 ₫", "1,299,000 ₫", "1.299,50", "Liên hệ", "0 ₫", "5.139.000 ₫", "", None]
    assert _one(spark, texts, parse_price_vnd) == [16390000, 0, 0, 0, 0, 5139000, 0, 0]
    assert _one(spark, texts, parse_list_price) == [16390000, 1299000, 129950, None, None, 5139000, None, None]


def test_price_loose_variants(spark):
    bodies = ['16390000', '199.9', '"199.9"', '"16.390.000"', 'null', '"Liên hệ"', 'true', '{"a":1}']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(parse_price_loose(F.parse_json("b"))).collect()]
    assert got == [16390000, 199, 1999, 16390000, 0, 0, 0, 0]
    missing = spark.createDataFrame([(None,)], "b string").select(parse_price_loose(F.try_parse_json("b"))).first()[0]
    assert missing == 0


def test_sold_counts(spark):
    texts = ["Đã bán 1.2k", "Đã bán 5", "Đã bán 1.234", "1,2K", "2.01k", "5 kg", "1.5M", "1.2.3k", "Đã bán", ""]
    assert _one(spark, texts, parse_sold_strict) == [1200, 5, 0, 1000, 2009, 5000, 0, 0, 0, 0]
    df = spark.createDataFrame([(f'"{t}"',) for t in texts] + [("7",), ("7.9",), ("null",)], "b string")
    loose = [r[0] for r in df.select(parse_sold_loose(F.parse_json("b"))).collect()]
    assert loose == [1200, 5, 1, 1000, 2009, 5000, 1, 0, 0, 0, 7, 7, 0]


def test_clean_name_and_location(spark):
    # Made-up raw names with tabs, no-break spaces and ellipses.
    names = ["  iPhone 15 Pro...\t", "Laptop…", "a....b", " Dell  XPS\n", "", None]
    assert _one(spark, names, clean_name) == ["iPhone 15 Pro", "Laptop…", "a.b", "Dell  XPS", "", None]
    locs = ["  Hà Nội\n", "", None, "TP. Hồ Chí Minh"]
    assert _one(spark, locs, clean_location) == ["Hà Nội", "", None, "TP. Hồ Chí Minh"]


CLASSIFIED = [
    ("iPhone 15 Pro", "Apple", "Điện thoại"),
    ("Ốp lưng iPhone", "Apple", "Điện thoại"),
    ("Samsung Galaxy Tab S9", "Samsung", "Máy tính bảng"),
    ("ĐIỆN THOẠI Xiaomi Redmi Note 13", "Samsung", "Điện thoại"),
    ("Laptop Asus ROG Gaming", "Xiaomi", "Laptop"),
    ("OPPO Reno 11", "OPPO", "Accessory"),
    ("Honor X9", "Huawei", "Accessory"),
    ("Asus Zenfone 10", "Asus", "Accessory"),
    ("ThinkPad X1", "Lenovo", "Laptop"),
    ("Dell XPS 13", "Dell", "Laptop"),
    ("HP Envy 13", "HP", "Accessory"),
    ("dien thoai Nokia", "Unknown", "Accessory"),
]


def test_classification(spark):
    names = [n for n, _, _ in CLASSIFIED]
    assert _one(spark, names, classify_brand) == [b for _, b, _ in CLASSIFIED]
    assert _one(spark, names, classify_category) == [c for _, _, c in CLASSIFIED]


def test_decomposed_accents_do_not_match(spark):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", "Điện thoại Nokia")
    assert _one(spark, [decomposed], classify_category) == ["Accessory"]


def test_draw_matches_md5(spark):
    df = spark.createDataFrame([("Tiki", "Dell XPS 13"), ("Lazada", "Ốp lưng")], "source string, name string")
    got = [r[0] for r in df.select(draw(7, "sold_band", F.col("source"), F.col("name"))).collect()]
    want = [int(hashlib.md5(f"7|sold_band|{s}|{n}".encode()).hexdigest()[:8], 16) / 2**32 for s, n in df.collect()]
    assert got == want
