"""Renamed and cut-off product names against brute force; all names are made up for the test."""

import random
import re
import unicodedata

import pytest

from marketlens.plans.product_names import renamed_products, restore_cut_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("k", [0, 1, 2])
def test_renamed_products_equal_brute_force(spark, k):
    draw = random.Random(3)
    names = {("x", n) for n in ("", "a", "A", "ab", "Điện thoại Samsung Galaxy A15", "Điện thoại Samsung Galaxy A16", "ĐIỆN THOẠI samsung galaxy a15")}
    names |= {("x", unicodedata.normalize("NFD", "Điện thoại Samsung Galaxy A15")), ("y", "Điện thoại Samsung Galaxy A15"), (None, "a")}
    for base in ("ốp lưng trong", "Tai nghe không dây chống ồn", "sạc nhanh 20W cổng C", "bàn phím"):
        for _ in range(25):
            name = list(base)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(name))
                name[at : at + draw.randrange(2)] = draw.choice(["", "z", "Z", "7", " "])
            names.add((draw.choice("xy"), "".join(name)))
    plain = {n: unicodedata.normalize("NFC", n).lower() for _, n in names}
    want = set()
    for source, a in names:
        for other, b in names:
            if source and source == other and a < b and re.findall("[0-9]", a) == re.findall("[0-9]", b):
                d = edits(plain[a], plain[b])
                if d <= k and 10 * d <= min(len(plain[a]), len(plain[b])):
                    want.add((source, a, b, d))
    got = [tuple(r) for r in renamed_products(spark.createDataFrame([*names, ("x", "a")], "source string, name string"), k).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) >= 4


def test_cut_names_find_their_only_full_name(spark):
    rows = [
        ("x", "Loa Bluetooth mini"), ("x", "Loa Bluetooth mini"), ("x", "Loa Bluetooth m…"), ("x", "Loa Bluetooth m…  "), ("x", "Loa B..."),
        ("x", "Loa Bass"), ("x", "Quạt..."), ("x", "quạt bàn"), ("x", "…"), ("x", "..."), ("x", None), ("y", "Loa Bass..."), ("y", "Loa Bass"),
        ("y", "Loa Ba…"), ("y", "Loa Bass đỏ"), ("y", "Tủ…"), ("x", "Tủ lạnh"),
    ]
    got = {tuple(r) for r in restore_cut_names(spark.createDataFrame(rows, "source string, name_raw string")).collect()}
    assert got == {
        ("x", "Loa Bluetooth m…", "Loa Bluetooth mini", 1, 2), ("x", "Loa B", None, 2, 1), ("x", "Quạt", None, 0, 1),
        ("y", "Loa Ba…", None, 2, 1), ("y", "Tủ…", None, 0, 1),
    }
    assert restore_cut_names(spark.createDataFrame([], "source string, name_raw string")).count() == 0


def test_shortened_names_are_never_broadcast(spark):
    """Names are small, but a name of 60 characters has 1800 shortened forms."""
    rows = [("x", f"Bàn phím cơ không dây cho văn phòng {c}") for c in "abc"]
    found = renamed_products(spark.createDataFrame(rows, "source string, name string"))
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert found.count() == 3
