"""The unified history against a direct computation; all names and prices are made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

from marketlens.operators.components import components
from marketlens.plans.unified_history import observed_days, product_names, unify_history

SEQ = "struct<source_rank: int, query_rank: int, page: int, pos: int>"
BATCH = f"source string, name string, crawl_date date, price long, sold_count long, last_seq {SEQ}"
ARCHIVE = "id long, source string, name string, crawl_date date, price int, sold_count int"
RENAMED = "source string, name_a string, name_b string"
RESTORED = "source string, name string, full_name string"


def unified(spark, batch, archive, renamed, restored):
    days = observed_days(spark.createDataFrame(batch, BATCH), spark.createDataFrame(archive, ARCHIVE))
    products = product_names(days, spark.createDataFrame(renamed, RENAMED), spark.createDataFrame(restored, RESTORED))
    return {tuple(r) for r in products.collect()}, [tuple(r) for r in unify_history(days, products).collect()]


def test_names_of_a_product_make_one_line(spark):
    one, two = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    batch = [
        ("x", "Loa mini", one, 10, 1, (1, 1, 1, 2)), ("x", "Loa mimi", one, 12, None, (1, 1, 2, 1)),
        ("y", "Loa mini", one, 99, 9, (2, 1, 1, 1)), ("x", "", one, 5, 5, (1, 1, 1, 9)), ("x", None, one, 5, 5, (1, 1, 1, 8)),
    ]
    archive = [
        (7, "x", "Loa mini", one, 77, 7), (8, "x", "Loa m", two, 8, 8), (9, "x", "Loa mini", two, None, 9), (10, "x", "Loa mini", None, 1, 1),
    ]
    # "Loa m" is cut off from a name that was never listed, which a rename links with the others.
    products, lines = unified(spark, batch, archive, [("x", "Loa mimi", "Loa mini"), ("x", "Loa mini", "Loa minj")], [("x", "Loa m", "Loa minj"), ("y", "Loa", None)])
    assert products == {("x", n, "Loa mini") for n in ("Loa m", "Loa mimi", "Loa mini")} | {("y", "Loa mini", "Loa mini")}
    assert sorted(lines) == [
        ("x", "Loa mini", one, "Loa mimi", 12, None, 2), ("x", "Loa mini", two, "Loa mini", None, 9, 2), ("y", "Loa mini", one, "Loa mini", 99, 9, 1),
    ]


def test_equals_a_direct_computation(spark):
    draw = random.Random(5)
    names = [f"n{i}" for i in range(40)]
    days = [dt.date(2025, 2, d) for d in range(1, 7)]
    batch = [(s, n, d, draw.randrange(99), draw.randrange(9), (1, 1, 1, draw.randrange(10**6))) for s in "xy" for n in names for d in days if draw.random() < 0.3]
    archive = [(i, draw.choice("xy"), draw.choice(names), draw.choice(days), draw.randrange(99), draw.randrange(9)) for i in range(150)]
    renamed = [(draw.choice("xy"), *sorted(draw.sample(names, 2))) for _ in range(25)]
    restored = [(draw.choice("xy"), *draw.sample(names, 2)) for _ in range(8)]
    place = {(s, n): n for s in "xy" for n in names}
    for _ in names:
        for s, a, b in renamed + restored:
            place[s, a] = place[s, b] = min(place[s, a], place[s, b])
    rows = [(s, n, d, (1, seq), p, u) for s, n, d, p, u, seq in batch] + [(s, n, d, (0, i), p, u) for i, s, n, d, p, u in archive]
    often, lines = defaultdict(Counter), defaultdict(list)
    for s, n, d, at, p, u in rows:
        often[s, place[s, n]][n] += 1
        lines[s, place[s, n], d].append((at, n, p, u))
    called = {key: min(count, key=lambda n: (-count[n], n)) for key, count in often.items()}
    want = {(s, called[s, at], d, *max(seen)[1:], len({n for _, n, _, _ in seen})) for (s, at, d), seen in lines.items()}
    _, got = unified(spark, batch, archive, renamed, restored)
    assert len(got) == len(set(got)) and set(got) == want


def test_long_chains_and_no_links(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(1, 200)] + [(500, 400), (7, 7)], "a long, b long")
    assert {r["id"]: r["component"] for r in components(chain).collect()} == {n: 1 for n in range(1, 201)} | {400: 400, 500: 400}
    assert components(chain.limit(0)).count() == 0
    assert unified(spark, [], [], [], []) == (set(), [])
