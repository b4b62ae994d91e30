"""Price stretches, volatility, sale effects, matched offers, search ranks and later ratings on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import catalog
from marketlens.plans import offers, price_moves, search_ranks
from marketlens.sources.jsonld import review_backfill


def day(n):
    return None if n is None else dt.date(2025, 1, n)


@pytest.fixture(scope="module")
def history(spark):
    a = [(1, 100, 5), (2, 100, 6), (4, 80, 9), (5, None, 12), (6, None, 13), (7, 100, 13), (8, 0, 14), (None, 7, 1)]
    b = [(4, 50, None), (5, 60, 3)]
    rows = [(i, n, "S", day(d), p, s) for i, (n, d, p, s) in enumerate([("A", *r) for r in a] + [("B", *r) for r in b])]
    return spark.createDataFrame(rows, "id long, name string, source string, crawl_date date, price int, sold_count int")


def test_stretches_of_one_price(history):
    got = sorted((r["name"], r["from_date"].day, r["to_date"].day, r["price"], r["snapshots"]) for r in price_moves.price_intervals(history).collect())
    assert got == [("A", 1, 2, 100, 2), ("A", 4, 4, 80, 1), ("A", 5, 6, None, 2), ("A", 7, 7, 100, 1), ("A", 8, 8, 0, 1), ("B", 4, 4, 50, 1), ("B", 5, 5, 60, 1)]


def test_volatility_counts_read_prices_in_the_window(history):
    assert {r["name"]: tuple(r)[2:] for r in price_moves.price_volatility(history).collect()} == {"A": (4, 2, 80, 100, 25.0), "B": (2, 1, 50, 60, 20.0)}
    got = price_moves.price_volatility(history, day(5), day(7)).collect()
    assert {r["name"]: tuple(r)[2:] for r in got} == {"A": (1, 0, 100, 100, 0.0), "B": (1, 0, 60, 60, 0.0)}


def test_sale_effect_looks_before_and_after_the_period(spark, history):
    periods = spark.createDataFrame(
        [("mid", "x", day(4), day(5)), ("overlapping", "x", day(5), day(6)), ("unseen", "x", day(20), day(21))],
        "period_name string, period_type string, start_date date, end_date date",
    )
    got = {(r["period_name"], r["name"]): tuple(r)[3:] for r in price_moves.sale_effect(history, periods).collect()}
    assert got == {
        ("mid", "A"): (100, 80, 100, 20.0, 6), ("mid", "B"): (None, 50, None, None, None),
        ("overlapping", "A"): (80, None, 100, None, 4), ("overlapping", "B"): (50, 60, None, -20.0, None),
    }


def test_offers_match_by_shared_words(spark):
    names = [("Tiki", "Điện thoại Pro-12 (đen)", 5), ("Tiki", "Điện thoại Pro-12 (đen)", 0), ("Tiki", "!!!", 1), ("Tiki", "a b c d", None),
             ("Lazada", "ĐEN pro 12 điện thoại thoại", 7), ("Lazada", "đien thoai pro 12 đen", 7), ("Lazada", "A, b; c d e", 3), ("Lazada", "a b c", 2), (None, "a b c d", 1)]
    rows = spark.createDataFrame(names, "source string, name string, price int")
    got = {(r["tiki_name"], r["lazada_name"]): tuple(r)[2:] for r in offers.match_offers(offers.offer_names(rows)).collect()}
    assert got == {(names[0][1], names[4][1]): (1.0, 5, 7), ("a b c d", "A, b; c d e"): (0.8, None, 3)}


def _named(spark, tiki, lazada):
    rows = [(source, " ".join(words), 1, list(words)) for source, names in (("Tiki", tiki), ("Lazada", lazada)) for words in names]
    return spark.createDataFrame(rows, "source string, name string, price int, words array<string>")


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_offers_match_as_when_all_are_compared(spark, least):
    draw = random.Random(1)
    tiki, lazada = ({tuple(draw.sample("abcdefghijkl", draw.randint(1, 12))) for _ in range(80)} for _ in range(2))
    want = {(" ".join(a), " ".join(b)) for a in tiki for b in lazada if len({*a} & {*b}) / len({*a} | {*b}) >= least}
    got = [(r["tiki_name"], r["lazada_name"]) for r in offers.match_offers(_named(spark, tiki, lazada), least).collect()]
    assert len(got) == len(want) > 50 and set(got) == want


def test_a_model_name_alone_brings_no_offers_together(spark):
    """All names but the last differ in one word of eight, which is too much; only the last is on both sides."""
    alike = ("model", *"abcdefgh")
    tiki, lazada = ([("model", f"{side}{i}", *"uvwxyz") for i in range(20)] + [alike] for side in "tl")
    posted = offers.posted_names(_named(spark, tiki, lazada), 0.8).select("source", "name", "key", "other", F.size("words").alias("size"))
    a, b = posted.filter("source = 'Tiki'").alias("a"), posted.filter("source = 'Lazada'").alias("b")
    met = a.join(b, F.expr("a.key = b.key and a.size = b.other and a.other = b.size")).select("a.name", "b.name").distinct().collect()
    assert [tuple(r) for r in met] == [(" ".join(alike),) * 2]


def test_ranks_name_those_who_rose_entered_and_left(spark):
    listed = {1: ["x", "", "y", "x"], 3: ["y", "z"]}
    rows = [("S", "q", day(d), 1 + i // 2, i % 2, n) for d, names in listed.items() for i, n in enumerate(names)]
    listings = spark.createDataFrame(rows, "source string, query string, crawl_date date, page int, pos int, name string")
    got = {(r["crawl_date"].day, r["name"]): (r["place"], r["slots"], r["prev_date"], r["prev_place"], r["move"])
           for r in search_ranks.search_rank_moves(search_ranks.search_places(listings)).collect()}
    assert got == {
        (1, "x"): (1, 2, None, None, None), (1, "y"): (3, 1, None, None, None),
        (3, "x"): (None, 0, day(1), 1, None), (3, "y"): (1, 1, day(1), 3, 2), (3, "z"): (2, 1, day(1), None, None),
    }


def test_later_fetches_fill_missing_ratings(spark):
    def page(count):
        return f'<script type="application/ld+json">{{"aggregateRating": {{"reviewCount": {count}, "ratingValue": 4.5}}}}</script>'

    fetches = [("late", 1, 200, "none"), ("late", 2, 500, page(1)), ("late", 3, 200, page(7)), ("late", 4, 200, page(8)),
               ("never", 5, 200, "none"), ("first", 6, 200, page(9)), ("failed", 7, 404, page(9))]
    pages = spark.createDataFrame(
        [(n, day(1), url, 1, status, dt.datetime(2025, 1, 1, n), html) for url, n, status, html in fetches],
        "fetch_id long, crawl_date date, product_url string, attempt int, status int, fetched_at timestamp_ntz, html string",
    )
    cards = spark.createDataFrame([(day(1), "q", 1, i, u) for i, u in enumerate(["late", "never", "first", "failed", "late"])],
                                  "crawl_date date, query string, page int, pos int, product_url string")
    got = {r["pos"]: tuple(r)[5:] for r in review_backfill(cards, pages).collect()}
    assert got == {0: (3, 7, 4.5, True), 1: (None, 0, 0.0, False), 4: (3, 7, 4.5, True)}


def test_two_products_never_share_an_id(spark):
    keys = spark.createDataFrame([("A", "S"), ("B", "S")], "name string, source string")
    stored = spark.createDataFrame([(5, "A", "S")], "id long, name string, source string")
    assert {r["name"]: r["id"] == 5 for r in catalog.stamp_keys(keys, stored).collect()} == {"A": True, "B": False}
    with pytest.raises(Exception, match="several products have the id 5"):
        catalog.stamp_keys(keys, stored.union(spark.createDataFrame([(5, "B", "S")], stored.schema))).collect()
