"""JSON-LD ratings and HTML card scanning on hand-made pages."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from marketlens.sources.html_cards import DEFAULT_SELECTORS, PAGE_COLUMNS, PAGES_AT_ONCE, _scan_batches, has_card, html_card_scan, scan_cards
from marketlens.sources.jsonld import jsonld_rating_expr
from marketlens.sources.landed import records_of


def _page(body, quote='"'):
    return f"<html><head><script type={quote}application/ld+json{quote}>{body}</script></head><body></body></html>"


def test_jsonld_cases(spark):
    cases = [
        (_page('{"aggregateRating":{"reviewCount":"12.9","ratingValue":"4.5"}}'), (12, 4.5, True)),
        (_page('[1,{"aggregateRating":{}},{"aggregateRating":{"reviewCount":3,"ratingValue":5}}]'), (3, 5.0, True)),
        (_page('<!--{"aggregateRating":{"reviewCount":7}}-->'), (7, 0.0, True)),
        (_page('{"@graph":[{"aggregateRating":{"reviewCount":9}}]}'), (0, 0.0, False)),
        (_page('{"aggregateRating":{"reviewCount":8,"ratingValue":"n/a"}}'), (0, 0.0, False)),
        (_page("{broken"), (0, 0.0, False)),
        (_page('{"aggregateRating":"4.5"}'), (0, 0.0, False)),
        (_page('{"aggregateRating":{"reviewCount":8,"ratingValue":"n/a"}}')
         + _page('{"aggregateRating":{"reviewCount":2,"ratingValue":4}}'), (2, 4.0, True)),
        (_page('{"aggregateRating":{"reviewCount":5,"ratingValue":4}}', quote="'"), (0, 0.0, False)),
        ('<SCRIPT TYPE="Application/LD+JSON">\n {"aggregateRating":{"reviewCount":"11","ratingValue":"3.9"}}\n</SCRIPT>', (11, 3.9, True)),
        (None, (0, 0.0, False)),
        ("", (0, 0.0, False)),
    ]
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(cases)], "i int, html string")
    got = {r["i"]: tuple(r["r"]) for r in df.select("i", jsonld_rating_expr(F.col("html")).alias("r")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, (i, got[i], want)


# A made-up listing page with the kinds of damage the crawler meets.
PAGE = """<html><body><span class="sales">Đã bán 99</span>
<div class="c" data-qa-locator="product-item"><a title="Dell XPS 13" href="https://shop.example/p/1">Dell&nbsp;XPS   13</a>
<span class="ooOxS">16.390.000 ₫</span> <span class="del">19.990.000 ₫</span><br>
<span class="sales">Đã bán 1.2k</span><span class="item-location">  Hà Nội </span></div>
<div data-qa-locator='product-item'><a title="x" href="">Ốp &amp; lưng</a><div><span class="sales">5</span></div></div>
<div data-qa-locator="product-item"><a href="https://shop.example/p/3">no title</a><span class="ooOxS">Liên hệ</span></div>
</body></html>"""


def test_scan_cards_fields():
    cards = scan_cards(PAGE)
    assert len(cards) == 3
    assert cards[0] == {
        "name_raw": "Dell XPS 13",
        "price_raw": "16.390.000 ₫",
        "sold_raw": "Đã bán 1.2k",
        "product_url": "https://shop.example/p/1",
        "original_price_raw": "19.990.000 ₫",
        "shop_location_raw": "Hà Nội",
    }
    assert cards[1]["name_raw"] == "Ốp & lưng" and cards[1]["product_url"] == "" and cards[1]["sold_raw"] == "5"
    assert cards[1]["price_raw"] == ""
    assert cards[2]["name_raw"] == "" and cards[2]["price_raw"] == "Liên hệ"
    assert scan_cards("<html><body>nothing</body></html>") == [] and scan_cards(None) == []


def test_has_card(spark):
    df = spark.createDataFrame([(PAGE,), ("<div data-qa-locator='product-item'>",), ("<p>none</p>",), (None,)], "h string")
    assert [r[0] for r in df.select(has_card(F.col("h"))).collect()] == [True, True, False, False]


def test_cards_of_many_pages_come_in_small_batches():
    """A batch of pages gives many times its rows in cards, which must not be held at once."""
    pages, day = 5 * PAGES_AT_ONCE + 1, dt.date(2025, 1, 4)
    values = [[day] * pages, ["q"] * pages, [1] * pages, list(range(pages)), [dt.datetime(2025, 1, 4)] * pages, [None, *[PAGE] * (pages - 1)]]
    found = list(_scan_batches(DEFAULT_SELECTORS)(iter([pd.DataFrame(dict(zip(PAGE_COLUMNS, values)))])))
    assert max(len(cards) for cards in found) <= 3 * PAGES_AT_ONCE
    rows = [row for cards in found for row in zip(cards["page"], cards["pos"], cards["name_raw"])]
    assert rows == [(page, pos, name) for page in range(1, pages) for pos, name in enumerate(("Dell XPS 13", "Ốp & lưng", ""))]


def test_records_of_chosen_landings_are_merged_not_broadcast(spark):
    """Records of many pages don't fit the driver; landings may be stored twice and may lack their time of fetching."""
    day, early, late = dt.date(2025, 1, 4), dt.datetime(2025, 1, 4, 1), dt.datetime(2025, 1, 4, 2)
    key = "crawl_date date, query string, page int, fetched_at timestamp_ntz"
    landings = spark.createDataFrame([(day, "q", 1, late), (day, "q", 2, None), (day, "q", 2, None), (day, "r", 1, early)], key)
    rows = [(day, "q", 1, early, 0, "old"), (day, "q", 1, late, 0, "a"), (day, "q", 1, late, 1, "b"), (day, "q", 1, late, 0, "a")]
    rows += [(day, "q", 2, None, 0, "c"), (day, "q", 2, early, 0, "old"), (day, "r", 2, early, 0, "other page"), (None, "q", 1, late, 0, "no day")]
    found = records_of(spark.createDataFrame(rows, f"{key}, pos int, name string"), landings)
    assert found.columns == ["crawl_date", "query", "page", "pos", "name"]
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("q", 1, 0, "a"), ("q", 1, 1, "b"), ("q", 2, 0, "c")]
    small = spark.range(3).selectExpr("date_add(date'2025-01-04', int(id)) crawl_date", "string(id) query", "int(id) page", "int(id) pos", "'a' name")
    small = small.withColumn("fetched_at", F.col("crawl_date").cast("timestamp_ntz"))
    assert "BroadcastExchange" not in records_of(small, landings)._jdf.queryExecution().executedPlan().toString()


def test_pages_reach_the_scan_in_small_batches(spark):
    """As text in Python a batch takes several times its size, in every task at once."""
    values = ("date'2025-01-04' crawl_date", "'q' query", "1 query_rank", "int(id) page", "timestamp_ntz'2025-01-04 01:00:00' fetched_at", "repeat('x', 50000) html")
    pages = spark.range(0, 400, 1, 1).selectExpr(*values)
    assert html_card_scan(pages).count() == 0
    sizes = pages.mapInPandas(lambda batches: (pd.DataFrame({"size": [int(b["html"].str.len().sum())]}) for b in batches), "size long")
    found = [r["size"] for r in sizes.collect()]
    assert sum(found) == 400 * 50_000 and max(found) < 5_000_000
