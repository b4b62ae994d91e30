"""Single dirty values and rows never stop a job or leak into other rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numbers import parse_price_loose, parse_sold_loose, parse_sold_strict
from marketlens.plans import reports
from marketlens.plans.tables import export_table, read_csv
from marketlens.sources.api import data_array
from marketlens.sources.html_cards import CardSelectors, _CardParser
from marketlens.sources.jsonld import jsonld_rating
from marketlens.sources.landed import LandedTables, planned_pages, records_of


@pytest.mark.parametrize("count", ['"NaN"', '"Infinity"', "1e30", '"' + "9" * 25 + '"'])
def test_unreadable_review_counts_are_skipped(spark, count):
    html = (
        f'<script type="application/ld+json">{{"aggregateRating": {{"reviewCount": {count}, "ratingValue": 4}}}}</script>'
        '<script data-type="application/ld+json">{"aggregateRating": {"reviewCount": 9, "ratingValue": 1}}</script>'
        '<script type="application/ld+json">{"aggregateRating": {"reviewCount": 7, "ratingValue": 3.5}}</script>'
    )
    row = jsonld_rating(spark.createDataFrame([(1, html)], "fetch_id long, html string")).first()
    assert (row["review_count"], row["review_score"], row["found"]) == (7, 3.5, True)


def test_numbers_too_large_count_as_unreadable(spark):
    raw = spark.createDataFrame([("1e30",), ('"' + "9" * 25 + 'k"',)], "j string").select(F.parse_json("j").alias("v"))
    assert [tuple(r) for r in raw.select(parse_price_loose(F.col("v")), parse_sold_loose(F.col("v"))).collect()] == [(0, 0), (0, 0)]
    text = spark.createDataFrame([("9" * 25 + "k",), ("9" * 25,)], "t string")
    assert [r[0] for r in text.select(parse_sold_strict(F.col("t"))).collect()] == [0, 0]


def test_repeated_json_keys_are_valid(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = spark.createDataFrame([('{"data": [{"id": 1, "id": 2}]}',)], "b string")
    assert body.select(F.size(data_array(F.col("b")))).first()[0] == 1


def test_a_plan_without_pages_expects_none(spark):
    plan = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "Tiki", "a", 1, 0, 0), (dt.date(2025, 1, 1), "Tiki", "b", 2, 2, 0)],
        "crawl_date date, source string, query string, query_rank int, pages int, max_products int",
    )
    assert sorted((r["query"], r["page"]) for r in planned_pages(plan).collect()) == [("b", 1), ("b", 2)]


def test_an_element_can_fill_two_fields():
    parser = _CardParser(CardSelectors())
    parser.feed('<div data-qa-locator="product-item"><span class="ooOxS sales">12</span></div>')
    assert (parser.cards[0]["price_raw"], parser.cards[0]["sold_raw"]) == ("12", "12")


def test_undated_snapshots_are_no_previous_ones(spark):
    rows = [("p", "Tiki", None, 5, 1), ("p", "Tiki", dt.date(2025, 1, 1), 10, 2), ("p", "Tiki", dt.date(2025, 1, 2), 7, 4)]
    history = spark.createDataFrame(rows, "name string, source string, crawl_date date, price int, sold_count int")
    got = {r["crawl_date"]: (r["prev_date"], r["price_change"], r["sold_change"]) for r in reports.price_trend(history).collect()}
    assert got == {None: (None, None, None), dt.date(2025, 1, 1): (None, None, None), dt.date(2025, 1, 2): (dt.date(2025, 1, 1), -3, 2)}


def test_exports_read_back_the_same(spark, work_dir):
    rows = [(1, " outer blanks "), (2, 'a "quoted" word'), (3, "two\nlines"), (4, ""), (5, None), (6, "comma, semicolon;")]
    table = spark.createDataFrame(rows, "id int, name string")
    counts = export_table(table, os.path.join(work_dir, "out"), "t")
    assert [n for _, _, n in counts] == [6, 6]
    assert sorted(map(tuple, read_csv(spark, f"{work_dir}/out/csv/t", table.schema).collect())) == rows
    assert sorted(map(tuple, spark.read.parquet(f"{work_dir}/out/parquet/t").collect())) == rows


def test_a_days_tables_are_filtered_at_the_scan(spark, sf001):
    day = LandedTables(spark, sf001, (dt.date(2025, 1, 1),))
    plan = day.listing_pages._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "crawl_date" in plan.split("PushedFilters")[1]


def test_pages_without_a_time_of_fetching_keep_their_records(spark):
    key = "crawl_date date, query string, page int, fetched_at timestamp_ntz"
    day, time = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9)
    landings = spark.createDataFrame([(day, "a", 1, None), (day, "a", 1, None), (day, "a", 2, time)], key)
    records = spark.createDataFrame([(day, "a", 1, None, 0), (day, "a", 1, None, 1), (day, "a", 2, time, 0), (day, "a", 2, None, 0)], f"{key}, pos int")
    got = records_of(records, landings)
    assert got.columns == ["crawl_date", "query", "page", "pos"]
    assert sorted((r["page"], r["pos"]) for r in got.collect()) == [(1, 0), (1, 1), (2, 0)]
