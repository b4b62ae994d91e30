"""Estimates from similar listings and misread prices against direct calculation; all listings are made up for the test."""

import datetime as dt
import random

import pytest

from marketlens.operators.enrich import enrich_listings
from marketlens.operators.similar import FIELDS, enrich_from_similar, estimate_misses, hide_observed
from marketlens.plans.misread_prices import misread_prices

CLEAN = (
    "crawl_date date, seq struct<source_rank:int,query_rank:int,page:int,pos:int>, name string, price bigint, "
    "sold_count bigint, review_count bigint, review_score double, brand string, category string, source string, "
    "original_price bigint, discount_rate int, shop_name string, shop_location string, shipping_fee_est bigint, stock_status string"
)
DAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def pool(spark):
    return spark.createDataFrame([("Tiki", 0, "T0", "L0"), ("Lazada", 0, "Z0", "M0")], "source string, slot int, shop_name string, shop_location string")


def listing(draw, i, price, sold, reviews, score, list_price):
    source = draw.choice(["Tiki", "Lazada"])
    return (DAY + dt.timedelta(i % 2), (0, 0, 1, i), f"P{i % 50}", price, sold, reviews, score, "B", draw.choice("CD"), source, list_price, None, None, None, None, None)


def test_donors_equal_direct_search(spark, pool):
    draw = random.Random(4)
    rows = [
        listing(draw, i, draw.choice([None, 0, *range(1000, 30000, 1000)]), draw.choice([None, 0, 3, 900]), draw.choice([None, 0, 5, 80]),
                draw.choice([None, 0.0, 4.2, 4.9]), draw.choice([None, 0, 500, 14999, 40001]))
        for i in range(240)
    ] + [(DAY, (1, 0, 1, 0), "alone", 10**18, None, None, None, "B", "E", "Tiki", None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, CLEAN).repartition(5)
    names = frame.columns
    made = {(r[0], r[1]): dict(zip(names, r, strict=True)) for r in rows}
    drawn = {(r["crawl_date"], tuple(r["seq"])): r for r in enrich_listings(frame, pool, 7).collect()}
    got = enrich_from_similar(frame, pool, 7).collect()
    assert len(got) == len(rows)

    def observed(r, f):
        return bool(r["price"] and r[f] and (f != "original_price" or r[f] > r["price"]))

    borrowed = 0
    for r in got:
        key = (r["crawl_date"], tuple(r["seq"]))
        own = made[key]
        assert r["imputed_fields"] == drawn[key]["imputed_fields"]
        for f in FIELDS:
            donors = [d for d in made.values() if observed(d, f) and all(d[c] == own[c] for c in ("crawl_date", "source", "category"))]
            if f not in r["imputed_fields"]:
                assert r[f] == own[f]
            elif own["price"] and donors:
                donor = min(donors, key=lambda d: (abs(d["price"] - own["price"]), d["seq"]))
                scaled = own["price"] * donor["original_price"] // (donor["price"] * 1000) * 1000 if f == "original_price" else donor[f]
                assert r[f] == scaled
                borrowed += 1
            elif f != "review_count":  # its draw depends on the units sold, which may be borrowed
                assert r[f] == drawn[key][f]
    assert borrowed > 200


def test_similar_listings_miss_less_than_draws(spark, pool):
    """Where values follow the price, a neighbour's are closer."""
    draw = random.Random(5)
    rows = [listing(draw, i, p := draw.randrange(10_000, 900_000), 10**9 // p, 10**8 // p, 3.0 + p / 500_000, p * 2) for i in range(800)]
    hidden = hide_observed(spark.createDataFrame(rows, CLEAN)).checkpoint()
    got = {r["field"]: r for r in estimate_misses(hidden, pool, 7).collect()}
    assert set(got) == set(FIELDS)
    for r in got.values():
        assert 80 < r["hidden"] < 240 and r["similar_miss"] < r["drawn_miss"]


def test_misread_prices_equal_direct_calculation(spark):
    draw = random.Random(6)
    rows = [(DAY, (0, 0, 1, i), draw.choice(["a", "b", "c", "", None]), "x", draw.choice([None, 0, 20, 199, 200, 2000, 2001, 20000])) for i in range(60)]
    rows += [(DAY, (1, 0, 1, i), "few", "x", p) for i, p in enumerate((1, 1000))] + [(DAY, (2, 0, 1, i), "huge", "x", p) for i, p in enumerate((9, 9, 9 * 10**18))]
    frame = spark.createDataFrame(rows, "crawl_date date, seq struct<source_rank:int,query_rank:int,page:int,pos:int>, name string, source string, price bigint")
    want = set()
    for name in {r[2] for r in rows if r[2]}:
        prices = sorted(r[4] for r in rows if r[2] == name and r[4])
        usual = prices[(len(prices) + 1) // 2 - 1]
        want |= {(r[1], r[4], usual) for r in rows if r[2] == name and r[4] and len(prices) >= 3 and (r[4] * 10 <= usual or r[4] >= usual * 10)}
    got = misread_prices(frame).collect()
    assert {(tuple(r["seq"]), r["price"], r["usual_price"]) for r in got} == want and len(got) == len(want) > 5
    assert all(r["ratio"] == pytest.approx(r["price"] / r["usual_price"]) for r in got)
