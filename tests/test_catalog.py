"""Upsert and snapshot semantics: the multi-day case and a row-by-row fold."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.batch import BatchRejected
from marketlens.plans.load import fixed_run_time, load_batches
from marketlens.plans.store import Warehouse

D1, D2, D3, D4 = (dt.date(2025, 3, d) for d in (1, 2, 3, 4))
ROW_SCHEMA = (
    "crawl_date date, seq struct<source_rank:int,query_rank:int,page:int,pos:int>, name string, price bigint, "
    "sold_count bigint, review_count bigint, review_score double, brand string, category string, source string, "
    "original_price bigint, discount_rate int, shop_name string, shop_location string, shipping_fee_est bigint, "
    "stock_status string, rating_count_1s bigint, rating_count_5s bigint, est_monthly_revenue bigint, "
    "imputed_fields array<string>"
)


def rows(spark, items):
    """items: (date, pos, name, source, price, score, sold)."""
    data = [
        (d, (0, 0, 1, pos), n, p, sold, 1, s, "Brand", "Cat", src, None, None, None, None, None, None, 0, 0, None, [])
        for d, pos, n, src, p, s, sold in items
    ]
    return spark.createDataFrame(data, ROW_SCHEMA)


def empty_warehouse(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.initialize(spark.createDataFrame([], schemas.CATALOG_LEGACY), spark.createDataFrame([], schemas.PRICE_ARCHIVE))
    return wh


def catalog_values(wh):
    return sorted((r["name"], r["price"], float(r["review_score"])) for r in wh.read_catalog().collect())


def test_multi_day_load(spark, work_dir):
    wh = empty_warehouse(spark, work_dir)
    ts = fixed_run_time(dt.datetime(2025, 3, 1, 6))
    day1 = rows(spark, [(D1, 0, "A", "S", 100, 4.0, 1), (D1, 1, "B", "S", 200, 3.0, 1), (D1, 2, "A", "S", 90, 5.0, 1)])
    s = load_batches(wh, day1, ts).summary.first()
    assert (s["processed"], s["catalog_size"], s["history_added"]) == (3, 2, 2)
    assert catalog_values(wh) == [("A", 90, 4.0), ("B", 200, 3.0)]

    s = load_batches(wh, rows(spark, [(D1, 0, "A", "S", 80, 1.0, 1)]), ts).summary.first()
    assert (s["processed"], s["history_added"]) == (1, 0)
    assert catalog_values(wh) == [("A", 80, 4.0), ("B", 200, 3.0)]
    hist = {(r["name"], r["crawl_date"]): r["price"] for r in wh.read_history().collect()}
    assert hist[("A", D1)] == 90

    s = load_batches(wh, rows(spark, [(D2, 0, "A", "S", None, 2.0, 1), (D2, 1, "C", "S", 300, 4.5, 1)]), ts).summary.first()
    assert (s["processed"], s["catalog_size"], s["history_added"]) == (2, 3, 3)
    assert sorted(catalog_values(wh), key=lambda x: x[0]) == [("A", None, 4.0), ("B", 200, 3.0), ("C", 300, 4.5)]
    hist = {(r["name"], r["crawl_date"]): r["price"] for r in wh.read_history().collect()}
    assert hist[("B", D2)] == 200 and hist[("A", D2)] is None

    out = load_batches(wh, rows(spark, []), ts)
    assert out.dates == [] and out.summary.count() == 0

    before = wh.read_catalog().count(), wh.read_history().count()
    with pytest.raises(BatchRejected):
        load_batches(wh, rows(spark, [(D4, 0, "D", "S", 1, 4.0, 1), (D4, 1, "E", "S", 3_000_000_000, 4.0, 1)]), ts)
    assert (wh.read_catalog().count(), wh.read_history().count()) == before


def fold(items, dates):
    """Row-by-row upsert and daily snapshot, as a plain Python reference."""
    catalog, nulls, history = {}, 0, {}
    for d in dates:
        for _, pos, n, src, p, s, sold in sorted([i for i in items if i[0] == d], key=lambda i: i[1]):
            if src is None:
                nulls += 1
                continue
            if (n, src) in catalog:
                catalog[(n, src)] = {**catalog[(n, src)], "price": p, "sold": sold}
            else:
                catalog[(n, src)] = {"price": p, "score": round(s, 2), "sold": sold}
        for k, v in catalog.items():
            history.setdefault((k[0], k[1], d), v["price"])
    return catalog, nulls, history


@pytest.mark.parametrize("seed", [1, 2])
def test_one_pass_equals_fold_and_daily_loads(spark, tmp_path, seed):
    rnd = random.Random(seed)
    dates = [D1, D2, D3]
    items = []
    for d in dates:
        for pos in range(rnd.randint(1, 12)):
            src = rnd.choice(["S", "T", None]) if rnd.random() < 0.9 else None
            items.append((d, pos, rnd.choice("ABCDE"), src, rnd.choice([None, 10, 20, 30]), rnd.choice([1.0, 4.5]), rnd.randint(0, 9)))
    want_cat, want_nulls, want_hist = fold(items, dates)
    ts = fixed_run_time(dt.datetime(2025, 3, 1))

    one = empty_warehouse(spark, str(tmp_path / "one"))
    load_batches(one, rows(spark, items), ts)
    daily = empty_warehouse(spark, str(tmp_path / "daily"))
    for d in dates:
        load_batches(daily, rows(spark, [i for i in items if i[0] == d]), ts)

    for wh in (one, daily):
        cat = wh.read_catalog().collect()
        keyed = {(r["name"], r["source"]): (r["price"], r["sold_count"], float(r["review_score"])) for r in cat if r["source"]}
        assert keyed == {k: (v["price"], v["sold"], v["score"]) for k, v in want_cat.items()}
        assert sum(1 for r in cat if r["source"] is None) == want_nulls
        hist = {(r["name"], r["source"], r["crawl_date"]): r["price"] for r in wh.read_history().collect()}
        assert hist == want_hist


def test_catalog_versions_report(spark, work_dir):
    from marketlens.plans.reports import catalog_versions

    wh = empty_warehouse(spark, work_dir)
    ts = fixed_run_time(dt.datetime(2025, 3, 1))
    load_batches(wh, rows(spark, [(D1, 0, "A", "S", 1, 4.0, 1), (D2, 0, "B", None, 2, 4.0, 1)]), ts)
    out = {r["version_date"]: r for r in catalog_versions(wh.commits(), spark.read.parquet(wh.path("all_products"))).collect()}
    assert out[None]["products"] == 0
    assert out[D1]["products"] == 1 and out[D2]["products"] == 2 and out[D2]["null_source_products"] == 1
