"""Derived metrics on worked cases; estimates stay in range, are flagged and repeatable."""

from pyspark.sql import functions as F

from marketlens.operators.enrich import FILL_ORDER, discount_rate, enrich_listings, monthly_revenue, rating_split

CLEAN = (
    "crawl_date date, seq struct<source_rank:int,query_rank:int,page:int,pos:int>, name string, price bigint, "
    "sold_count bigint, review_count bigint, review_score double, brand string, category string, source string, "
    "original_price bigint, discount_rate int, shop_name string, shop_location string, shipping_fee_est bigint, "
    "stock_status string"
)


def test_metric_cases(spark):
    df = spark.createDataFrame(
        [(71000, 100000, 100, 100, 4.5), (750000, 1000000, 1200, 15, 4.4), (16390000, 19990000, 5000, 40, 4.7)],
        "price bigint, original_price bigint, sold_count bigint, review_count bigint, review_score double",
    )
    out = monthly_revenue(discount_rate(rating_split(df))).collect()
    got = [(r.rating_count_5s, r.rating_count_1s, r.discount_rate, r.est_monthly_revenue) for r in out]
    assert got == [(90, 2, 28, 355000), (7, 4, 25, 45000000), (36, 0, 18, 4097500000)]


def _listings(spark, n=300):
    # Made-up listings with every gap the estimates fill.
    rows = []
    for i in range(n):
        src = "Tiki" if i % 2 else "Lazada"
        rows.append(
            (None, (i % 2, 0, 1, i), f"Product {i % 97}", 5000 + 997 * i, [None, 0, 7, 1500][i % 4],
             [None, 0, 3][i % 3], [None, 0.0, 4.6][i % 3], "B", "C", src,
             [None, 0, 1, 10_000_000][i % 4], None, [None, "", "Shop"][i % 3], [None, "", "Hà Nội"][i % 3],
             [None, 0][i % 2], [None, "", "Còn hàng"][i % 3])
        )
    return spark.createDataFrame(rows, CLEAN)


def _pool(spark):
    return spark.createDataFrame(
        [("Tiki", 0, "T0", "L0"), ("Tiki", 1, "T1", "L1"), ("Lazada", 0, "Z0", "M0")],
        "source string, slot int, shop_name string, shop_location string",
    )


def test_estimates_in_range_and_flagged(spark):
    out = enrich_listings(_listings(spark), _pool(spark), seed=5).collect()
    for r in out:
        flags = r.imputed_fields
        assert flags == [f for f in FILL_ORDER if f in flags]
        if "sold_count" in flags:
            assert 50 <= r.sold_count <= 200 or 500 <= r.sold_count <= 5000
        if "review_score" in flags:
            assert 3.5 <= r.review_score <= 5.0 and round(r.review_score, 1) == r.review_score
        if "review_count" in flags:
            assert r.review_count >= 1
        if "shipping_fee_est" in flags:
            allowed = {0, 12000, 15000} if r.source == "Tiki" else {0, 25000, 32000, 45000}
            assert r.shipping_fee_est in allowed
        if "original_price" in flags:
            assert r.original_price % 1000 == 0
        if "stock_status" in flags:
            assert r.stock_status in {"Còn hàng", "Sắp hết hàng", "Hết hàng"}
            if r.sold_count <= 1000:
                assert r.stock_status == "Còn hàng"
        if "shop_name" in flags:
            assert r.shop_name in {"T0", "T1", "Z0"}
        assert r.shop_location != "Hà Nội" or "shop_location" not in flags


def test_estimates_ignore_partitioning(spark):
    base = _listings(spark)
    a = enrich_listings(base, _pool(spark), seed=9)
    b = enrich_listings(base.repartition(7, "price"), _pool(spark), seed=9)
    assert sorted(a.collect(), key=_pos) == sorted(b.collect(), key=_pos)


def _pos(row):
    return row.seq.pos


def test_switch_off_keeps_gaps(spark):
    out = enrich_listings(_listings(spark), _pool(spark), seed=5, impute=False)
    assert out.filter(F.size("imputed_fields") > 0).count() == 0
    assert out.filter(F.col("shipping_fee_est").isNull()).count() > 0
