"""Spans answered from daily summaries against exact figures, on listings made up for the test."""

import datetime as dt
import math
import random

from marketlens.plans.span_report import span_report, summarise_days
from marketlens.plans.store import Warehouse

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(4)]
SCHEMA = "crawl_date date, source string, category string, name string, price long"


def check(rows, got):
    groups = {}
    for _, source, category, name, price in rows:
        groups.setdefault((source, category), []).append((name, price))
    assert {(r["source"], r["category"]) for r in got} == set(groups)
    for r in got:
        items = groups[r["source"], r["category"]]
        prices = sorted(p for _, p in items if p and p > 0)
        assert (r["listings"], r["priced"]) == (len(items), len(prices))
        assert abs(r["products"] - len({n for n, _ in items})) <= 0.05 * len({n for n, _ in items})
        for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if not prices:
                assert r[name] is None
                continue
            ranks = [i + 1 for i, p in enumerate(prices) if p == r[name]]
            wanted = math.ceil(share * len(prices))
            assert ranks and ranks[0] - 0.01 * len(prices) <= wanted <= ranks[-1] + 0.01 * len(prices)


def test_spans_and_replaced_days(spark, work_dir):
    draw = random.Random(4)
    rows = [(draw.choice(DAYS), draw.choice("xy"), draw.choice("pq"), f"n{draw.randrange(9000)}", draw.choice([None, 0, int(10 ** draw.uniform(3, 8))])) for _ in range(40_000)]
    rows += [(DAYS[0], "x", "free", "a", 0), (DAYS[1], "x", "free", "a", None), (DAYS[1], "z", "one", "a", 7)]
    wh, listings = Warehouse(spark, work_dir), spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert span_report(wh, DAYS[0], DAYS[-1]).count() == 0
    summarise_days(wh, listings.union(listings.filter("source = 'x'")), DAYS[:2])
    summarise_days(wh, listings, DAYS)
    check(rows, span_report(wh, DAYS[0], DAYS[-1]).collect())
    check([r for r in rows if DAYS[1] <= r[0] <= DAYS[2]], span_report(wh, DAYS[1], DAYS[2]).collect())
