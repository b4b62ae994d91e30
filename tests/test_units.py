"""Units sold against direct calculation on histories with gaps, made up for the test."""

import datetime as dt
import random

import pytest

from marketlens.plans.units import monthly_units, observations, sale_calendar_units

D0 = dt.date(2025, 1, 1)
GROUPS = "name string, source string, crawl_date date, price long, sold_count long"
ARCHIVE = "id long, name string, source string, price int, sold_count int, crawl_date date"


@pytest.fixture(scope="module")
def made(spark):
    draw = random.Random(2)
    groups = {(draw.choice("ABC"), draw.choice("xy"), D0 + dt.timedelta(draw.randrange(150))): (draw.choice([None, 0, 10, 20]), draw.choice([None, 0, 5, 50, 400])) for _ in range(40)}
    groups |= {("", "x", D0): (1, 1), ("once", "x", D0): (1, 7)}
    archive = [(i, draw.choice("ABC"), "x", draw.choice([None, 30]), draw.choice([None, 3, 9]), draw.choice([None, D0, D0 - dt.timedelta(draw.randrange(60))])) for i in range(20)]
    seen = {}
    for _, name, source, price, count, day in sorted(archive, key=lambda r: r[0]):
        if count and day:
            seen.setdefault((name, source), {})[day] = (price, count)
    for (name, source, day), (price, count) in groups.items():
        if name and count:
            seen.setdefault((name, source), {})[day] = (price, count)
    rows = [(*k, *v) for k, v in groups.items()]
    return observations(spark.createDataFrame(rows, GROUPS), spark.createDataFrame(archive, ARCHIVE)).cache(), seen


def count_at(days, day):
    before, after = max(d for d in days if d <= day), min(d for d in days if d >= day)
    a, b = days[before][1], days[after][1]
    return a if before == after else a + (b - a) * (day - before).days / (after - before).days


def test_months_equal_direct_calculation(made):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in monthly_units(made[0]).collect()}
    want = {}
    for product, days in made[1].items():
        first, last, month = min(days), max(days), min(days).replace(day=1)
        while month < last:
            following = (month + dt.timedelta(32)).replace(day=1)
            start, end = max(month, first), min(following, last)
            prices = [days[d][0] for d in sorted(days) if d < end and days[d][0]]
            units = count_at(days, end) - count_at(days, start)
            want[(*product, month)] = (start, end, units, units * prices[-1] if prices else None)
            month = following
    assert got.keys() == want.keys() and len(got) > 10
    for key, row in want.items():
        assert got[key][:2] == row[:2] and got[key][2:] == pytest.approx(row[2:])


def test_overlapping_sales_count_no_day_twice(spark, made):
    day = [D0 + dt.timedelta(n) for n in range(200)]
    periods = [("tet", day[10], day[40]), ("a", day[30], day[35]), ("b", day[41], day[41]), ("never", day[9], day[8]), ("late", day[100], day[180])]
    got = sale_calendar_units(made[0], spark.createDataFrame(periods, "period_name string, start_date date, end_date date")).collect()
    covered = [d for r in got for d in day if r["from_date"] <= d <= r["to_date"]]
    assert sorted(covered) == day[10:181]
    for r in got:
        inside = [d for d in day if r["from_date"] <= d <= r["to_date"]]
        assert all(r["periods"] == sorted(n for n, a, b in periods if a <= d <= b) for d in inside)
        shares = [(max(inside[0], min(days)), min(inside[-1] + dt.timedelta(1), max(days)), days) for days in made[1].values()]
        units = [count_at(days, b) - count_at(days, a) for a, b, days in shares if a < b]
        assert (r["products"], r["units"], r["units_per_day"]) == pytest.approx((len(units), sum(units), sum(units) / len(inside)))
