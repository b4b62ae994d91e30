"""Loads that are stopped, repeated and undone leave the tables that an unbroken load gives."""

import datetime as dt
import os
from dataclasses import replace

import pytest

from marketlens.jobs import LOAD_INPUTS
from marketlens.plans.load import backfill, daily_load, prepare_warehouse
from marketlens.plans.rollback import rollback_load
from marketlens.plans.store import Warehouse
from marketlens.sources.landed import LandedTables
from marketlens.streaming.incremental import run_incremental

UNTIMED = ("id", "created_at")


def _tables(wh):
    catalog, history = wh.read_catalog(), wh.read_history()
    return tuple(sorted(map(str, df.drop(*UNTIMED).collect())) for df in (catalog, history))


@pytest.fixture(scope="module")
def days(spark, data_root, tmp_path_factory):
    """The first page of two crawl dates, in a folder of its own."""
    t, folder = LandedTables(spark, os.path.join(data_root, "sf0.01")), str(tmp_path_factory.mktemp("landed"))
    dates = tuple(sorted(r["crawl_date"] for r in t.crawl_plan.select("crawl_date").distinct().collect())[:2])
    for name in LOAD_INPUTS:
        df = replace(t, dates=dates).table(name)
        (df.filter("page = 1") if "page" in df.columns else df).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder, dates


@pytest.fixture(scope="module")
def whole(spark, days, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("whole")))
    backfill(wh, LandedTables(spark, days[0]))
    return _tables(wh)


class Stopped(Exception):
    pass


def test_stopped_incremental_loads_can_be_repeated(spark, days, whole, work_dir, monkeypatch):
    """Stops after each write of a load, and right before its commit; then lets it finish."""
    wh = Warehouse(spark, work_dir)
    prepare_warehouse(wh, LandedTables(spark, days[0]))
    before = _tables(wh)
    for step in ("write_catalog_versions", "write_history", "commit"):
        write = getattr(Warehouse, step)

        def stopping(*args, **kwargs):
            if step != "commit":
                write(*args, **kwargs)
            raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, step, stopping)
            with pytest.raises(Stopped):
                run_incremental(spark, days[0], wh)
        assert _tables(wh) == before
    summary = run_incremental(spark, days[0], wh).collect()
    assert [r["run_date"] for r in summary] == list(days[1])
    assert _tables(wh) == whole


def test_undone_days_can_be_loaded_again(spark, days, whole, work_dir):
    folder, (first, second) = days
    landed, wh = LandedTables(spark, folder), Warehouse(spark, work_dir)
    daily_load(wh, landed, first)
    earlier, seen = _tables(wh), {(r["name"], r["source"]) for r in wh.read_catalog().collect()}
    daily_load(wh, landed, second)
    stamp = dt.datetime.combine(second, dt.time())
    refreshed = sum(r["crawled_at"] == stamp and (r["name"], r["source"]) in seen for r in wh.read_catalog().filter("source is not null").collect())
    products, snapshots = rollback_load(wh, second).collect()
    assert _tables(wh) == earlier
    sizes = [(len(a), len(a) - len(b), len(b)) for a, b in zip(whole, earlier)]
    assert [(r["rows_before"], r["removed"], r["rows_after"]) for r in (products, snapshots)] == sizes
    assert (products["reverted"], snapshots["reverted"]) == (refreshed, 0)
    assert [tuple(r)[2:4] for r in rollback_load(wh, second).collect()] == [(0, 0), (0, 0)]
    daily_load(wh, landed, second)
    assert _tables(wh) == whole


def test_an_earlier_day_loaded_late_blocks_the_way_back(spark, days, work_dir):
    landed, wh = LandedTables(spark, days[0]), Warehouse(spark, work_dir)
    for day in (days[1][1], days[1][0]):
        daily_load(wh, landed, day)
    with pytest.raises(ValueError, match="backfill"):
        rollback_load(wh, days[1][1])
