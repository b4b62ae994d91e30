"""Undoing loads: catalog and history go back to how they were before a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.load import LOADED
from marketlens.plans.store import UNDONE, Warehouse, new_run

REPORT_SCHEMA = "table_name string, rows_before bigint, removed bigint, reverted bigint, rows_after bigint"


def _refreshed(before: DataFrame, after: DataFrame) -> int:
    """Rows of ``after`` that ``before`` holds with another load time."""
    times = before.select("id", F.col("crawled_at").alias("_at"))
    return after.join(times, "id").filter(~F.col("crawled_at").eqNullSafe(F.col("_at"))).count()


def rollback_load(wh: Warehouse, day: dt.date) -> DataFrame:
    """Undo every load of a crawl date on or after ``day``; one row per table: rows before, removed, reverted and after.

    The catalog as it stood before these loads is published as a new version. Their history rows, and the record that
    their dates were loaded, are marked as undone in the same write, so the dates can be loaded again. Migrated rows stay,
    whatever their date. ``reverted`` counts remaining products that an undone load had refreshed. Undoing a day again changes
    nothing. Fails if an earlier date was loaded after the undone ones, since its catalog version holds their changes.
    """
    catalog, history = wh.read_catalog(), wh.read_history()
    products, snapshots = catalog.count(), history.count()
    logged = {name: wh.committed(name) for name in ("all_products", "price_history", LOADED)}
    late = {name: [r for r in rows if r["version_date"] is not None and r["version_date"] >= day] for name, rows in logged.items()}
    removed = reverted = left = 0
    if any(late.values()):
        undone = {(r["run"], r["version_date"]) for rows in late.values() for r in rows}
        entries = [(UNDONE, 0, d, run) for run, d in sorted(undone)]
        if late["all_products"]:
            source = [r for r in logged["all_products"] if r not in late["all_products"]][-1]
            if source["version"] > late["all_products"][0]["version"]:
                raise ValueError(f"{source['version_date']} was loaded after dates from {day} on; rebuild the catalog by a backfill instead")
            version, run = wh.next_version(), new_run()
            wh.read_catalog((source["version"], None, source["run"])).write.parquet(wh.catalog_version_path(version, run))
            entries.append(("all_products", version, source["version_date"], run))
        wh.commit(entries)
        restored = wh.read_catalog()
        removed, reverted = products - restored.count(), _refreshed(catalog, restored)
        left = snapshots - wh.read_history().count()
    rows = [("all_products", products, removed, reverted, products - removed), ("price_history", snapshots, left, 0, snapshots - left)]
    return wh.spark.createDataFrame(rows, REPORT_SCHEMA)
