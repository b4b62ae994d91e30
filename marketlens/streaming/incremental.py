"""Loading landed pages as a stream, one crawl date at a time, in date order.

The three page tables are read as one stream. Each micro-batch only lands its rows in staging tables,
in a folder of its own that a replay overwrites. Once the available input is drained, every crawl date
that isn't loaded yet is complete, whichever table or file its rows came in: these dates are loaded in
ascending order with the code of the daily load. Catalog, history and summaries of these dates are committed in
one step, so a load that was stopped at any point has changed nothing, and a restart repeats it from the same catalog.

A landing fetched at or after its date + lateness is dropped and counted, and so is one that arrives
in a later run, after its date was loaded.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans import load
from marketlens.plans.store import Warehouse
from marketlens.sources.landed import LandedTables
from marketlens.streaming.sinks import read_landed_stream, write_batch

PAGE_TABLES = ("api_pages", "listing_pages", "product_pages")
DEFAULT_LATENESS_DAYS = 4
INCREMENTAL_SCHEMA = load.SUMMARY_SCHEMA + ", dropped bigint"


@dataclass(frozen=True)
class StagedTables:
    """Landed tables whose page tables come from the stream's staging folders."""

    base: LandedTables
    staging: str
    lateness_days: int
    dates: tuple

    def _pages(self, name: str) -> DataFrame:
        df = self.base.spark.read.schema(schemas.LANDED[name]).parquet(f"{self.staging}/{name}")
        return df.filter(F.col("crawl_date").isin(*self.dates)).filter(F.col("fetched_at") < F.date_add("crawl_date", self.lateness_days).cast("timestamp_ntz"))

    @property
    def spark(self):
        return self.base.spark

    @property
    def crawl_plan(self):
        return self.base.crawl_plan.filter(F.col("crawl_date").isin(*self.dates))

    @property
    def shop_pool(self):
        return self.base.shop_pool

    @property
    def catalog_legacy(self):
        return self.base.catalog_legacy

    @property
    def price_archive(self):
        return self.base.price_archive

    @property
    def sale_periods(self):
        return self.base.sale_periods

    @property
    def api_pages(self):
        return self._pages("api_pages")

    @property
    def listing_pages(self):
        return self._pages("listing_pages")

    @property
    def product_pages(self):
        return self._pages("product_pages")


def _stream(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    parts = []
    for name in PAGE_TABLES:
        s = read_landed_stream(spark, base_dir, name, schemas.LANDED[name], max_files)
        parts.append(s.withColumn("_table", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _loaded(wh: Warehouse) -> dict[dt.date, dict]:
    """The committed dates with their summaries."""
    return {r["version_date"]: json.loads(r["note"]) for r in wh.committed(load.LOADED)}


def _landings(spark: SparkSession, staging: str, lateness: int) -> dict[dt.date, dict[str, int]]:
    """Per crawl date how many landings came, and how many of them in time."""
    in_time = F.col("fetched_at") < F.date_add("crawl_date", lateness).cast("timestamp_ntz")
    parts = [
        spark.read.schema(schemas.LANDED[name]).parquet(f"{staging}/{name}").select("crawl_date", in_time.alias("ok"))
        for name in PAGE_TABLES
    ]
    counts = parts[0].union(parts[1]).union(parts[2]).groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if("ok").alias("used")
    )
    return {r["crawl_date"]: {"landed": r["landed"], "used": r["used"]} for r in counts.collect()}


def run_incremental(
    spark: SparkSession,
    base_dir: str,
    wh: Warehouse,
    seed: int = load.DEFAULT_SEED,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    max_files: int | None = None,
) -> DataFrame:
    """Run (or resume) the incremental load to the end of available input."""
    base = LandedTables(spark, base_dir)
    load.prepare_warehouse(wh, base)
    staging = wh.path("_landed")

    def sink(batch: DataFrame, batch_id: int) -> None:
        for name in PAGE_TABLES:
            part = batch.filter(F.col("_table") == name).select(*schemas.LANDED[name].fieldNames())
            write_batch(part, f"{staging}/{name}", batch_id)

    query = (
        _stream(spark, base_dir, max_files)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", wh.path("_checkpoint/incremental"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    planned = sorted(r["crawl_date"] for r in base.crawl_plan.select("crawl_date").distinct().collect())
    done, landings = _loaded(wh), _landings(spark, staging, lateness_days)
    if todo := tuple(d for d in planned if d not in done):
        used = {d: {"used": landings.get(d, {}).get("used", 0)} for d in todo}
        load.load_batches(wh, load.batch_rows(StagedTables(base, staging, lateness_days, todo), seed), facts=used)
    rows = []
    for d, r in sorted(_loaded(wh).items()):
        dropped = landings.get(d, {}).get("landed", 0) - r.get("used", 0)
        rows.append((d, r["api"], r["html"], r["processed"], r["catalog_size"], r["history_added"], dropped))
    return spark.createDataFrame(rows, INCREMENTAL_SCHEMA)
