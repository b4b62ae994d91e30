"""Loading batches into the warehouse: the daily load and the backfill over all dates.

A batch is every listing of a crawl date from both sources, in arrival order. Loading
validates it (a bad batch writes nothing), collapses repeated keys, computes the catalog
as it stands after each load date in one pass, writes one catalog version per date,
appends each date's snapshot to the history, and reports per date.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.batch import collapse_duplicates, require_valid
from marketlens.operators.catalog import (
    catalog_by_date,
    groups_as_catalog_rows,
    insert_if_absent,
    load_date_list,
    absent_seeds,
    snapshot_candidates,
)
from marketlens.operators.enrich import DEFAULT_PARAMS, ImputeParams
from marketlens.operators.listings import batch_listings, loadable_rows
from marketlens.plans.store import Warehouse, new_run
from marketlens.sources.landed import API_SOURCE, HTML_SOURCE, LandedTables

DEFAULT_SEED = 42
LOADED = "loaded_date"  # the commit log's entries of loaded dates, with their summaries as notes
SUMMARY_SCHEMA = (
    "run_date date, api_rows bigint, html_rows bigint, processed bigint, catalog_size bigint, history_added bigint"
)


def run_time_at(hour: int = 0):
    """Run time of a date's load: that date at the given hour (no zone)."""

    def at(d: Column) -> Column:
        return (d.cast("timestamp_ntz") + F.make_interval(hours=F.lit(hour))).cast("timestamp_ntz")

    return at


def fixed_run_time(ts: dt.datetime):
    def at(_: Column) -> Column:
        return F.lit(ts).cast("timestamp_ntz")

    return at


def batch_rows(tables: LandedTables, seed: int, impute: bool = True, params: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    """loadable_rows of union_sources over every crawl date of the landed tables."""
    return loadable_rows(batch_listings(tables, seed, impute, params))


@dataclass
class LoadOutcome:
    summary: DataFrame
    dates: list
    versions: DataFrame | None
    added: DataFrame | None = None
    groups: DataFrame | None = None


def _summary_rows(spark: SparkSession, per_date: dict) -> DataFrame:
    rows = [
        (d, v["api"], v["html"], v["processed"], v["catalog_size"], v["history_added"])
        for d, v in sorted(per_date.items())
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def load_batches(wh: Warehouse, rows: DataFrame, run_time_of=run_time_at(), keep_added: bool = False, facts: dict | None = None) -> LoadOutcome:
    """Apply the batches of every date in `rows` to the warehouse, in date order.

    Catalog, history and summaries are committed in one write at the end, so a load that was stopped before has
    changed nothing and can be repeated. ``facts`` maps dates to further values for their summaries; its dates count as loaded
    even without rows.

    rows are loadable rows (crawl_date, seq, the 17 columns, imputed_fields); dates
    without rows load nothing. Raises BatchRejected, before writing, if any date fails.
    With keep_added the outcome holds the inserted history rows, at the price of a copy.
    """
    spark = wh.spark
    staged = wh.stage(rows, "batch")
    require_valid(staged)
    counts = {
        r["crawl_date"]: {"api": r["api"], "html": r["html"], "processed": r["processed"]}
        for r in staged.groupBy("crawl_date")
        .agg(
            F.count_if(F.col("source") == API_SOURCE).alias("api"),
            F.count_if(F.col("source") == HTML_SOURCE).alias("html"),
            F.count(F.lit(1)).alias("processed"),
        )
        .collect()
    }
    groups = wh.stage(collapse_duplicates(staged), "groups")
    group_rows = groups_as_catalog_rows(groups, run_time_of(F.col("crawl_date")))
    dates = load_date_list(group_rows)
    run, facts = new_run(), facts or {}
    entries, versions, added, sizes, history_added = [], None, None, {}, {}
    if dates:
        written = wh.write_catalog_versions(catalog_by_date(wh.read_catalog(), group_rows, dates), dates, run)
        versions = wh.read_written_versions(written)
        sizes = {r["version_date"]: r["count"] for r in versions.groupBy("version_date").count().collect()}
        history = wh.read_history().filter(F.col("crawl_date").isin(dates))
        added = insert_if_absent(snapshot_candidates(versions, run_time_of), history)
        if keep_added:
            added = wh.stage(added, "history-added")
        wh.write_history(added, run)
        history_added = {r["crawl_date"]: r["count"] for r in wh.written_history(run).groupBy("crawl_date").count().collect()}
        entries = [("all_products", *entry) for entry in written] + [("price_history", 0, d, run) for d in dates]
    nothing = {"api": 0, "html": 0, "processed": 0}
    per_date = {
        d: {**counts.get(d, nothing), "catalog_size": sizes.get(d, 0), "history_added": history_added.get(d, 0)} for d in {*dates, *facts}
    }
    if per_date:
        wh.commit(entries + [(LOADED, 0, d, run, json.dumps(row | facts.get(d, {}))) for d, row in per_date.items()])
    return LoadOutcome(_summary_rows(spark, {d: per_date[d] for d in dates}), dates, versions, added if keep_added else None, groups)


def prepare_warehouse(wh: Warehouse, tables: LandedTables, run_ts: dt.datetime | None = None) -> None:
    """Create and migrate the stored tables, and seed the sale calendar."""
    wh.initialize(tables.catalog_legacy, tables.price_archive, tables.sale_periods)
    seed_periods(wh, run_ts)


def seed_periods(wh: Warehouse, run_ts: dt.datetime | None = None) -> None:
    """Append the standard sale periods whose exact name is not stored yet."""
    ts = run_ts or dt.datetime(2025, 1, 1)
    added = absent_seeds(wh.spark, wh.read_periods(), ts)
    if not added.isEmpty():
        wh.append_periods(added)


def daily_load(
    wh: Warehouse,
    tables: LandedTables,
    run_date: dt.date,
    seed: int = DEFAULT_SEED,
    run_ts: dt.datetime | None = None,
    params: ImputeParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Load one run date's batch into the catalog and history; one summary row.

    An empty batch writes nothing and reports zeros. Rerunning a date adds no history.
    """
    return daily_load_outcome(wh, tables, run_date, seed, run_ts, params).summary


def daily_load_outcome(
    wh: Warehouse,
    tables: LandedTables,
    run_date: dt.date,
    seed: int = DEFAULT_SEED,
    run_ts: dt.datetime | None = None,
    params: ImputeParams = DEFAULT_PARAMS,
    keep_added: bool = False,
) -> LoadOutcome:
    """daily_load with its written catalog versions and, with keep_added, the inserted history rows."""
    prepare_warehouse(wh, tables, run_ts)
    rows = batch_rows(replace(tables, dates=(run_date,)), seed, True, params)
    ts_of = fixed_run_time(run_ts) if run_ts else run_time_at()
    outcome = load_batches(wh, rows, ts_of, keep_added)
    if not outcome.dates:
        outcome.summary = wh.spark.createDataFrame([(run_date, 0, 0, 0, 0, 0)], SUMMARY_SCHEMA)
    return outcome


@dataclass
class Backfill:
    warehouse: Warehouse
    summary: DataFrame
    plan_dates: list
    dates: list
    initial_catalog: DataFrame
    groups: DataFrame | None

    def catalog(self) -> DataFrame:
        return self.warehouse.read_catalog()

    def history(self) -> DataFrame:
        return self.warehouse.read_history()


def backfill(wh: Warehouse, tables: LandedTables, seed: int = DEFAULT_SEED, params: ImputeParams = DEFAULT_PARAMS) -> Backfill:
    """Apply every crawl date's batch, ascending, to the migrated legacy catalog and archive."""
    prepare_warehouse(wh, tables)
    initial = wh.read_catalog()
    outcome = load_batches(wh, batch_rows(tables, seed, True, params), run_time_at())
    plan_dates = sorted(r["crawl_date"] for r in tables.crawl_plan.select("crawl_date").distinct().collect())
    return Backfill(wh, outcome.summary, plan_dates, outcome.dates, initial, outcome.groups)


def run_summary(bf: Backfill) -> DataFrame:
    """One row per plan date; a date with an empty batch reports zeros."""
    spark = bf.warehouse.spark
    plan = spark.createDataFrame([(d,) for d in bf.plan_dates], "run_date date")
    zero = F.lit(0).cast("bigint")
    return plan.join(bf.summary, "run_date", "left").select(
        "run_date",
        *[F.coalesce(c, zero).alias(c) for c in ("api_rows", "html_rows", "processed", "catalog_size", "history_added")],
    )


def catalog_count(bf: Backfill) -> DataFrame:
    """Catalog size after each plan date; an empty date carries the previous size."""
    sizes = {r["run_date"]: r["catalog_size"] for r in bf.summary.collect()}
    out, last = [], bf.initial_catalog.count()
    for d in bf.plan_dates:
        last = sizes.get(d, last)
        out.append((d, last))
    return bf.warehouse.spark.createDataFrame(out, "crawl_date date, products bigint")


def new_and_unseen(bf: Backfill) -> DataFrame:
    """Per load date: groups new to the catalog, keys seen again, catalog rows not seen.

    A keyed group is new when its key had no earlier appearance (stored or batch);
    NULL-source groups are always new.
    """
    spark = bf.warehouse.spark
    if bf.groups is None or not bf.dates:
        return spark.createDataFrame([], "crawl_date date, new bigint, seen_again bigint, not_seen bigint")
    stored = bf.initial_catalog.filter(F.col("source").isNotNull()).select(
        "name", "source", F.lit(None).cast("date").alias("crawl_date")
    )
    keyed = bf.groups.filter(F.col("source").isNotNull()).select("name", "source", "crawl_date")
    w = Window.partitionBy("name", "source").orderBy(F.col("crawl_date").asc_nulls_first())
    firsts = stored.unionByName(keyed).withColumn("_first", F.row_number().over(w) == 1).filter(F.col("crawl_date").isNotNull())
    per_day = firsts.groupBy("crawl_date").agg(
        F.count_if(F.col("_first")).alias("_new_keyed"), F.count_if(~F.col("_first")).alias("seen_again")
    )
    null_new = bf.groups.filter(F.col("source").isNull()).groupBy("crawl_date").agg(F.count(F.lit(1)).alias("_new_null"))
    sizes = {r["run_date"]: r["catalog_size"] for r in bf.summary.collect()}
    before, prev = [], bf.initial_catalog.count()
    for d in bf.dates:
        before.append((d, prev))
        prev = sizes.get(d, prev)
    size_df = spark.createDataFrame(before, "crawl_date date, _before bigint")
    zero = F.lit(0).cast("bigint")
    return (
        size_df.join(per_day, "crawl_date", "left")
        .join(null_new, "crawl_date", "left")
        .select(
            "crawl_date",
            (F.coalesce("_new_keyed", zero) + F.coalesce("_new_null", zero)).cast("bigint").alias("new"),
            F.coalesce("seen_again", zero).cast("bigint").alias("seen_again"),
            (F.col("_before") - F.coalesce("seen_again", zero)).cast("bigint").alias("not_seen"),
        )
    )


def empty_batch_gate(tables: LandedTables) -> DataFrame:
    """Per plan date: rows each source yields, planned terms yielding none, and whether to load."""
    from marketlens.operators.listings import clean_listings

    rows = clean_listings(tables).groupBy("crawl_date", "source", "query").agg(F.count(F.lit(1)).alias("_n"))
    plan = tables.crawl_plan.select("crawl_date", "source", "query").distinct()
    per_term = plan.join(rows, ["crawl_date", "source", "query"], "full_outer")
    zero = F.lit(0).cast("bigint")
    g = per_term.groupBy("crawl_date").agg(
        F.coalesce(F.sum(F.when(F.col("source") == API_SOURCE, F.col("_n"))), zero).cast("bigint").alias("api_rows"),
        F.coalesce(F.sum(F.when(F.col("source") == HTML_SOURCE, F.col("_n"))), zero).cast("bigint").alias("html_rows"),
        F.count_if(F.col("_n").isNull()).alias("terms_empty"),
    )
    dates = tables.crawl_plan.select("crawl_date").distinct()
    return dates.join(g, "crawl_date", "left").select(
        "crawl_date",
        F.coalesce("api_rows", zero).alias("api_rows"),
        F.coalesce("html_rows", zero).alias("html_rows"),
        F.coalesce("terms_empty", zero).alias("terms_empty"),
        ((F.coalesce("api_rows", zero) + F.coalesce("html_rows", zero)) > 0).alias("load"),
    )
