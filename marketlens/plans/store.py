"""A warehouse of Parquet tables: a versioned catalog, an append-only history, the calendar.

Parquet has no MERGE and a table cannot be overwritten while it is read, so every load writes
its catalog versions and its history rows into folders of its own run and then records all of
them in one write to a commit log. Readers use committed runs only, so a load that was stopped
at any point is never seen and can simply be repeated; a load that is undone is marked in the
log and disappears from view. History is partitioned by run and crawl_date, so a day's
anti-join reads only that day's partitions. File-system checks go through Hadoop's
FileSystem, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from marketlens import schemas
from marketlens.operators.catalog import evolve_catalog_schema, evolve_history_schema

COMMIT_SCHEMA = "table_name string, version bigint, version_date date, run string, committed_at timestamp_ntz, note string"
UNDONE = "undone"


def new_run() -> str:
    return uuid.uuid4().hex[:12]


class Warehouse:
    """Tables under one root folder (for example under spark.checkpoint.dir)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def commits_path(self) -> str:
        return self.path("_commits")

    def staging(self, label: str) -> str:
        return self.path(f"_staging/{label}-{uuid.uuid4().hex[:12]}")

    def exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    # -- commit log --------------------------------------------------------
    def commits(self) -> DataFrame:
        if not self.exists(self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def commit(self, entries: list[tuple]) -> None:
        """Records (table, version, date, run[, note]) entries in one write: readers see all of them or none."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(table, version, day, run, now, *(note or [None])) for table, version, day, run, *note in entries]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def committed(self, table_name: str) -> list:
        """The table's entries that were not undone, by version; there are a few for each day of crawling."""
        log = self.commits().filter(F.col("table_name").isin(table_name, UNDONE)).collect()
        undone = {(r["run"], r["version_date"]) for r in log if r["table_name"] == UNDONE}
        shown = [r for r in log if r["table_name"] == table_name and (r["run"], r["version_date"]) not in undone]
        return sorted(shown, key=lambda r: r["version"])

    def latest(self, table_name: str):
        """(version, version_date, run) of the newest committed version, or None."""
        shown = self.committed(table_name)
        return (shown[-1]["version"], shown[-1]["version_date"], shown[-1]["run"]) if shown else None

    def next_version(self) -> int:
        """The catalog version after all that were ever committed, undone ones included."""
        last = self.commits().filter(F.col("table_name") == "all_products").agg(F.max("version")).first()[0]
        return 0 if last is None else last + 1

    def has_table(self, table_name: str) -> bool:
        return self.latest(table_name) is not None

    # -- catalog -------------------------------------------------------------
    def catalog_version_path(self, version: int, run: str) -> str:
        return f"{self.path('all_products')}/version={version}/run={run}"

    def read_catalog(self, version=None) -> DataFrame:
        latest = self.latest("all_products") if version is None else version
        if latest is None:
            raise LookupError("the warehouse has no committed catalog version")
        v, _, run = latest
        return self.spark.read.schema(schemas.CATALOG).parquet(self.catalog_version_path(v, run))

    def write_catalog_versions(self, versions: DataFrame, dates: list[dt.date], run: str) -> list[tuple[int, dt.date, str]]:
        """Write one catalog version per date (one job, partitioned) and return their entries, still to be committed."""
        base = self.next_version()
        out = versions.withColumns(
            {"version": (F.col("version_index") - 1 + F.lit(base)).cast("bigint"), "run": F.lit(run)}
        )
        # Rebalance lets adaptive execution size the files per version: small versions are
        # coalesced, a large one is split across tasks.
        out.select(*schemas.CATALOG_COLUMNS, "version", "run").hint("rebalance", "version").write.mode(
            "append"
        ).partitionBy("version", "run").parquet(self.path("all_products"))
        return [(base + i, d, run) for i, d in enumerate(dates)]

    def read_written_versions(self, entries: list[tuple[int, dt.date, str]]) -> DataFrame:
        """The catalog rows of versions written by one call, with their version_date."""
        run = entries[0][2]
        base = entries[0][0]
        dates = F.array(*[F.lit(d) for _, d, _ in entries]).cast("array<date>")
        schema = StructType(list(schemas.CATALOG.fields)).add("version", LongType()).add("run", StringType())
        return (
            self.spark.read.schema(schema)
            .parquet(self.path("all_products"))
            .filter(F.col("run") == run)
            .withColumn("version_date", F.element_at(dates, (F.col("version") - F.lit(base) + 1).cast("int")))
        )

    def write_initial_catalog(self, catalog: DataFrame) -> None:
        run = new_run()
        evolve_catalog_schema(catalog).write.mode("append").parquet(self.catalog_version_path(0, run))
        self.commit([("all_products", 0, None, run)])

    # -- tables that only grow --------------------------------------------------
    def _write_run(self, name: str, rows: DataFrame, run: str, *by: str) -> None:
        out = rows.withColumn("load", F.lit(run))
        (out.hint("rebalance", *by) if by else out).write.mode("append").partitionBy("load", *by).parquet(self.path(name))

    def _read_runs(self, name: str, schema: StructType) -> DataFrame:
        """The rows of committed runs, or of single dates of them; the choice is made by folders alone."""
        shown = self.committed(name)
        whole = F.col("load").isin([r["run"] for r in shown if r["version_date"] is None])
        days = [f"{r['run']}/{r['version_date']}" for r in shown if r["version_date"] is not None]
        chosen = whole | F.concat_ws("/", "load", "crawl_date").isin(days) if days else whole
        stored = StructType(list(schema.fields)).add("load", StringType())
        return self.spark.read.schema(stored).parquet(self.path(name)).filter(chosen).select(*schema.fieldNames())

    # -- history -------------------------------------------------------------
    def read_history(self) -> DataFrame:
        return self._read_runs("price_history", schemas.PRICE_HISTORY)

    def write_history(self, rows: DataFrame, run: str) -> None:
        """Write history rows that readers see once their run and dates are committed."""
        self._write_run("price_history", rows.select(*schemas.HISTORY_COLUMNS), run, "crawl_date")

    def written_history(self, run: str) -> DataFrame:
        stored = StructType(list(schemas.PRICE_HISTORY.fields)).add("load", StringType())
        return self.spark.read.schema(stored).parquet(self.path("price_history")).filter(F.col("load") == run).drop("load")

    def append_history(self, rows: DataFrame) -> None:
        run = new_run()
        self.write_history(rows, run)
        self.commit([("price_history", 0, None, run)])

    def write_initial_history(self, history: DataFrame) -> None:
        self.append_history(evolve_history_schema(history))

    # -- sale calendar -------------------------------------------------------
    def read_periods(self) -> DataFrame:
        return self._read_runs("sale_periods", schemas.SALE_PERIODS)

    def append_periods(self, rows: DataFrame) -> None:
        run = new_run()
        self._write_run("sale_periods", rows.select(*schemas.SALE_PERIODS.fieldNames()), run)
        self.commit([("sale_periods", 0, None, run)])

    # -- staging -------------------------------------------------------------
    def stage(self, df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
        """Write an intermediate result and read it back, cutting its lineage."""
        path = self.staging(label)
        if partition_by:
            df.hint("rebalance", partition_by).write.mode("error").partitionBy(partition_by).parquet(path)
        else:
            df.write.mode("error").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def initialize(self, catalog: DataFrame, history: DataFrame, periods: DataFrame | None = None) -> None:
        """Migrate stored tables in: the first committed versions of catalog and history."""
        if not self.has_table("all_products"):
            self.write_initial_catalog(catalog)
        if not self.has_table("price_history"):
            self.write_initial_history(history)
        if periods is not None and not self.has_table("sale_periods"):
            self.append_periods(periods)


def input_fingerprint(spark: SparkSession, base_dir: str, names, extra: str = "") -> str:
    """A digest of the landed tables' files (path, size, modification time) and settings."""
    import hashlib

    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = [extra]
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{name}:absent")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:20]


class SharedWarehouses:
    """Completed warehouses keyed by an input fingerprint, for jobs that only read them.

    A build runs in its own attempt folder and is published by appending a completion
    marker; readers use the newest marked attempt, so a failed build is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, key: str) -> str:
        return f"{self.root}/{key}/_complete"

    def get_or_build(self, key: str, build) -> Warehouse:
        marker = self._marker(key)
        probe = Warehouse(self.spark, f"{self.root}/{key}")
        if probe.exists(marker):
            row = self.spark.read.parquet(marker).orderBy(F.col("at").desc()).first()
            if row is not None:
                return Warehouse(self.spark, f"{self.root}/{key}/{row['attempt']}")
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        wh = Warehouse(self.spark, f"{self.root}/{key}/{attempt}")
        build(wh)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(attempt, now)], "attempt string, at timestamp_ntz").write.mode("append").parquet(marker)
        return wh
