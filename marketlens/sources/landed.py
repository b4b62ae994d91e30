"""Landed page tables: declared-schema reads, envelope checks, counting landings, manifest.

A search page is (source, crawl_date, query, page). It may land several times (exact
copies, refetches hours later, late arrivals); the landing with the latest fetched_at
counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import schemas

API_SOURCE = "Tiki"
HTML_SOURCE = "Lazada"
DATED = ("crawl_plan", "api_pages", "listing_pages", "product_pages")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (never inferred)."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LandedTables:
    """Handles on the landed tables of one folder; each property is a lazy scan.

    With ``dates``, the plan and the pages are those of these crawl dates only. The filter sits at
    the scan, before any parsing.
    """

    spark: SparkSession
    base_dir: str
    dates: tuple | None = None

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.base_dir, name)
        return df.filter(F.col("crawl_date").isin(*self.dates)) if self.dates is not None and name in DATED else df

    @property
    def crawl_plan(self) -> DataFrame:
        return self.table("crawl_plan")

    @property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def product_pages(self) -> DataFrame:
        return self.table("product_pages")

    @property
    def catalog_legacy(self) -> DataFrame:
        return self.table("catalog_legacy")

    @property
    def price_archive(self) -> DataFrame:
        return self.table("price_archive")

    @property
    def shop_pool(self) -> DataFrame:
        return self.table("shop_pool")

    @property
    def sale_periods(self) -> DataFrame:
        return self.table("sale_periods")


# ---------------------------------------------------------------------------
# Envelope checks
# ---------------------------------------------------------------------------

_REQUIRED = {
    "api_pages": ("crawl_date", "query", "page", "status", "fetched_at"),
    "listing_pages": ("crawl_date", "query", "page", "url", "fetched_at"),
    "product_pages": ("fetch_id", "crawl_date", "product_url", "attempt", "status", "fetched_at"),
}


def quarantine_reason(table_name: str):
    """A Column naming why a landed row breaks the envelope, or NULL when it is fine."""
    reason = None
    for c in _REQUIRED[table_name]:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    position = "attempt" if table_name == "product_pages" else "page"
    reason = reason.when(F.col(position) < 1, F.lit(f"{position} below 1"))
    reason = reason.when(
        F.col("fetched_at") < F.col("crawl_date").cast("timestamp_ntz"), F.lit("fetched before crawl date")
    )
    return reason


def ingest_landed_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each landed page table into kept and quarantined rows.

    With out_dir, kept rows are written partitioned by crawl_date under
    out_dir/kept/<table> and quarantined rows, with their reason, under
    out_dir/quarantine/<table>. Returns one row of counts per table.
    """
    counts = []
    for name in ("api_pages", "listing_pages", "product_pages"):
        df = read_table(spark, base_dir, name).withColumn("_reason", quarantine_reason(name))
        if out_dir:
            kept = df.filter(F.col("_reason").isNull()).drop("_reason")
            bad = df.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
            kept.write.mode("overwrite").partitionBy("crawl_date").parquet(f"{out_dir}/kept/{name}")
            bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
            # Count what was written, not a second evaluation of the input.
            declared = spark.read.schema(schemas.LANDED[name]).parquet(f"{out_dir}/kept/{name}")
            quarantined = spark.read.schema("reason string").parquet(f"{out_dir}/quarantine/{name}")
            df = declared.select(F.lit(None).cast("string").alias("_reason")).unionByName(
                quarantined.select(F.col("reason").alias("_reason"))
            )
        counts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("_reason").isNull()).alias("rows_kept"),
                F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Counting landings
# ---------------------------------------------------------------------------

PAGE_KEY = ("source", "crawl_date", "query", "page")


def api_landings(api_pages: DataFrame) -> DataFrame:
    """API search pages in the common landing shape."""
    return api_pages.select(
        F.lit(API_SOURCE).alias("source"),
        "crawl_date",
        "query",
        "query_rank",
        "page",
        "fetched_at",
        "status",
        F.col("body").alias("content"),
    )


def html_landings(listing_pages: DataFrame) -> DataFrame:
    """HTML search pages in the common landing shape (status is NULL)."""
    return listing_pages.select(
        F.lit(HTML_SOURCE).alias("source"),
        "crawl_date",
        "query",
        "query_rank",
        "page",
        "fetched_at",
        F.lit(None).cast("int").alias("status"),
        F.col("html").alias("content"),
    )


def search_landings(api_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Both search-page tables as one: source, key, query_rank, fetched_at, status, content."""
    return api_landings(api_pages).unionByName(html_landings(listing_pages))


def counting_landings(landings: DataFrame, keep_content: bool = True) -> DataFrame:
    """One row per page: the landing with the latest fetched_at, plus the number of landings.

    Rows tied on fetched_at are exact copies, so the pick is unique. A window keyed by the
    page shuffles each landing once and sorts it once; an aggregate over a struct holding
    the page body would sort the bodies twice.
    """
    payload = ["query_rank", "fetched_at", "status"] + (["content"] if keep_content else [])
    page = Window.partitionBy(*PAGE_KEY)
    latest = page.orderBy(F.col("fetched_at").desc())
    return (
        landings.select(*PAGE_KEY, *payload)
        .withColumns({"_rn": F.row_number().over(latest), "landings": F.count(F.lit(1)).over(page)})
        .filter(F.col("_rn") == 1)
        .select(*PAGE_KEY, *payload, "landings")
    )


def dedupe_landed_pages(api_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """The counting landing of every search page of both sources and its landing count."""
    picked = counting_landings(search_landings(api_pages, listing_pages))
    return picked.select(
        "source", "crawl_date", "query", "query_rank", "page", "fetched_at", "status", "content", "landings"
    )


def distinct_plan(crawl_plan: DataFrame) -> DataFrame:
    """The crawl plan with exact repeats removed."""
    return crawl_plan.dropDuplicates()


def planned_pages(crawl_plan: DataFrame) -> DataFrame:
    """Every page the plan expects: (crawl_date, source, query, query_rank, page, max_products)."""
    return distinct_plan(crawl_plan).filter("pages >= 1").select(
        "crawl_date",
        "source",
        "query",
        "query_rank",
        "max_products",
        F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"),
    )


def page_manifest(crawl_plan: DataFrame, api_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Every planned page with how often it landed (0 if never)."""
    keys = ["source", "crawl_date", "query", "page"]
    landed = search_landings(api_pages, listing_pages).groupBy(*keys).agg(F.count(F.lit(1)).alias("landings"))
    return (
        planned_pages(crawl_plan)
        .join(landed, keys, "left")
        .select(
            "crawl_date",
            "source",
            "query",
            "query_rank",
            "page",
            F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
            (F.coalesce("landings", F.lit(0)) > 0).alias("landed"),
        )
    )


def cap_landed_pages(crawl_plan: DataFrame, landings: DataFrame, keep_content: bool = False) -> DataFrame:
    """Counting landings of pages 1..N per planned (crawl_date, source, query)."""
    plan = distinct_plan(crawl_plan).select(
        "crawl_date", "source", "query", F.col("pages").alias("_pages")
    ).dropDuplicates(["crawl_date", "source", "query"])
    picked = counting_landings(landings, keep_content=keep_content)
    kept = picked.join(plan, ["crawl_date", "source", "query"], "inner").filter(
        (F.col("page") >= 1) & (F.col("page") <= F.col("_pages"))
    )
    cols = ["source", "crawl_date", "query", "query_rank", "page", "fetched_at"]
    if keep_content:
        cols += ["status", "content"]
    return kept.select(*cols)


def records_of(records: DataFrame, landings: DataFrame) -> DataFrame:
    """The records that were read from the given landings.

    Records carry their landing's key and their place ``pos`` in the page. Pages are read where they lie and
    landings are chosen afterwards, so that only records are shuffled and never whole pages. A landing that is
    stored twice gives its records once.
    """
    # A landing may lack its time of fetching; its records lack it too. Text compares them and still lets one shuffle do for all.
    at = F.coalesce(F.col("fetched_at").cast("string"), F.lit("")).alias("_at")
    landing = ["crawl_date", "query", "page", "_at"]
    copies = Window.partitionBy(*landing, "pos").orderBy("pos")
    # A page gives tens of records, which Spark takes for smaller than the page and would broadcast, so both sides are merged.
    found = records.select("*", at).join(landings.select("crawl_date", "query", "page", at).hint("merge"), landing)
    return found.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").select(*[c for c in records.columns if c != "fetched_at"])


def cap_pages(
    crawl_plan: DataFrame, api_pages: DataFrame, listing_pages: DataFrame, keep_content: bool = False
) -> DataFrame:
    """Counting landings of pages 1..N for both sources."""
    return cap_landed_pages(crawl_plan, search_landings(api_pages, listing_pages), keep_content)
