"""The current-product catalog and the daily price history as DataFrame functions.

An upsert on (name, source) keeps some columns from a product's first appearance and
refreshes the others from its latest, with NULL overwriting; nothing is deleted. Applied
over many days in date order this is, per key, "kept columns from the first occurrence,
refreshed columns from the last occurrence up to that day" - which needs no sequential
loop: one shuffle by key computes the catalog as it stood after every load date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.batch import KEPT, KEPT_FLAGS, REFRESHED, REFRESHED_FLAGS, merge_flags

# Columns added to the seven-column legacy catalog, with their defaults.
CATALOG_ADDED = (
    ("review_count", "int", 0),
    ("review_score", "decimal(3,2)", 0),
    ("category", "string", None),
    ("original_price", "int", None),
    ("discount_rate", "int", None),
    ("shop_name", "string", None),
    ("shop_location", "string", None),
    ("shipping_fee_est", "int", None),
    ("stock_status", "string", None),
    ("rating_count_1s", "int", 0),
    ("rating_count_5s", "int", 0),
    ("est_monthly_revenue", "bigint", None),
)
HISTORY_ADDED = (
    ("est_monthly_revenue", "bigint", None),
    ("review_count", "int", 0),
    ("review_score", "decimal(3,2)", 0),
    ("brand", "string", None),
    ("category", "string", None),
)
STORED_TYPES = {f.name: f.dataType.simpleString() for f in schemas.CATALOG.fields}

_SIGN_BIT = -9223372036854775808


def _add_missing(df: DataFrame, added) -> DataFrame:
    adds = {n: F.lit(v).cast(t) for n, t, v in added if n not in df.columns}
    return df.withColumns(adds) if adds else df


def evolve_catalog_schema(catalog: DataFrame) -> DataFrame:
    """Bring a catalog to the current schema, adding only the columns it lacks."""
    df = _add_missing(catalog, CATALOG_ADDED)
    if "imputed_fields" not in df.columns:
        df = df.withColumn("imputed_fields", F.array().cast("array<string>"))
    return df.select(*schemas.CATALOG_COLUMNS)


def evolve_history_schema(history: DataFrame) -> DataFrame:
    """Bring a price history to the current schema, adding only the columns it lacks."""
    return _add_missing(history, HISTORY_ADDED).select(*schemas.HISTORY_COLUMNS)


def product_id(name: Column, source: Column) -> Column:
    """A stable 64-bit id of a product key: xxhash64 with the sign bit set.

    It depends only on the key, so it is equal in every run and on every cluster; the set
    sign bit keeps it apart from the positive serial ids of stored rows.
    """
    return F.xxhash64(name, source).bitwiseOR(F.lit(_SIGN_BIT))


def history_row_id(name: Column, source: Column, crawl_date: Column) -> Column:
    return F.xxhash64(name, source, crawl_date).bitwiseOR(F.lit(_SIGN_BIT))


def stamp_keys(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """(name, source, id) per non-NULL-source key; stored keys keep their stored id.

    New ids are hashes of the key. Should two keys ever get the same id, the job fails and names it.
    """
    k = keys.filter(F.col("source").isNotNull()).select("name", "source").dropDuplicates()
    stored = catalog.filter(F.col("source").isNotNull()).select("name", "source", F.col("id").alias("_stored"))
    stamped = k.join(stored, ["name", "source"], "left").select(
        "name", "source", F.coalesce("_stored", product_id(F.col("name"), F.col("source"))).alias("id")
    )
    return stamped.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("id"))).select("name", "source", _unique_id().alias("id"))


def _unique_id() -> Column:
    shared = F.raise_error(F.concat(F.lit("several products have the id "), F.col("id").cast("string"))).cast("bigint")
    return F.when(F.col("_n") > 1, shared).otherwise(F.col("id"))


def groups_as_catalog_rows(groups: DataFrame, run_ts: Column) -> DataFrame:
    """Collapsed groups in the stored catalog types, with crawled_at = run time."""
    null_src = F.col("source").isNull()
    new_id = F.when(
        null_src,
        F.xxhash64(F.col("name"), F.col("crawl_date"), F.col("first_seq")).bitwiseOR(F.lit(_SIGN_BIT)),
    ).otherwise(product_id(F.col("name"), F.col("source")))
    cols = {"id": new_id, "crawled_at": run_ts}
    out = []
    for f in schemas.CATALOG.fields:
        if f.name in cols:
            out.append(cols[f.name].cast(f.dataType).alias(f.name))
        elif f.name == "review_score":
            out.append(F.round(F.col("review_score"), 2).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return groups.select("crawl_date", *out)


def _kept_struct() -> Column:
    return F.struct(
        F.col("id"), *[F.col(c) for c in KEPT],
        F.filter(F.coalesce(F.col("imputed_fields"), F.array().cast("array<string>")),
                 lambda x: F.array_contains(F.array(*[F.lit(k) for k in KEPT_FLAGS]), x)).alias("kflags"),
    ).alias("_k")


def _refreshed_struct() -> Column:
    return F.struct(
        *[F.col(c) for c in REFRESHED], F.col("crawled_at"),
        F.filter(F.coalesce(F.col("imputed_fields"), F.array().cast("array<string>")),
                 lambda x: F.array_contains(F.array(*[F.lit(k) for k in REFRESHED_FLAGS]), x)).alias("rflags"),
    ).alias("_r")


def _catalog_from_structs(k: str = "_k", r: str = "_r") -> list:
    cols = []
    for c in schemas.CATALOG_COLUMNS:
        if c in ("name", "source"):
            cols.append(F.col(c))
        elif c == "imputed_fields":
            cols.append(merge_flags(F.col(f"{k}.kflags"), F.col(f"{r}.rflags")).alias(c))
        elif c == "id" or c in KEPT:
            cols.append(F.col(f"{k}.{c}").alias(c))
        else:
            cols.append(F.col(f"{r}.{c}").alias(c))
    return cols


def occurrences(catalog: DataFrame, group_rows: DataFrame) -> DataFrame:
    """Every appearance of a keyed product: the stored row first, then each day's group."""
    stored = catalog.filter(F.col("source").isNotNull()).select(
        "name", "source", F.lit(0).alias("_o_rank"), F.lit(None).cast("date").alias("_o_date"),
        _kept_struct(), _refreshed_struct(),
    )
    batch = group_rows.filter(F.col("source").isNotNull()).select(
        "name", "source", F.lit(1).alias("_o_rank"), F.col("crawl_date").alias("_o_date"),
        _kept_struct(), _refreshed_struct(),
    )
    return stored.unionByName(batch)


def match_catalog(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Catalog keys against a day's group keys; a NULL source never matches."""
    c = catalog.select("name", "source", F.lit(True).alias("in_catalog"), F.monotonically_increasing_id().alias("_c"))
    g = groups.select("name", "source", F.lit(True).alias("in_batch"), F.col("first_seq").alias("_g"))
    joined = c.join(g, (c["name"] == g["name"]) & (c["source"] == g["source"]), "full_outer")
    return joined.select(
        F.coalesce(c["name"], g["name"]).alias("name"),
        F.when(c["_c"].isNotNull(), c["source"]).otherwise(g["source"]).alias("source"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("in_batch", F.lit(False)).alias("in_batch"),
    )


def load_date_list(group_rows: DataFrame) -> list[dt.date]:
    """The sorted distinct load dates: one value per day of crawling."""
    return sorted(r["crawl_date"] for r in group_rows.select("crawl_date").distinct().collect())


def _date_array(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates]).cast("array<date>")


def _date_index(spark, dates: list[dt.date]) -> DataFrame:
    """(date, 1-based position) of the load dates: a calendar-sized, checked dimension."""
    return F.broadcast(spark.createDataFrame([(d, i + 1) for i, d in enumerate(dates)], "_d date, _idx int"))


def catalog_by_date(catalog: DataFrame, group_rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The whole catalog as it stood after each load date: (version_date, version_index,
    catalog columns).

    Each occurrence is valid from its load date until the key's next occurrence; it is
    expanded only over the load dates in that interval (found by a broadcast lookup of the
    date's position), so the work is proportional to the output.
    """
    n = len(dates)
    if n == 0:
        return catalog.limit(0).select(
            F.lit(None).cast("date").alias("version_date"), F.lit(None).cast("int").alias("version_index"),
            *schemas.CATALOG_COLUMNS,
        )
    spark = catalog.sparkSession
    arr = _date_array(dates)
    index = _date_index(spark, dates)
    w = Window.partitionBy("name", "source").orderBy("_o_rank", "_o_date")
    occ = occurrences(catalog, group_rows).join(index, F.col("_o_date") == F.col("_d"), "left")
    occ = occ.withColumn("_from", F.when(F.col("_o_rank") == 0, F.lit(1)).otherwise(F.col("_idx")))
    occ = occ.withColumns(
        {
            "_to": F.coalesce(F.lead("_from").over(w) - 1, F.lit(n)),
            "_k": F.first("_k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    span = F.when(F.col("_to") >= F.col("_from"), F.sequence("_from", "_to")).otherwise(F.array().cast("array<int>"))
    keyed = occ.select("*", F.explode(span).alias("_i")).select(
        F.element_at(arr, F.col("_i")).alias("version_date"), F.col("_i").alias("version_index"),
        *_catalog_from_structs(),
    )
    null_stored = catalog.filter(F.col("source").isNull()).select(
        F.posexplode(arr).alias("_p", "version_date"), *schemas.CATALOG_COLUMNS
    ).select("version_date", (F.col("_p") + 1).cast("int").alias("version_index"), *schemas.CATALOG_COLUMNS)
    null_new = (
        group_rows.filter(F.col("source").isNull())
        .join(index, F.col("crawl_date") == F.col("_d"))
        .select(F.explode(F.sequence("_idx", F.lit(n))).alias("_i"), *schemas.CATALOG_COLUMNS)
        .select(F.element_at(arr, F.col("_i")).alias("version_date"), F.col("_i").alias("version_index"),
                *schemas.CATALOG_COLUMNS)
    )
    return keyed.unionByName(null_stored).unionByName(null_new)


def snapshot_candidates(versions: DataFrame, run_ts_of) -> DataFrame:
    """History rows for every keyed product of every version (delisted ones included)."""
    return versions.filter(F.col("source").isNotNull()).select(
        history_row_id(F.col("name"), F.col("source"), F.col("version_date")).alias("id"),
        "name", "source", "price", "sold_count",
        F.col("version_date").alias("crawl_date"),
        run_ts_of(F.col("version_date")).cast("timestamp_ntz").alias("created_at"),
        "est_monthly_revenue", "review_count", "review_score", "brand", "category",
    )


def insert_if_absent(candidates: DataFrame, history: DataFrame, keys=("name", "source", "crawl_date")) -> DataFrame:
    """Candidates whose key is not stored yet; stored rows never change."""
    stored = history.select(*keys).filter(F.col("source").isNotNull())
    return candidates.join(stored, list(keys), "left_anti")


# Seeded sale periods: (period_name, start_date, end_date, period_type, description).
STANDARD_PERIODS = (
    ("Tết Nguyên Đán 2025", "2025-01-20", "2025-02-10", "Tet", "Tết Nguyên Đán"),
    ("Black Friday 2025", "2025-11-24", "2025-11-30", "BlackFriday", "Black Friday"),
    ("Normal Period Q1 2025", "2025-01-01", "2025-01-19", "Normal", "Thời gian bình thường"),
)


def seed_rows(spark, run_ts: dt.datetime, seeds=STANDARD_PERIODS) -> DataFrame:
    rows = [(n, dt.date.fromisoformat(s), dt.date.fromisoformat(e), t, d) for n, s, e, t, d in seeds]
    df = spark.createDataFrame(rows, "period_name string, start_date date, end_date date, period_type string, description string")
    return df.select(
        F.xxhash64("period_name").bitwiseOR(F.lit(_SIGN_BIT)).alias("id"),
        "period_name", "start_date", "end_date", "period_type", "description",
        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"),
    )


def absent_seeds(spark, periods: DataFrame, run_ts: dt.datetime, seeds=STANDARD_PERIODS) -> DataFrame:
    """Seeds whose exact period_name is not stored yet."""
    return seed_rows(spark, run_ts, seeds).join(periods.select("period_name"), "period_name", "left_anti").select(
        *schemas.SALE_PERIODS.fieldNames()
    )


def seed_sale_periods(spark, periods: DataFrame, run_ts: dt.datetime, seeds=STANDARD_PERIODS) -> DataFrame:
    """Every period after adding the absent seeds; stored rows pass unchanged."""
    return periods.select(*schemas.SALE_PERIODS.fieldNames()).unionByName(absent_seeds(spark, periods, run_ts, seeds))
