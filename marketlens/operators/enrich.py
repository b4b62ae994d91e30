"""Gap filling and derived metrics for clean listings, in a fixed order.

Estimates are repeatable: each uses a named draw hashed from (seed, draw, source, name),
so results do not depend on partitioning, and every filled column is named in
`imputed_fields`. Derived metrics (star split, discount, monthly revenue) always apply.
Arithmetic is in doubles in the written order, truncating toward zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.draws import draw
from marketlens.sources.landed import API_SOURCE

# Step order; every fill flag is recorded under the column name it fills.
FILL_ORDER = (
    "sold_count",
    "review_count",
    "review_score",
    "original_price",
    "shipping_fee_est",
    "shop_name",
    "shop_location",
    "stock_status",
)

IN_STOCK, LOW_STOCK, OUT_OF_STOCK = "Còn hàng", "Sắp hết hàng", "Hết hàng"


@dataclass(frozen=True)
class ImputeParams:
    """Ranges and pools of the estimates."""

    sold_low: tuple[int, int] = (50, 200)
    sold_high: tuple[int, int] = (500, 5000)
    review_ratio: tuple[float, float] = (0.05, 0.10)
    review_small: int = 10
    score_range: tuple[float, float] = (3.5, 5.0)
    list_ratio: tuple[float, float] = (1.1, 1.4)
    api_free_share: float = 0.7
    api_fees: tuple[int, ...] = (12000, 15000)
    other_free_share: float = 0.2
    other_fees: tuple[int, ...] = (25000, 32000, 45000)
    busy_sold: int = 1000
    busy_stock: tuple[str, ...] = (LOW_STOCK, OUT_OF_STOCK, IN_STOCK)


DEFAULT_PARAMS = ImputeParams()


def _u(seed: int, name: str) -> Column:
    return draw(seed, name, F.col("source"), F.col("name"))


def _flag(name: str) -> str:
    return f"_filled_{name}"


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == 0)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def impute_sold(df: DataFrame, seed: int, p: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    lo1, hi1 = p.sold_low
    lo2, hi2 = p.sold_high
    low = _u(seed, "sold_band") < 0.5
    lo = F.when(low, F.lit(lo1)).otherwise(F.lit(lo2))
    span = F.when(low, F.lit(hi1 - lo1 + 1)).otherwise(F.lit(hi2 - lo2 + 1))
    value = (lo + F.floor(_u(seed, "sold_value") * span)).cast("bigint")
    cond = _missing("sold_count")
    return df.withColumns({_flag("sold_count"): cond, "sold_count": F.when(cond, value).otherwise(F.col("sold_count"))})


def impute_review_count(df: DataFrame, seed: int, p: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    a, b = p.review_ratio
    ratio = F.lit(a) + F.lit(b - a) * _u(seed, "review_ratio")
    r = (F.col("sold_count").cast("double") * ratio).cast("bigint")
    small = (F.lit(1) + F.floor(F.lit(float(p.review_small)) * _u(seed, "review_small"))).cast("bigint")
    value = F.when(r == 0, small).otherwise(r)
    cond = _missing("review_count")
    return df.withColumns(
        {_flag("review_count"): cond, "review_count": F.when(cond, value).otherwise(F.col("review_count"))}
    )


def impute_review_score(df: DataFrame, seed: int, p: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    lo, hi = p.score_range
    value = F.round(F.lit(lo) + F.lit(hi - lo) * _u(seed, "score"), 1)
    cond = _missing("review_score")
    return df.withColumns(
        {_flag("review_score"): cond, "review_score": F.when(cond, value).otherwise(F.col("review_score"))}
    )


def rating_split(df: DataFrame) -> DataFrame:
    """Heuristic five-star and one-star counts from score and count (always overwritten)."""
    n = F.col("review_count").cast("double")
    high = F.col("review_score") >= 4.5
    five = F.when(high, n * F.lit(0.9)).otherwise(n * F.lit(0.5))
    one = F.when(high, n * F.lit(0.02)).otherwise(n * F.lit(0.3))
    return df.withColumns({"rating_count_5s": five.cast("bigint"), "rating_count_1s": one.cast("bigint")})


def impute_list_price(df: DataFrame, seed: int, p: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    a, b = p.list_ratio
    ratio = F.lit(a) + F.lit(round(b - a, 9)) * _u(seed, "list_ratio")
    raw = (F.col("price").cast("double") * ratio).try_cast("bigint")
    value = (F.floor(raw / F.lit(1000.0)) * F.lit(1000)).cast("bigint")
    cond = F.coalesce(
        F.col("original_price").isNull() | (F.col("original_price") == 0) | (F.col("original_price") <= F.col("price")),
        F.lit(False),
    )
    return df.withColumns(
        {_flag("original_price"): cond, "original_price": F.when(cond, value).otherwise(F.col("original_price"))}
    )


def discount_rate(df: DataFrame) -> DataFrame:
    """trunc(((list - price) / list) * 100); NULL when the list price is NULL or 0."""
    op = F.col("original_price").cast("double")
    pct = ((op - F.col("price").cast("double")) / op) * F.lit(100.0)
    return df.withColumn(
        "discount_rate", F.when(F.col("original_price").isNull() | (F.col("original_price") == 0), None).otherwise(pct.try_cast("int"))
    )


def _pick(options: tuple, u: Column, cast: str) -> Column:
    index = F.floor(F.lit(float(len(options))) * u).cast("int") + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), index).cast(cast)


def impute_shipping(df: DataFrame, seed: int, p: ImputeParams = DEFAULT_PARAMS, api_source: str = API_SOURCE) -> DataFrame:
    free = _u(seed, "ship_free")
    fee = _u(seed, "ship_fee")
    api = F.col("source") == api_source
    value = F.when(
        api, F.when(free < p.api_free_share, F.lit(0).cast("bigint")).otherwise(_pick(p.api_fees, fee, "bigint"))
    ).otherwise(F.when(free < p.other_free_share, F.lit(0).cast("bigint")).otherwise(_pick(p.other_fees, fee, "bigint")))
    cond = F.col("shipping_fee_est").isNull()
    return df.withColumns(
        {_flag("shipping_fee_est"): cond, "shipping_fee_est": F.when(cond, value).otherwise(F.col("shipping_fee_est"))}
    )


def impute_shop(df: DataFrame, seed: int, shop_pool: DataFrame) -> DataFrame:
    """A listing without a shop takes pool slot floor(k * u) of its source; an observed
    location stays."""
    pool = shop_pool.filter(F.col("source").isNotNull()).dropDuplicates(["source", "slot"])
    sizes = pool.groupBy("source").agg(F.count(F.lit(1)).alias("_k"))
    pick = pool.select(
        "source", F.col("slot").alias("_slot"), F.col("shop_name").alias("_pool_name"),
        F.col("shop_location").alias("_pool_location"),
    )
    with_k = df.join(sizes, "source", "left").withColumn(
        "_slot", F.floor(F.col("_k") * _u(seed, "shop_slot")).cast("int")
    )
    joined = with_k.join(pick, ["source", "_slot"], "left")
    need = _blank("shop_name") & F.col("_pool_name").isNotNull()
    loc_need = need & _blank("shop_location")
    return joined.withColumns(
        {
            _flag("shop_name"): need,
            _flag("shop_location"): loc_need,
            "shop_name": F.when(need, F.col("_pool_name")).otherwise(F.col("shop_name")),
            "shop_location": F.when(loc_need, F.col("_pool_location")).otherwise(F.col("shop_location")),
        }
    ).drop("_k", "_slot", "_pool_name", "_pool_location")


def impute_stock(df: DataFrame, seed: int, p: ImputeParams = DEFAULT_PARAMS) -> DataFrame:
    busy = F.col("sold_count") > p.busy_sold
    value = F.when(busy, _pick(p.busy_stock, _u(seed, "stock"), "string")).otherwise(F.lit(IN_STOCK))
    cond = _blank("stock_status")
    return df.withColumns(
        {_flag("stock_status"): cond, "stock_status": F.when(cond, value).otherwise(F.col("stock_status"))}
    )


def monthly_revenue(df: DataFrame) -> DataFrame:
    """trunc(price * (sold_count * 0.05)): five percent of lifetime units in a month."""
    value = F.col("price").cast("double") * (F.col("sold_count").cast("double") * F.lit(0.05))
    return df.withColumn("est_monthly_revenue", value.try_cast("bigint"))


STEPS = (
    "impute_sold",
    "impute_review_count",
    "impute_review_score",
    "rating_split",
    "impute_list_price",
    "discount_rate",
    "impute_shipping",
    "impute_shop",
    "impute_stock",
    "monthly_revenue",
)
DERIVED = ("rating_split", "discount_rate", "monthly_revenue")


def _run_step(df: DataFrame, step: str, seed: int, shop_pool: DataFrame, p: ImputeParams) -> DataFrame:
    if step == "impute_sold":
        return impute_sold(df, seed, p)
    if step == "impute_review_count":
        return impute_review_count(df, seed, p)
    if step == "impute_review_score":
        return impute_review_score(df, seed, p)
    if step == "rating_split":
        return rating_split(df)
    if step == "impute_list_price":
        return impute_list_price(df, seed, p)
    if step == "discount_rate":
        return discount_rate(df)
    if step == "impute_shipping":
        return impute_shipping(df, seed, p)
    if step == "impute_shop":
        return impute_shop(df, seed, shop_pool)
    if step == "impute_stock":
        return impute_stock(df, seed, p)
    if step == "monthly_revenue":
        return monthly_revenue(df)
    raise ValueError(f"unknown enrichment step {step}")


def enrich_until(
    df: DataFrame,
    shop_pool: DataFrame,
    seed: int,
    last_step: str | None = None,
    impute: bool = True,
    params: ImputeParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run the steps in order up to and including last_step, keeping the fill flags."""
    for step in STEPS:
        if impute or step in DERIVED:
            df = _run_step(df, step, seed, shop_pool, params)
        if step == last_step:
            break
    return df


def flags_to_array(df: DataFrame) -> DataFrame:
    """Fold the fill flags into imputed_fields (in step order) and drop them."""
    present = [c for c in FILL_ORDER if _flag(c) in df.columns]
    arr = F.filter(
        F.array(*[F.when(F.coalesce(F.col(_flag(c)), F.lit(False)), F.lit(c)) for c in present]) if present
        else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("imputed_fields", arr.cast("array<string>")).drop(*[_flag(c) for c in present])


def enrich_listings(
    df: DataFrame, shop_pool: DataFrame, seed: int, impute: bool = True, params: ImputeParams = DEFAULT_PARAMS
) -> DataFrame:
    """All steps in order; adds rating_count_1s/5s, est_monthly_revenue and imputed_fields."""
    return flags_to_array(enrich_until(df, shop_pool, seed, None, impute, params))
