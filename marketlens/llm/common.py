"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, by which work on hot groups is divided."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def neighbours(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each two array elements that follow each other."""
    pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, pairs), F.slice(items, 2, pairs), join)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def numbered(rows: DataFrame, keys: list[str], order: list[str], to: str, salts: int) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in an order that reruns repeat.

    A key may hold any share of all rows: its rows are dealt into ``salts`` parts by a hash of the
    ``order`` columns, the parts' counts are added up, and rows are ranked within their part only.
    ``keys`` must not be null, and ``rows`` should be stored, since they are read twice.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(salts)))
    counts = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, [*keys, "_part"])
        .withColumn(to, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_part", "_start", "_place")
    )
