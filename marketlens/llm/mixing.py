"""Mixes sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix by its weight, up to a number of passes over it. Whole passes
(epochs) come first. What is left of a target is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key divided by its quality weight, and the documents with the
smallest keys are taken until their words add up to the budget. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import GAP, count_words, partitions, table

LOWEST_WEIGHT = 0.25


def quality_weight(text: Column) -> Column:
    """From 0.25 to 1: the share of characters that are not markup or table symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\]"))
    return F.greatest(F.lit(LOWEST_WEIGHT), F.coalesce(1 - 4 * F.try_divide(symbols, F.length(text)), F.lit(1.0)))


def source_targets(sources: DataFrame, shares: tuple[float, ...], total: float, passes: float) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``.

    Sources take the ``shares`` in turn, in code point order with null last. The mix has ``total``
    times all words; a source never gives more than ``passes`` times its own, and what it can't give
    goes to the others by share. That fixed point needs no loop: sources fill up in the order of
    size over share, so running sums in this order give the level at which the rest settles.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = sources.withColumn("share", F.element_at(F.lit(list(map(float, shares))), (place % len(shares) + 1).cast("int")))
    ranked = ranked.withColumn("most", passes * F.col("source_size"))
    full_first = Window.orderBy(F.col("most") / F.col("share"), F.asc_nulls_last("source"))
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    room = total * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight = F.sum("share").over(full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", room / weight)
    fills_up = F.col("level") * F.col("share") >= F.col("most")
    settled = F.min(F.when(~fills_up, F.struct(F.col("most") / F.col("share"), F.col("level")))).over(whole)["level"]
    target = F.when(fills_up, F.col("most")).otherwise(F.col("share") * settled)
    return levels.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    shares: tuple[float, ...] = (3, 1, 2),
    total: float = 1.5,
    passes: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` over ``size`` is the number of times the document is used; one document per source, the
    one that reaches the budget, may be used in part, so that each source meets its target exactly.
    Null texts have size 0. Equal rows are drawn one by one, and reruns draw the same.
    """
    spark = docs.sparkSession
    text = F.col("text")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(2**53)
    drawn = docs.select(
        "doc_id", "source", count_words(text).alias("size"),
        (-F.log(chance) / quality_weight(text)).alias("key"), F.xxhash64("text").alias("tie"),
    )
    # Keys are cut into slices of about equal counts, whatever the weights: the mean of the keys'
    # distribution functions at a few weights rises from 0 to 1 nowhere much slower than any of them.
    levels = (0.25, 0.5, 0.75, 1.0)
    height = sum((1 - F.exp(-w * F.col("key")) for w in levels), F.lit(0.0)) / len(levels)
    rows = drawn.withColumn("slice", F.floor(height * 4 * partitions(spark))).checkpoint()

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), shares, total, passes)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    starts = starts.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source")).select(
        F.col("a.source").alias("of"), F.col("a.slice").alias("at"), "start", "source_size", "target"
    )
    ahead = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("start") - F.col("ahead")))
    return placed.select(
        "doc_id", "size", F.col("source_size").cast("long"), "target", (epochs * F.col("size") + part).cast("long").alias("taken")
    )


def apply_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself, in the columns of ``docs``: a document stands in it once per use.

    The last use of the document that reaches its source's budget holds only its first words.
    Rows that share a ``doc_id`` are mixed by their own texts' sizes.
    """
    uses = (
        mix(docs, **settings).filter("taken > 0").groupBy("doc_id", "size")
        .agg(F.sum("taken").alias("_taken"), F.count(F.lit(1)).alias("_rows"))
        .withColumnRenamed("doc_id", "_id").withColumnRenamed("size", "_size")
    )
    whole = docs.select(F.struct("*").alias("row"), count_words(F.col("text")).alias("_words"))
    numbered = whole.join(uses, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))
    taken = F.ceil(F.col("_taken") / F.col("_rows"))
    copies = numbered.withColumn("_left", F.explode(F.sequence(taken, F.lit(1), -F.col("_size"))))
    cut = F.col("_left") < F.col("_size")
    first = F.array_join(F.slice(F.split(F.ltrim(F.col("row.text")), GAP), 1, F.greatest(F.lit(1), F.col("_left")).cast("int")), " ")
    text = F.when(cut, first).otherwise(F.col("row.text"))
    return copies.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents: shares 3, 1, 2 in turn, 1.5 times all words, at most two passes a source."""
    return mix(table(spark, folder, "documents"))
