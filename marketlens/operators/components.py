"""Connected components of links between rows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in the links ``a`` - ``b``.

    Ids may be of any type that has an order. In each round ids are ranked at random, every id moves to the first
    ranked one within two links of it, and links are drawn anew between the places reached. A constant share of
    what is still linked disappears in a round, even of long chains with ids in order. Minima combine before they
    are shuffled, so an id may have any number of links.
    """
    spark, steps, rounds = links.sparkSession, count(), count()
    work = new_work_dir(spark, "components")

    def stored(rows: DataFrame) -> DataFrame:
        """Checkpoints would pass on their estimated sizes, which every join of every round multiplies."""
        path = f"{work}/{next(steps)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    left = stored(links.select("a", "b").filter("a <> b").distinct())
    places = left.select(F.col("a").alias("id")).union(left.select("b")).distinct().withColumn("component", F.col("id"))
    while not left.isEmpty():
        salt = F.lit(next(rounds))
        both = left.union(left.select("b", "a"))
        own, other = (F.struct(F.xxhash64(salt, x), F.col(x).alias("id")) for x in "ab")
        first = both.groupBy("a").agg(F.least(F.first(own), F.min(other)).alias("first")).withColumnRenamed("a", "b")
        moves = stored(both.join(first, "b").groupBy("a").agg(F.min("first").getField("id").alias("to")))
        here, there = (moves.select(F.col("a").alias(x), F.col("to").alias(f"{x}_to")) for x in "ab")
        places = stored(
            places.join(moves, F.col("component") == F.col("a"), "left")
            .select("id", F.coalesce("to", "component").alias("component"))
        )
        left = stored(
            left.join(here, "a").join(there, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .filter("a <> b").distinct()
        )
    smallest = places.groupBy("component").agg(F.min("id").alias("smallest"))
    return places.join(smallest, "component").select("id", F.col("smallest").alias("component"))
