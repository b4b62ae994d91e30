"""Products sold on both marketplaces under differently written names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.sources.landed import API_SOURCE, HTML_SOURCE


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), for which Spark has no function."""
    return text.str.normalize("NFC")


def name_words(name: Column) -> Column:
    """The distinct words of a name: runs of letters and digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(composed(name)), F.lit(r"([\p{L}\p{Nd}]+)"), 1))


def offer_names(catalog: DataFrame) -> DataFrame:
    """Each marketplace's names with their lowest price above 0 and their words; names without words are left out."""
    names = catalog.filter(F.col("source").isin(API_SOURCE, HTML_SOURCE)).groupBy("source", "name").agg(
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("price")
    )
    return names.withColumn("words", name_words(F.col("name"))).filter(F.size("words") > 0)


def _size_pairs(offers: DataFrame, least: float) -> DataFrame:
    """Each name once for every number of words that a name like it can have, with what such a pair must share.

    ``common`` is the least number of common words, ``taken`` how many of them make a key.
    """
    size, other = F.size("words"), F.col("other")
    sizes = F.sequence(F.ceil(size * F.lit(least) - 1e-9), F.floor(size / F.lit(least) + 1e-9))
    common = F.ceil((size + other) * F.lit(least / (1 + least)) - 1e-9)
    apart = F.greatest(size, other, F.col("common") + 1) - F.col("common")
    # The more words may differ, the more choices there are, so a key then takes fewer words.
    taken = F.least("common", F.greatest(F.lit(2), F.ceil(16 / (apart * apart))))
    return offers.withColumn("other", F.explode(sizes)).withColumn("common", common).withColumn("taken", taken)


def _keys() -> Column:
    """Hashes of all choices of ``taken`` words among the rarest ones; ``words`` has the rarest first."""
    spare = F.size("words") - F.col("common")
    rarest = F.slice("words", F.lit(1), (spare + F.col("taken")).cast("int"))
    hashed = F.transform(rarest, lambda word, i: F.struct(F.xxhash64(word).alias("hash"), i.alias("i")))

    def with_word(choices: Column, word: Column) -> Column:
        more = F.transform(choices, lambda c: F.struct(c["key"].bitwiseXOR(word["hash"]).alias("key"), (c["n"] + 1).alias("n")))
        return F.filter(F.concat(choices, more), lambda c: (c["n"] <= F.col("taken")) & (c["n"] >= word["i"] + 1 - spare))

    none = F.array(F.struct(F.lit(0).cast("bigint").alias("key"), F.lit(0).alias("n")))
    return F.array_distinct(F.aggregate(hashed, none, with_word)["key"])


def posted_names(offers: DataFrame, least: float) -> DataFrame:
    """The names under the keys where they meet names like them: equal in ``key`` and in both numbers of words."""
    words = offers.select("source", "name", "price", F.explode("words").alias("word"))
    use = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rare_first = F.sort_array(F.collect_list(F.struct("uses", "word")))["word"]
    ranked = words.join(use, "word").groupBy("source", "name").agg(F.first("price").alias("price"), rare_first.alias("words"))
    return _size_pairs(ranked, least).withColumn("key", F.explode(_keys()))


def match_offers(offers: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of names, one of each marketplace, that share at least ``least`` of all their words.

    ``offers`` are rows of ``offer_names``; store them first, as they are read more than once. The numbers of words of
    two names tell how many they must have in common, and so how many of the rarest words of each hold some of these.
    Names only meet under several such words together: one word, such as a model's name, is in ever more
    names as the catalog grows, and would bring together all of them.
    """
    posted = posted_names(offers, least)

    def side(source: str, tag: str, own: str, other: str) -> DataFrame:
        return posted.filter(F.col("source") == source).select(
            "key", F.size("words").cast("bigint").alias(own), F.col("other").alias(other),
            F.col("name").alias(f"{tag}_name"), F.col("price").alias(f"{tag}_price"), F.col("words").alias(f"{tag}_words"),
        )

    common = F.size(F.array_intersect("tiki_words", "lazada_words"))
    similarity = common / (F.size("tiki_words") + F.size("lazada_words") - common)
    # Names are few bytes but meet many others, so both sides are merged by key and not broadcast to the few tasks that hold the names.
    met = side(API_SOURCE, "tiki", "tiki_size", "lazada_size").join(
        side(HTML_SOURCE, "lazada", "lazada_size", "tiki_size").hint("merge"), ["key", "tiki_size", "lazada_size"]
    )
    return met.withColumn("similarity", similarity).filter(F.col("similarity") >= least).select(
        "tiki_name", "lazada_name", "similarity", "tiki_price", "lazada_price"
    ).distinct()
