"""Rules that keep or drop documents: plain counts first, then likeness to a trusted corpus.

The second rule compares two bags of hashed n-grams, one of trusted documents and one of the whole
raw corpus. A document's score is the mean, over its n-grams, of the log ratio of their frequencies
in the two; documents below a fixed score are dropped. Everything is built-in expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import GAP, WORD, neighbours, table

BUCKETS = 8192
LEAST_SCORE = -0.3
TRUSTED = 20_000  # good documents that the trusted corpus is fitted on


def _ngrams(docs: DataFrame, *keep: str) -> DataFrame:
    """A row per token of ``text``, with the bucket of the token and that of the pair it begins (null for the last).

    A token is a run of letters, digits or other signs. A text without tokens has one row of nulls.
    """
    tokens = docs.select(*keep, F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+"), F.lit(0)).alias("t"))
    following = F.slice("t", 2, F.greatest(F.size("t"), F.lit(1)))
    rows = tokens.select(*keep, F.explode_outer(F.arrays_zip(F.col("t").alias("a"), following.alias("b"))).alias("x"))

    def bucket(*words: str) -> Column:
        return F.when(F.col(words[-1]).isNotNull(), F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int"))

    return rows.select(*keep, bucket("x.a").alias("one"), bucket("x.a", "x.b").alias("two"))


def _log_shares(docs: DataFrame) -> np.ndarray:
    """The log frequency of each bucket, smoothed by one count: ``BUCKETS`` numbers for a corpus of any size."""
    counts = _ngrams(docs).select(F.explode(F.array("one", "two")).alias("bucket")).groupBy("bucket").count()
    bag = np.ones(BUCKETS)
    for row in counts.filter("bucket is not null").collect():
        bag[row["bucket"]] += row["count"]
    return np.log(bag / bag.sum())


def trusted_scores(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Replaces ``text`` by ``score``, the mean log ratio over its n-grams; 0 for a text without any."""
    known = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")
    keep = [c for c in docs.columns if c != "text"]
    # Rows are told apart by their place in the input. Those of a document are added up where they are made.
    rows = _ngrams(docs.withColumn("_row", F.monotonically_increasing_id()), "_row", *keep)
    found = [F.element_at(known, F.col(c) + 1) for c in ("one", "two")]
    total = F.sum(F.coalesce(found[0], F.lit(0.0)) + F.coalesce(found[1], F.lit(0.0)))
    mean = F.coalesce(F.try_divide(total, F.count("one") + F.count("two")), F.lit(0.0))
    return rows.groupBy("_row", *keep).agg(mean.alias("score")).drop("_row")


def base_counts(docs: DataFrame) -> DataFrame:
    """Counts of each text, beside ``doc_id`` and ``text``; a null text counts as empty.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, markup signs; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words inside five-word windows
    that occur twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    read = docs.select("doc_id", text.alias("text"), F.btrim(F.regexp_replace(text, GAP, " ")).alias("line"), lines.alias("lines"))
    counted = read.select(
        "doc_id", "text", "line",
        F.when(F.col("line") == "", 0).otherwise(F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.length(F.replace("line", F.lit(" "))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.array_remove(F.split("line", " "), ""), lambda w: F.xxhash64(w)).alias("h"),
    )
    counts = ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    n = F.greatest(F.size("h") - 4, F.lit(0))
    five = F.arrays_zip(*[F.slice("h", i, n).alias(f"w{i}") for i in range(1, 6)])
    counted = counted.select(*counts, F.transform(five, lambda w: F.xxhash64(w)).alias("windows"))
    # Sorted by window, equal windows are neighbours. Only texts that repeat one are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    starts = F.sequence(F.lit(1), F.size("windows"))
    ranked = counted.select(*counts, F.when(repeats, F.sort_array(F.arrays_zip(F.col("windows").alias("w"), starts.alias("i")))).alias("r"))
    twins = F.flatten(neighbours(
        F.col("r"), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    ))
    placed = ranked.select(*counts, F.sort_array(F.array_distinct(twins)).alias("p"))
    # A window covers five words, or those up to the next repeated window.
    covered = F.aggregate(neighbours(F.col("p"), lambda a, b: F.least(b - a, F.lit(5))), F.lit(5), lambda s, x: s + x)
    return placed.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per document: ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``score``.

    ``base_failed`` holds for fewer than 10 words and where over a fifth of them stand in repeated
    windows. ``kept`` is false there and where the score against ``trusted`` is under ``least_score``.
    """
    ratios = _log_shares(trusted) - _log_shares(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = trusted_scores(base_counts(docs).withColumn("base_failed", failed), ratios)
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("score") >= least_score)).alias("kept"), "score",
    )


def trusted_documents(docs: DataFrame, labels: DataFrame, most: int | None = TRUSTED) -> DataFrame:
    """At most ``most`` documents labelled as good, chosen by a hash of their ids; ``None`` takes all.

    So few ids travel to the documents. Without a limit the documents' texts may have to be shuffled instead.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    if most is not None:
        good = F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(good, "doc_id", "left_semi")


def corpus_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules on all documents, against a sample of those that ``labels`` marks as good."""
    docs = table(spark, folder, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    return judge(docs, trusted_documents(docs, table(spark, folder, "labels")))
