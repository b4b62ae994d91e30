"""Finds near copies among documents by an inverted join on MinHash signature coordinates.

A signature holds, for each of 64 hash functions, the least hash of a text's word shingles; two texts
agree in a coordinate as often as their shingle sets overlap. Documents are posted under their
coordinates' values. Values that nobody shares are skipped, and of the shared ones only the rarest few
are posted: a pair with enough matches must meet under one of them (prefix filter). The collisions of
pairs that meet are counted over all coordinates; those with enough are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import table
from marketlens.llm.links import spanning_links
from marketlens.llm.shingles import mixed, shingle_set
from marketlens.operators.components import components

COORDINATES = 64
MISSED = 0.001  # share of the pairs at the least similarity that may have too few equal coordinates
BLOCK = 1000  # documents of a posting list that one task compares with as many others

_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Per coordinate the least hash of a non-empty shingle set, tagged with the coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        hashes = shingles[None, at : at + 4096] * _FACTORS[:, None]
        np.minimum(least, (hashes ^ (hashes >> np.uint64(32))).min(axis=1), out=least)
    return mixed(least ^ _FACTORS).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, lows, highs, marks = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            lows.append(shingles.sum(dtype=np.uint64))
            highs.append(mixed(shingles ^ np.uint64(1)).sum(dtype=np.uint64))
            marks.append(signature(shingles) if len(shingles) else None)
        yield pa.record_batch({
            "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
            "low": pa.array(np.array(lows, np.uint64).view(np.int64)), "high": pa.array(np.array(highs, np.uint64).view(np.int64)),
            "marks": pa.array(marks, pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.record_batch({"id": batch.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})


def least_matches(percent: int) -> int:
    """The most equal coordinates that can be asked of pairs overlapping by ``percent`` without losing over ``MISSED`` of them."""
    alike, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += math.comb(COORDINATES, n) * alike**n * (1 - alike) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(1, n)
    return COORDINATES


def postings(signed: DataFrame, matches: int) -> DataFrame:
    """``mark`` and ``id``: the values under which documents with ``matches`` equal coordinates must meet."""
    marks = signed.select(F.col("doc_id").alias("id"), F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").count().filter("count > 1")
    rare_first = marks.join(shared, "mark").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("count", "mark"))).alias("marks"))
    # A document shares its other coordinates with nobody, so they fill the front of its prefix.
    prefix = F.slice("marks", 1, F.size("marks") - (matches - 1))
    return rare_first.filter(F.size("marks") >= matches).select("id", F.explode(prefix).alias("m")).select("id", "m.mark")


def colliding(pairs: DataFrame, signed: DataFrame, matches: int) -> DataFrame:
    """The ``pairs`` ``a`` - ``b`` whose signatures are equal in at least ``matches`` coordinates."""
    one, other = (signed.select(F.col("doc_id").alias(x), F.col("marks").alias(f"{x}_marks")) for x in "ab")
    # Marks are tagged with their coordinate, so only equal coordinates intersect.
    collisions = F.size(F.array_intersect("a_marks", "b_marks"))
    return pairs.join(one, "a").join(other, "b").filter(collisions >= matches).select("a", "b")


def _blocks(percent: int):
    def compare(_: tuple, group: pa.Table) -> pa.Table:
        """Links between the documents of a block whose sets overlap enough, as a spanning tree."""
        ids = group.column("id").to_numpy()
        sets = group.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, often = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = np.cumsum(often > 1) - 1  # a shingle of one document adds nothing
        owner, column = owner[often[column] > 1], shared[column[often[column] > 1]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for at in range(0, int(shared[-1]) + 1 if len(shared) else 0, 4096):
            part = slice(*np.searchsorted(column, [at, at + 4096]))
            has = np.zeros((len(ids), 4096), np.float32)
            has[owner[part], column[part] - at] = 1
            common += has @ has.T
        first = spanning_links(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
        return pa.table({"a": ids, "b": ids[first]})

    return compare


def links(docs: DataFrame, signed: DataFrame, percent: int = 85) -> DataFrame:
    """Links ``a`` - ``b`` that join all documents of ``signed`` whose sets overlap by ``percent``.

    Each posting list first tries one document against all others. Only lists that then still hold
    documents apart are compared in full, in blocks, where links inside a block are told by a tree.
    """
    matches = least_matches(percent)
    posted = postings(signed, matches).checkpoint()
    found = posted.select("id").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(found, "id", "left_semi")
    sets = texts.mapInArrow(_sets, "id long, shingles array<long>").checkpoint()

    # Which document stands for a list differs from list to list, though all may hold the same ones.
    turn = F.xxhash64("mark")
    heads = posted.groupBy("mark").agg(F.min(F.col("id").bitwiseXOR(turn)).alias("x")).select("mark", F.col("x").bitwiseXOR(turn).alias("head"))
    pairs = posted.join(heads, "mark").filter("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    pairs = colliding(pairs, signed, matches)
    one, other = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    enough = 100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)
    tried = pairs.join(one, "a").join(other, "b").filter(enough).select("a", "b").checkpoint()

    places = components(tried)
    held = posted.join(places, "id", "left").select("mark", "id", F.coalesce("component", "id").alias("at"))
    lists = held.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("x"), F.max("at").alias("y"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("same"))
    # Lists of two are settled, and lists of the same documents need one comparison.
    apart = lists.filter("n > 2 and x <> y").groupBy("n", "same").agg(F.min("mark").alias("mark"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = posted.join(apart, "mark").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    # Each block meets every other: it goes to all pairs of blocks that it is part of.
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("mark", "id", F.least("part", "with").alias("p"), F.greatest("part", "with").alias("q"))
    trees = met.join(sets, "id").groupBy("mark", "p", "q").applyInArrow(_blocks(percent), "a long, b long")
    return tried.union(trees.filter("a <> b"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by ``percent`` of their union.

    Returns for each document ``doc_id``, ``n_shingles`` (the size of its set), ``component_id``, the
    smallest id it is linked with directly or through others, and ``kept``, whether that is itself.
    Texts without words are linked with nothing. Rows with equal ids count as one document; those
    without an id are kept and linked with nothing.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = read.mapInArrow(_sign, "doc_id long, n_shingles long, low long, high long, marks array<long>").checkpoint()
    # Equal sets are one document from here on: the smallest id stands for them.
    same = ["n_shingles", "low", "high"]
    firsts = signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"))
    known = signed.join(firsts, same, "left")
    groups = components(links(docs, known.filter("doc_id = first"), percent))
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    component = F.coalesce("component", "stands_for")
    return (
        known.select("doc_id", "n_shingles", first.alias("stands_for"))
        .join(groups, F.col("stands_for") == F.col("id"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return near_duplicates(table(spark, folder, "documents"))
