"""Finds phrases whose words occur together far more often than their parts would by themselves.

Tasks read shares of the texts and count all word pairs and triples in automata. Each automaton is cut by the first two words of its
phrases, and equal cuts are united. Only phrases that are frequent anywhere leave this step, with the words needed to spell them;
the counts of a phrase's parts are then looked up by joining.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import partitions, table
from marketlens.llm.phrase_counts import PhraseCounts
from marketlens.llm.words import Runs, mixed, small_batches, text_bytes, word_places

LEAST = 10  # occurrences of a phrase
MOST = 2000  # phrases of a language
SHARE = 50  # percent of a phrase's occurrences inside a longer one, from which only that one stays
MEMORY = 1_000_000  # word pairs that a task counts before it passes them on
PART_BYTES = 1 << 22  # text whose counts meet in one group

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAPS = BREAKS | np.isin(np.arange(256), [0x20, 0x09])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SHARD = "lang string, part int, phrases binary, words array<string>, hashes array<long>, counts array<long>"
COUNTS = "lang string, words int, x long, y long, z long, word string, n long"


def _spell(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    sizes = end - begin
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    letters = data[np.repeat(begin - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])


def _add_up(words: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(words).group_by(["word", "hash"]).aggregate([("n", "sum")]).rename_columns(["word", "hash", "n"])
    if len(np.unique(found["hash"])) < len(found):
        raise ValueError("two words have the same hash; change FACTOR in words.py")
    return found


def _read(batch: pa.RecordBatch) -> Iterator[tuple[str, tuple, pa.Table]]:
    """For each language of a batch, its phrases of two or three words as they occur, and its words with their counts."""
    data, starts = text_bytes(batch["text"])
    data = LOWER[data]
    begin, end = word_places(data, starts, GAPS)
    words = Runs(data.astype(np.uint64)).hashes(begin, end).view(np.int64)
    text = np.searchsorted(starts, begin, "right") - 1
    breaks = np.cumsum(BREAKS[data])[begin] if len(begin) else begin
    joined = np.zeros(len(words) + 1, bool)
    joined[: max(0, len(words) - 1)] = (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])
    padded = np.append(words, [0, 0])
    languages = batch["lang"].dictionary_encode()
    spoken = languages.indices.to_numpy()[text]
    for code, lang in enumerate(languages.dictionary.to_pylist()):
        mine = spoken == code
        at = np.flatnonzero(mine & joined[:-1])
        goes_on = joined[at + 1]
        phrases = (padded[at], padded[at + 1], np.where(goes_on, padded[at + 2], 0), goes_on)
        hashes, first, n = np.unique(words[mine], return_index=True, return_counts=True)
        place = np.flatnonzero(mine)[first]
        yield lang, phrases, pa.table({"word": _spell(data, begin[place], end[place]), "hash": hashes, "n": n})


def _shards(phrases: dict, words: dict, parts: int) -> Iterator[pa.RecordBatch]:
    for lang in words:
        known = _add_up(words[lang])
        part = np.mod(known["hash"].to_numpy(), parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        known = known.take(pa.array(order))
        counts = PhraseCounts.build(*(np.concatenate(column) for column in zip(*phrases[lang])))
        pair = mixed(counts.first.view(np.uint64) * np.uint64(3) + counts.second.view(np.uint64))
        cuts = counts.split((pair % np.uint64(parts)).astype(np.int64))
        filled = [p for p in range(parts) if p in cuts or edges[p] < edges[p + 1]]
        rows = [known.slice(edges[p], edges[p + 1] - edges[p]) for p in filled]
        packed = [cuts[p].pack() if p in cuts else None for p in filled]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(filled)), pa.array(filled, pa.int32()), pa.array(packed, pa.binary()),
             *(pa.array([row[c].to_pylist() for row in rows], pa.list_(kind)) for c, kind in (("word", pa.string()), ("hash", pa.int64()), ("n", pa.int64())))],
            ["lang", "part", "phrases", "words", "hashes", "counts"],
        )


def _counter(parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, words, held = {}, {}, 0
        for batch in small_batches(batches, 1 << 20):
            for lang, found, known in _read(batch):
                phrases.setdefault(lang, []).append(found)
                words.setdefault(lang, []).append(known)
                held += len(found[0])
            if held >= MEMORY:
                yield from _shards(phrases, words, parts)
                phrases, words, held = {}, {}, 0
        yield from _shards(phrases, words, parts)

    return count


def _uniter(least: int):
    def unite(shards: pa.Table) -> pa.Table:
        """Frequent words, pairs and triples of one part of a language, and under ``words`` 0 the number of all its words."""
        lists = {name: pa.chunked_array([c.flatten() for c in shards[name].chunks]) for name in ("words", "hashes", "counts")}
        known = _add_up([pa.table({"word": lists["words"], "hash": lists["hashes"], "n": lists["counts"]})])
        often = known.filter(pa.array(known["n"].to_numpy() >= least))
        found = PhraseCounts.union([PhraseCounts.unpack(data) for data in shards["phrases"].to_pylist() if data]).frequent(least)
        pairs, triples = len(found.first), len(found.third)
        owner = np.repeat(np.arange(pairs), found.fan)
        size = np.repeat([0, 1, 2, 3], [1, len(often), pairs, triples]).astype(np.int32)
        x = np.concatenate(([0], often["hash"].to_numpy(), found.first, found.first[owner]))
        y = np.concatenate((np.zeros(1 + len(often), np.int64), found.second, found.second[owner]))
        z = np.concatenate((np.zeros(1 + len(often) + pairs, np.int64), found.third))
        n = np.concatenate(([known["n"].to_numpy().sum()], often["n"].to_numpy(), found.weight, found.deeper))
        spelled = pa.array([None, *often["word"].to_pylist(), *[None] * (pairs + triples)], pa.string())
        lang = pa.array([shards["lang"][0].as_py()] * len(size))
        return pa.table({"lang": lang, "words": size, "x": x, "y": y, "z": z, "word": spelled, "n": n.astype(np.int64)})

    return unite


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Counts of the words, pairs and triples of ``docs`` (``lang``, ``text``) that a language has ``least`` times or more.

    ``x``, ``y`` and ``z`` are hashes of the words, ``words`` says how many there are. Rows with one word spell it; those with
    none count words of any frequency. The work is dealt into more parts when there is more text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(partitions(docs.sparkSession), size // PART_BYTES)
    return read.mapInArrow(_counter(parts), SHARD).groupBy("lang", "part").applyInArrow(_uniter(least), COUNTS)


def _cut(k: int, left: str, right: str) -> Column:
    """The score of a phrase cut after ``k`` words, with the counts of both parts; exact up to 38 digits."""
    a, l, r = (f"cast({c} as decimal(16, 0))" for c in ("a", left, right))
    return F.struct(F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})").alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = LEAST, most: int = MOST, share: int = SHARE) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are lower-cased (A to Z) and phrases of two or three never cross a sentence mark, comma, colon or line end. ``a`` counts the
    phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language. The score is a million times
    ``a * a / (l * r)``, rounded down. Pairs of which ``share`` percent lie in one triple are left out. Ties go to the more frequent
    phrase, then to the first by bytes. A null language is ``und``, a null text is empty.
    """
    counts = phrase_counts(docs, least).checkpoint()
    total = counts.filter("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    words = counts.filter("words = 1")
    pairs = counts.filter("words = 2").select("lang", "x", "y", F.col("n").alias("a"))
    triples = counts.filter("words = 3").select("lang", "x", "y", "z", F.col("n").alias("a"))

    def word(at: str) -> DataFrame:
        return words.select("lang", F.col("x").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"))

    def pair(first: str, second: str) -> DataFrame:
        return pairs.select("lang", F.col("x").alias(first), F.col("y").alias(second), F.col("a").alias(f"{first}{second}_n"))

    inside = triples.select("lang", "x", "y", "a").union(triples.select("lang", "y", "z", "a")).groupBy("lang", "x", "y").agg(F.max("a").alias("longer"))
    alone = pairs.join(inside, ["lang", "x", "y"], "left").filter(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    twos = alone.join(word("x"), ["lang", "x"]).join(word("y"), ["lang", "y"]).select(
        "lang", "a", F.concat_ws(" ", "x_word", "y_word").alias("phrase"), _cut(1, "x_n", "y_n").alias("cut")
    )
    threes = (
        triples.join(pair("x", "y"), ["lang", "x", "y"]).join(pair("y", "z"), ["lang", "y", "z"])
        .join(word("x"), ["lang", "x"]).join(word("y"), ["lang", "y"]).join(word("z"), ["lang", "z"])
        .select("lang", "a", F.concat_ws(" ", "x_word", "y_word", "z_word").alias("phrase"), F.least(_cut(1, "x_n", "yz_n"), _cut(2, "xy_n", "z_n")).alias("cut"))
    )
    # The best of each share of a language come first, so that no task ranks all its phrases.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    shares = F.pmod(F.xxhash64("phrase"), F.lit(partitions(docs.sparkSession)))
    best = twos.union(threes).withColumn("_rank", F.row_number().over(Window.partitionBy("lang", shares).orderBy(*order))).filter(F.col("_rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of a folder's documents."""
    return collocations(table(spark, folder, "documents"))
