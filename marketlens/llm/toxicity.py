"""Scores documents for toxicity by how well two compression dictionaries explain their words.

One zstandard dictionary holds the words typical of toxic documents, another the usual words of
ordinary ones. A window of a text, one word, counts against the document if the first dictionary
compresses it to almost nothing and the second doesn't. How short and how different the two lengths
must be, and how such windows add up to a score, is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import GAP, table
from marketlens.llm.training import labelled_sample, logistic, probability, rows_where, scored

TOXIC = 0.5  # the least score of a toxic document
LABELLED = 12_000  # labelled documents to learn from
WORDS = 3000, 4000  # words in the toxic and the ordinary dictionary
FRAME = "<window>"  # stands before each window, so that both compressors have begun
LENGTHS, GAINS = (2, 3, 4, 6), (3, 5, 7)  # thresholds to choose from
CACHED_WORDS = 400_000
BLOCK = 256  # texts whose new words are compressed in one call
SIGNS = ".,;:!?\"'()|%&#*$"


def window(word: str) -> bytes:
    """A word spelled in overlapping threes, which makes short words long enough to be matched whole."""
    edged = f" {word} "
    return "".join(edged[i : i + 3] for i in range(len(edged) - 2)).encode("utf-8", "replace")


def dictionary(words: list[str]) -> bytes:
    """Dictionary content, the most telling word last, where references to it are shortest."""
    return b"".join(map(window, reversed(words))) + FRAME.encode()


class Distances:
    """Compression lengths of words under both dictionaries, remembered for the words met first."""

    _made: dict[int, Distances] = {}

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        # An exhaustive match finder with small tables: windows are a few bytes long.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT, min_match=3, hash_log=12, chain_log=13, window_log=16, search_log=5,
            target_length=32, write_content_size=0,
        )

        def compressor(content: bytes):
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(compression_params=settings, dict_data=trained)

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)
        self.empty = [len(c.compress(FRAME.encode())) for c in (self.toxic, self.ordinary)]
        self.known: dict[str, tuple[int, int] | None] = {}

    @classmethod
    def of(cls, toxic: bytes, ordinary: bytes) -> Distances:
        """A worker process keeps only the last pair of dictionaries and its words."""
        if (key := hash((toxic, ordinary))) not in cls._made:
            cls._made = {key: cls(toxic, ordinary)}
        return cls._made[key]

    def _lengths(self, which: int, windows: list[bytes]) -> list[int]:
        """What each window adds to the length of the frame under the toxic (0) or the ordinary (1) dictionary."""
        if not windows:
            return []
        done = (self.toxic, self.ordinary)[which].multi_compress_to_buffer(windows, threads=0)
        return [len(done[i]) - self.empty[which] for i in range(len(done))]

    def _learn(self, words: list[str]) -> None:
        windows = [FRAME.encode() + window(word.strip(SIGNS)) for word in words]
        self.known.update(dict.fromkeys(words))
        near = [(w, x, n) for w, x, n in zip(words, windows, self._lengths(0, windows), strict=True) if n <= LENGTHS[-1]]
        for (word, _, length), other in zip(near, self._lengths(1, [x for _, x, _ in near]), strict=True):
            if other - length >= GAINS[0]:
                self.known[word] = length, other - length

    def suspects(self, texts: pa.Array) -> Iterator[tuple[list[tuple[int, int]], int]]:
        """For each text length and gain of the windows that any threshold would count, and the number of windows."""
        for at in range(0, len(texts), BLOCK):
            words = [(text.as_py() or "").lower().split() for text in texts[at : at + BLOCK]]
            new = list(set().union(*words).difference(self.known))
            self._learn(new)
            for some in words:
                yield [x for x in map(self.known.__getitem__, some) if x], len(some)
            if len(self.known) > CACHED_WORDS:  # those met first include the frequent ones, so they stay
                for word in new:
                    del self.known[word]


def _features(hits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(hits), np.log1p(1000 * hits / (windows + 20))])


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    length: int
    gain: int
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text. Null and empty texts get the score of a text without any suspicious window."""
        counts = list(Distances.of(self.toxic, self.ordinary).suspects(texts))
        hits = np.array([sum(n <= self.length and g >= self.gain for n, g in found) for found, _ in counts], float)
        return probability(self.weights, _features(hits, np.array([n for _, n in counts], float)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every whole text."""
        return scored(docs, self.scores).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))

    def ordinary_documents(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that aren't toxic, with all their columns."""
        return rows_where(docs, lambda texts: self.scores(texts) < TOXIC)


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> ToxicityModel:
    """Learns from at most ``most`` documents that ``labels.toxic`` marks; texts never reach the driver."""
    sample = labelled_sample(docs, labels, "toxic", most).checkpoint()
    words = F.transform(F.split(F.lower("text"), GAP), lambda w: F.btrim(w, F.lit(SIGNS)))
    # A word counts once for each word that it follows, so copies of a document add nothing.
    pairs = F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("after")))
    seen = sample.select("y", pairs.alias("p")).select("y", "p.*").filter("word <> ''").distinct().groupBy("word").agg(
        F.sum("y").alias("t"), F.sum(1 - F.col("y")).alias("o")
    ).checkpoint()
    n = seen.agg(F.coalesce(F.sum("t"), F.lit(0)).alias("t"), F.coalesce(F.sum("o"), F.lit(0)).alias("o")).first()
    # A toxic word has a much larger share of toxic text, and not by chance.
    odds = F.log((F.col("t") + 0.5) / (n["t"] + 1)) - F.log((F.col("o") + 0.5) / (n["o"] + 1))
    telling = seen.withColumn("odds", odds).filter("t >= 4 and odds > 2").orderBy(F.desc(F.col("t") * F.col("odds")), "word").limit(WORDS[0])
    usual = seen.orderBy(F.desc("o"), "word").filter("o > 0").limit(WORDS[1])
    toxic, ordinary = (dictionary([r["word"] for r in rows.select("word").collect()]) for rows in (telling, usual))

    grid = list(product(LENGTHS, GAINS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = Distances.of(toxic, ordinary)
        for batch in batches:
            rows = list(distances.suspects(batch.column(0)))
            hits = [[sum(n <= length and g >= gain for n, g in found) for length, gain in grid] for found, _ in rows]
            yield pa.record_batch({"y": batch.column(1), "hits": pa.array(hits, pa.list_(pa.int64())), "n": pa.array([n for _, n in rows], pa.int64())})

    rows = sample.mapInArrow(count, "y int, hits array<long>, n long").collect()
    y, windows = np.array([r["y"] for r in rows], float), np.array([r["n"] for r in rows], float)
    hits = np.array([r["hits"] for r in rows], float).reshape(len(rows), len(grid))
    fits = [logistic(_features(hits[:, i], windows), y) for i in range(len(grid))]
    best = min(range(len(grid)), key=lambda i: fits[i][1])
    return ToxicityModel(toxic, ordinary, *grid[best], fits[best][0])


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return train(docs, table(spark, folder, "labels")).score(docs)
