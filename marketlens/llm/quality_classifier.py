"""Scores documents for quality by the votes of their nearest labelled neighbours.

A text becomes a vector of term weights, the terms being its byte triples and how often a word repeats
the one before it, and then a short latent-semantic vector: a truncated singular value decomposition,
fitted on labelled documents. The latent vectors of the labelled documents are few and go to every
task, where the exact cosines of all documents with all of them are computed block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import table
from marketlens.llm.training import labelled_sample, rows_where, scored

LABELLED = 5000  # labelled documents that vote
TERMS = 2048
DIMENSIONS = 64
GOOD = 0.3  # the least score of a good document
NEIGHBOURS = 15
REPEAT = 10  # a repeated word weighs as much as so many triples
PIECE = 1 << 20  # bytes of a long text counted at once
BLOCK = 256


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed byte triples of a text; the last number counts words equal to their predecessor."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(TERMS)
    for at in range(0, len(data), PIECE):
        part = np.frombuffer(data[at : at + PIECE + 2], np.uint8).astype(np.uint32)
        if len(part) > 2:
            triples = part[:-2] * np.uint32(0x10001) + part[1:-1] * np.uint32(0x101) * np.uint32(7) + part[2:]
            counts[:-1] += np.bincount((triples * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(TERMS - 1), minlength=TERMS - 1)
    words = data.split()
    counts[-1] = sum(map(bytes.__eq__, words, words[1:]))
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Labels and term counts of the labelled sample, a row of ``TERMS`` numbers for each document."""
    found = rows.collect()
    counts = np.empty((len(found), TERMS), np.float32)
    for at, row in enumerate(found):
        counts[at] = np.frombuffer(row["counts"], np.float32)
    return np.array([row["y"] for row in found], float), counts


@dataclass
class QualityModel:
    weights: np.ndarray  # of each term, by how few documents have it
    axes: np.ndarray  # terms x dimensions
    voters: np.ndarray  # latent unit vectors of labelled documents
    votes: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit((np.log1p(counts) * self.weights) @ self.axes)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, each weighted by its similarity."""
        near = self.latent(counts) @ self.voters.T
        k = min(NEIGHBOURS, len(self.votes))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 1e-9, (weight * self.votes[best]).sum(axis=1) / np.maximum(total, 1e-9), self.prior)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text. Texts without a term, and all texts if nothing is labelled, get the share of label 1."""
        if not len(self.votes):
            return np.full(len(texts), np.clip(self.prior, 0, 1))
        blocks = [texts.slice(at, BLOCK) for at in range(0, len(texts), BLOCK)]
        votes = [self.vote(np.array([term_counts(text.as_py()) for text in block])) for block in blocks]
        return np.clip(np.concatenate([*votes, np.empty(0)]), 0, 1)

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every whole text."""
        return scored(docs, self.scores).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

    def good_documents(self, docs: DataFrame) -> DataFrame:
        """The good rows of ``docs``, with all their columns."""
        return rows_where(docs, lambda texts: self.scores(texts) >= GOOD)


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> QualityModel:
    """Fits the latent space on at most ``most`` documents that ``labels.quality`` marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(text.as_py()).astype(np.float32).tobytes() for text in batch.column(0)]
            yield pa.record_batch({"y": batch.column(1), "counts": pa.array(counts, pa.binary())})

    y, matrix = _collected(labelled_sample(docs, labels, "quality", most).mapInArrow(count, "y int, counts binary"))
    weights = (np.log((1 + len(y)) / (1 + np.count_nonzero(matrix, axis=0))) + 0.1).astype(np.float32)
    weights[-1] *= REPEAT
    # The sample's matrix is the largest thing on the driver, so it is changed in place.
    np.log1p(matrix, out=matrix)
    matrix *= weights
    # Randomised range finder: a few products with the matrix find its leading directions.
    base = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        base = np.linalg.qr(matrix.T @ (matrix @ base))[0]
    _, values, turned = np.linalg.svd(matrix @ base, full_matrices=False)
    axes = base @ turned[:DIMENSIONS].T if len(y) else base[:, :DIMENSIONS]
    return QualityModel(weights, axes, _unit(matrix @ axes), y, float((y.sum() + 1) / (len(y) + 2)))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return train(docs, table(spark, folder, "labels")).score(docs)
