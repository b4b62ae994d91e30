"""Labelled documents to learn from, and the last step that turns evidence into a probability."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import held_out

JUDGED = 500  # rows that are judged and passed on at once, so that a task holds few copies of their texts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``y`` (0 or 1) of at most ``most`` labelled documents, chosen by a hash of their ids.

    The held-out fifth of all ids is never among them. The chosen ids are few enough to broadcast.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = known.groupBy("doc_id").agg(F.max(label).alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(rows), "doc_id").select("text", "y")


def scored(docs: DataFrame, scores: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores(batch.column(1)), pa.float64())})

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, "doc_id long, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")


def rows_where(docs: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose texts are ``wanted``. Rows pass the tasks that judge them as a whole, so nothing is joined or shuffled."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), JUDGED):
                part = batch.slice(at, JUDGED)
                texts = part.column(0).field("text").cast(pa.string())
                yield part.filter(pa.array(wanted(texts)))

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(choose, rows.schema).select("row.*")


def logistic(features: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression, the constant first, and its mean loss; Newton's method."""
    x = np.column_stack([np.ones(len(y)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = probability(weights, features)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    p = np.clip(probability(weights, features), 1e-9, 1 - 1e-9)
    return weights, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))) if len(y) else 0.0


def probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
