"""A training corpus in five stages: drop toxic and poor documents, drop near copies, mix the sources, pack.

Each stage takes the documents that the one before it kept and returns documents in the same columns;
the last returns the packed sequences' pieces. Classifiers learn from the ``labels`` table of the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import mixing, near_duplicates, packing, quality_classifier, toxicity
from marketlens.llm.common import table
from marketlens.session import new_work_dir

NEAR_PERCENT = 80  # of their shingles that two documents share if only one of them is to stay


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that a model learned from ``labels.toxic`` finds toxic."""
    return toxicity.train(docs, table(spark, folder, "labels")).ordinary_documents(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that a model learned from ``labels.quality`` finds poor."""
    return quality_classifier.train(docs, table(spark, folder, "labels")).good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near copies, and of rows that repeat; others without an id stay."""
    kept = near_duplicates.near_duplicates(docs, NEAR_PERCENT).filter("kept").select("doc_id")
    found = docs.join(kept, docs["doc_id"] == kept["doc_id"], "left_semi").union(docs.filter("doc_id is null"))
    return found.dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats, leaves out and cuts documents so that the sources reach their target weights."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences; a row for each piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder; each result is stored before the next begins."""
    docs, work = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
