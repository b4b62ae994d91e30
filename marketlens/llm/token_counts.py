"""How many tokens a corpus keeps at every context limit, from an exact histogram of encoded lengths.

The histogram has one row per distinct length, so everything after the encoding is small however
many documents there are. Sums over the longer documents (suffix sums) then answer, for every limit
at once, how many documents fit, how many tokens truncation would cut and which quantile it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import table

# How the byte-pair vocabulary splits text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = 1024

_encodings: dict[int, object] = {}


def _encoding(ranks: bytes):
    """The encoder of a rank file; a worker process builds it once."""
    import tiktoken

    if (key := hash(ranks)) not in _encodings:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        _encodings[key] = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return _encodings[key]


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: ``length``, its number of tokens. Null and empty texts have length 0.

    ``vocabulary`` is a byte-pair rank file; the session reads it once and ships it to the workers.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            yield pa.record_batch({"length": pa.array(lengths, pa.int64())})

    return docs.select(F.col("text").cast("string")).mapInArrow(encode, "length long")


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``length`` and ``documents``: how many documents encode to that many tokens."""
    return encoded_lengths(docs, vocabulary).groupBy("length").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What truncation at each length that occurs would keep.

    Returns ``context_limit``, ``documents`` (of exactly that length), ``documents_longer``,
    ``share_within`` (of documents that fit whole: the limit is that quantile of the lengths),
    ``total_tokens``, ``truncated_tokens`` (kept if all documents are cut at the limit) and
    ``cut_tokens``. Between two limits no length occurs, so ``truncated_tokens`` grows there by
    ``documents_longer`` for each token of context. An empty corpus gives no row.
    """
    rows = histogram.select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / BLOCK).alias("block"),
    )
    # Suffix sums in two steps, over blocks of lengths and inside each block, keep every window small.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.select(
        "*",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("d"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("t"),
    ).join(blocks, "block")
    longer_documents = F.col("later_documents") + F.col("d")
    cut = F.col("later_tokens") + F.col("t") - F.col("length") * longer_documents
    return sums.select(
        F.col("length").alias("context_limit"),
        "documents",
        longer_documents.alias("documents_longer"),
        (1 - longer_documents / F.col("all_documents")).alias("share_within"),
        "total_tokens",
        (F.col("total_tokens") - cut).alias("truncated_tokens"),
        cut.alias("cut_tokens"),
    )


def corpus_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Context limits of all documents; the vocabulary defaults to a file in ``$TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return context_limits(length_histogram(table(spark, folder, "documents"), path))
