"""Splits a corpus into shards of nearly equal bytes without separating equal texts.

Groups of equal texts are indivisible, which makes this a number partitioning problem. The method is
Karmarkar-Karp differencing: take the two partial partitions whose shards differ most and join them
with the shards in opposite order, so that differences cancel, until one partition is left. Blocks of
groups are differenced in parallel; the few numbers that each block leaves are differenced again.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import numbered, partitions, table

SHARDS = 8


def differencing(parts: list[list[int]]) -> list[list[int]]:
    """Where the shards of each partial partition go: one list of final shards per partition of ``parts``.

    Each of ``parts`` holds the sizes of its shards.
    """
    width = len(parts[0])
    # Of each partition the heap holds its spread and its shards by size: sizes less the smallest, and members.
    heap = []
    for i, sizes in enumerate(parts):
        order = sorted(range(width), key=sizes.__getitem__)
        low = sizes[order[0]]
        heap.append((low - sizes[order[-1]], i, [sizes[k] - low for k in order], [(i, k) for k in order]))
    heapq.heapify(heap)
    count = len(parts)
    while len(heap) > 1:
        _, _, sizes, members = heapq.heappop(heap)
        _, _, others, more = heap[0]
        joined = sorted(zip(map(int.__add__, sizes, reversed(others)), range(width), strict=True))
        low = joined[0][0]
        both = [(members[k], more[width - 1 - k]) for _, k in joined]
        heapq.heapreplace(heap, (low - joined[-1][0], count, [size - low for size, _ in joined], both))
        count += 1
    places = [[0] * width for _ in parts]
    for shard, members in enumerate(heap[0][3]):
        open_ = [members]
        while open_:
            a, b = open_.pop()
            if isinstance(a, tuple):
                open_ += (a, b)
            else:
                places[a][b] = shard
    return places


def _difference(shards: int):
    def block(_: tuple, groups: pa.Table) -> pa.Table:
        sizes = groups.column("bytes").to_pylist()
        places = differencing([[0] * (shards - 1) + [size] for size in sizes])
        return groups.append_column("part", pa.array([place[-1] for place in places], pa.int32()))

    return block


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assigns every document to one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``law`` (what the
    shards hold to: bytes), ``shard``, ``slot`` (the document's place in its shard, from 0 without gaps)
    and ``grown_shard`` (null: another number of shards is a new partition). A null text has no bytes.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same"),
    ).checkpoint()
    # Texts whose hashes collide only stay together. A group's rows are added up before the shuffle.
    blocks = partitions(spark)
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes")).withColumn("block", F.pmod("same", F.lit(blocks)).cast("int"))
    parts = groups.groupBy("block").applyInArrow(_difference(shards), "same long, bytes long, block int, part int").checkpoint()
    sizes: dict[int, list[int]] = {}
    for row in parts.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).collect():  # blocks x shards numbers
        sizes.setdefault(row["block"], [0] * shards)[row["part"]] = row["bytes"]
    order = sorted(sizes)
    places = differencing([sizes[b] for b in order]) if order else []
    ends = [(b, part, place) for b, to in zip(order, places, strict=True) for part, place in enumerate(to)]
    homes = parts.join(F.broadcast(spark.createDataFrame(ends, "block int, part int, shard int")), ["block", "part"])
    placed = rows.join(homes.select("same", "shard"), "same").checkpoint()
    return numbered(placed, ["shard"], ["doc_id", "text_crc32"], "slot", 4 * blocks).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards."""
    return shard(table(spark, folder, "documents"))
