"""Finds near copies among embeddings by an epsilon grid order join.

Vectors are sorted by the grid cells of their leading principal dimensions, a cell being as wide as
two linked unit vectors can lie apart. The sorted sequence is cut into blocks, and the blocks into ever
longer intervals. The join begins with the whole sequence against itself and goes on with the parts of
those intervals whose surrounding boxes come close enough; distant ones are skipped with all they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import table
from marketlens.llm.links import spanning_links
from marketlens.operators.components import components

LEADING = 8  # principal dimensions that boxes are told in
GRID = 3  # of these, the ones that the order follows
BLOCK = 1000
SPLIT = 3  # bits of a block's number that tell the parts of an interval: eight parts
PART = 32  # bits of a block's number below those of its partition
FITTED = 4096  # vectors that the principal dimensions are fitted on; they affect speed only


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; null where a vector can't be compared."""
    for batch in batches:
        out = []
        for vector in batch.column(2):
            values = np.array([np.nan if x is None else x for x in vector.as_py() or []], float)
            length = np.sqrt(values @ values) if len(values) and np.isfinite(values).all() else 0.0
            if length and not np.isfinite(length):  # the squares overflow
                values = values / np.abs(values).max()
                length = 1.0
            out.append(values.tobytes() if length else None)
        yield pa.record_batch({"vec_id": batch.column(0), "label": batch.column(1), "vector": pa.array(out, pa.binary())})


def _unit(vectors: pa.ChunkedArray | pa.Array | list[bytes]) -> np.ndarray:
    data = vectors if isinstance(vectors, list) else vectors.to_pylist()
    rows = np.frombuffer(b"".join(data)).reshape(len(data), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _project(axes: dict[int, np.ndarray], width: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros((batch.num_rows, LEADING))
            vectors = batch.column("vector").to_pylist()
            for size in set(map(len, vectors)):
                of = [i for i, v in enumerate(vectors) if len(v) == size]
                if size in axes:
                    found = _unit([vectors[i] for i in of]) @ axes[size]
                    near[of, : found.shape[1]] = found
            grid = np.floor(near[:, :GRID] / width).astype(np.int32)
            columns = {f"c{i}": pa.array(grid[:, i]) for i in range(GRID)}
            yield pa.RecordBatch.from_pydict({**{n: batch.column(n) for n in batch.schema.names}, **columns, "near": pa.array(list(near), pa.list_(pa.float64()))})

    return cells


def _cut(most: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the blocks of a sorted partition along the whole sequence, each of one label and vector size."""
        block, key, filled = (TaskContext.get().partitionId() << PART) - 1, None, 0
        for batch in batches:
            blocks = []
            for label, vector in zip(*(batch.column(n).to_pylist() for n in ("label", "vector")), strict=True):
                if key != (label, len(vector)) or filled == most:
                    block, key, filled = block + 1, (label, len(vector)), 0
                filled += 1
                blocks.append(block)
            yield batch.append_column("block", pa.array(blocks, pa.int64()))

    return cut


def near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """``one`` and ``other``: the blocks, of one label and vector size, whose boxes are at most ``width`` apart.

    A pair of intervals that is close enough gives way to the pairs of their parts, down to single blocks.
    """
    sides = [F.min(F.col("near")[i]).alias(f"lo{i}") for i in range(LEADING)] + [F.max(F.col("near")[i]).alias(f"hi{i}") for i in range(LEADING)]
    boxes = blocks.groupBy("label", F.length("vector").alias("bytes"), "block").agg(*sides).checkpoint()
    longest, last = boxes.agg(F.max(F.col("block") % 2**PART), F.max(F.shiftright("block", PART))).first()
    shifts = [*range(0, max(1, (longest or 0).bit_length()), SPLIT), *range(PART, PART + (last or 0).bit_length(), SPLIT)]

    gap = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"x.lo{i}") - F.col(f"y.hi{i}"), F.col(f"y.lo{i}") - F.col(f"x.hi{i}")), 2) for i in range(LEADING)), F.lit(0.0))
    kind, above = ["label", "bytes"], 63  # the whole sequence
    pairs = boxes.select(*kind, F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("other")).distinct()
    for shift in reversed(shifts):
        around = [F.min(f"lo{i}").alias(f"lo{i}") for i in range(LEADING)] + [F.max(f"hi{i}").alias(f"hi{i}") for i in range(LEADING)]
        parts = boxes.groupBy(*kind, F.shiftright("block", shift).alias("part")).agg(*around)
        parts = parts.withColumn("whole", F.shiftright("part", above - shift))
        left, right = (parts.withColumnRenamed("whole", side).alias(name) for side, name in (("one", "x"), ("other", "y")))
        pairs = (
            pairs.join(left, [*kind, "one"]).join(right, [*kind, "other"])
            .filter((F.col("x.part") <= F.col("y.part")) & (gap <= width * width))
            .select(*kind, F.col("x.part").alias("one"), F.col("y.part").alias("other")).checkpoint()
        )
        above = shift
    return pairs.select("one", "other")


def _compare(least: float):
    def links(key: tuple, group: pa.Table) -> pa.Table:
        """For each vector how many rows it links with in the other block, and a tree of the links."""
        one, other = (x.as_py() for x in key)
        group = group.sort_by("first")
        block = group.column("block").to_numpy()
        ids, counts, unit = group.column("first").to_numpy(), group.column("copies").to_numpy(), _unit(group.column("vector"))
        linked = unit @ unit.T >= least
        if one != other:
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        return pa.table({"a": ids, "b": ids[spanning_links(linked)], "links": (linked @ counts).astype(np.int64)})

    return links


def near_vectors(vectors: DataFrame, least: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Links vectors of equal labels whose cosine is ``least`` or more, and groups them by links.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    id reachable, itself included) and ``kept`` (whether that is itself). Rows without a label, and null,
    empty, zero or non-finite vectors link with nothing; vectors of different sizes don't link.
    ``block`` vectors are compared with as many others in one task.
    """
    width = float(np.sqrt(2 - 2 * least)) + 1e-9
    read = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    rows = read.mapInArrow(_read, "vec_id long, label string, vector binary").checkpoint()
    # Exact copies are one vector from here on, however many there are.
    usable = rows.filter("vec_id is not null and label is not null and vector is not null")
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    axes: dict[int, list[bytes]] = {}
    for row in classes.orderBy(F.xxhash64("first")).limit(FITTED).select("vector").collect():
        axes.setdefault(len(row["vector"]), []).append(bytes(row["vector"]))
    leading = {size: np.linalg.svd(_unit(some) - _unit(some).mean(axis=0), full_matrices=False)[2][:LEADING].T for size, some in axes.items()}

    cells = [f"c{i}" for i in range(GRID)]
    schema = "label string, vector binary, first long, copies long, " + ", ".join(f"{c} int" for c in cells) + ", near array<double>"
    order = ["label", F.length("vector"), *cells, "first"]
    placed = classes.mapInArrow(_project(leading, width), schema).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = placed.mapInArrow(_cut(block), schema + ", block long").checkpoint()

    pairs = near_blocks(blocks, width)
    members = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    found = (
        members.join(blocks.select("block", "first", "copies", "vector"), "block")
        .groupBy("one", "other").applyInArrow(_compare(least), "a long, b long, links long").checkpoint()
    )

    groups = components(found.select("a", "b"))
    direct = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    known = classes.join(direct, "first", "left").join(groups, F.col("first") == F.col("id"), "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("group")
    )
    component = F.coalesce("group", "vec_id")
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def corpus_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(table(spark, folder, "embeddings"))
