"""Packs documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full ones and a rest. How the rests share sequences is
a cutting-stock problem, solved on the histogram of their lengths: a linear program over patterns
(how many pieces of each length fill a sequence), to which a knapsack by dynamic programming adds the
pattern worth most at the current prices, until none pays. Its size depends on the sequence length
alone. The pieces of each length are then ranked, and ranks are dealt to the slots of the patterns.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import numbered, partitions, table

CAPACITY = 2048
KINDS = 128  # the plan tells so many lengths apart
TOLERANCE = 0.005  # the plan may need so large a share of sequences more than the linear program's best
END = 1  # the id after each document
CACHED_WORDS = 400_000

ENDINGS = ".,;:!?|%&#*$"

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met.

    The tokenizer drops white space and never joins tokens across it, nor across the border between
    letters and the signs that follow them, so the parts of a text can be encoded one by one.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    def of(definition: str) -> WordEncoder:
        """The encoder of a tokenizer's JSON text; a worker process keeps it."""
        if (key := hash(definition)) not in _encoders:
            _encoders[key] = WordEncoder(definition)
        return _encoders[key]

    def _split(self, word: str) -> tuple[str, str]:
        letters = word.rstrip(ENDINGS)
        if letters.isascii() and letters.isalpha():
            return letters.lower(), word[len(letters) :]
        # Some letters become a letter and a mark when the tokenizer normalises them, and marks join the signs.
        if unicodedata.normalize("NFC", letters).lower().isalpha():
            return letters, word[len(letters) :]
        return word, ""

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.words)
        split = [self._split(word) for word in new]
        fresh = list({part for pair in split for part in pair}.difference(self.parts))
        for part, encoding in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False), strict=True):
            self.parts[part] = pack_ids(encoding.ids)
        for word, (letters, signs) in zip(new, split, strict=True):
            self.words[word] = self.parts[letters] + self.parts[signs]
        ids = b"".join(map(self.words.__getitem__, words))
        # The words met first include the frequent ones; once the memory is full, it stays as it is.
        for known, added in ((self.words, new), (self.parts, fresh)):
            if len(known) > CACHED_WORDS:
                for key in added:
                    del known[key]
        return ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Cuts every document's ids into full sequences and a rest.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``. ``definition`` is the
    tokenizer's JSON text. A null or empty text still has the id that ends a document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.ids(text.as_py() or "") + END.to_bytes(4, "little"))
                size = len(ids) // 4
                rows += [
                    (doc_id, at, min(capacity, size - at), zlib.crc32(ids[4 * at : 4 * (at + capacity)]), size)
                    for at in range(0, size, capacity)
                ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return read.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def planned_lengths(counts: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """The length that pieces of each length take in the plan: the next of at most ``kinds`` that are told apart.

    ``counts[i]`` pieces have i + 1 tokens. Few lengths stay as they are; of many, those are chosen that lie at equal steps
    of the summed square roots of the counts, which rounds up least in all.
    """
    present = np.flatnonzero(counts)
    if len(present) > kinds:
        reached = np.sqrt(counts[present]).cumsum()
        present = present[np.unique(np.searchsorted(reached, reached[-1] * np.arange(1, kinds + 1) / kinds).clip(max=len(present) - 1))]
    return present[np.searchsorted(present, np.arange(present[-1] + 1))] + 1


def best_pattern(lengths: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of a sequence with pieces of the given lengths: an unbounded knapsack."""
    value = np.zeros(room + 1)
    for length, price in zip(lengths, prices, strict=True):
        rows = -(-(room + 1) // length)
        paid = price * np.arange(rows)[:, None]
        table = np.append(value, np.zeros(rows * length - room - 1)).reshape(rows, length) - paid
        value = (np.maximum.accumulate(table) + paid).ravel()[: room + 1]
    pattern, left = np.zeros(len(lengths), int), room
    while value[left] > 1e-12:
        worth = np.where(lengths <= left, prices + value[left - lengths], -1)
        best = worth.argmax()
        pattern[best] += 1
        left -= lengths[best]
    return value[room], pattern


def cutting_stock(demand: np.ndarray, rounds: int = 3000) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern so that all demand is met: pairs of a count and a pattern.

    ``demand[i]`` pieces take i + 1 of a sequence's ``len(demand)`` tokens. Column generation with the revised
    simplex method; counts are rounded down and the few pieces left over are packed first-fit, the
    longest first. Stopping after ``rounds`` patterns leaves a valid, slightly looser plan.
    """
    kinds = np.flatnonzero(demand)
    if not len(kinds):
        return []
    # Slightly uneven demand keeps ties, and with them endless exchanges of equal patterns, away.
    room, need = len(demand), demand[kinds] + np.random.default_rng(0).uniform(0.001, 0.01, len(kinds))
    basis = np.diag(room // (kinds + 1)).astype(float)  # at first each pattern holds pieces of one length
    inverse = np.diag(1 / basis.diagonal())
    amounts = inverse @ need
    for k in range(rounds):
        value, pattern = best_pattern(kinds + 1, inverse.sum(axis=0), room)
        if value <= 1 + TOLERANCE:  # no plan can be better than this one divided by that value
            break
        column = pattern.astype(float)
        change = inverse @ column
        steps = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        amounts = np.maximum(0, amounts - steps[out] * change)
        amounts[out] = steps[out]
        basis[:, out] = column
        inverse[out] /= change[out]
        others = np.arange(len(kinds)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        if k % 50 == 49:  # rounding errors would add up: one step of Newton's method removes them
            inverse = 2 * inverse - np.einsum("ij,jk,kl->il", inverse, basis, inverse, optimize=["einsum_path", (0, 1), (0, 1)])
            amounts = np.maximum(0, inverse @ need)
    left, plan = demand.astype(int).copy(), []
    for count, column in zip(amounts, basis.T, strict=True):
        pattern = np.zeros(room, int)
        pattern[kinds] = np.rint(column).astype(int)
        used = pattern > 0
        if times := int(min(count + 1e-6, (left[used] // pattern[used]).min())):
            plan.append((times, pattern))
            left -= times * pattern
    return plan + first_fit(left)


def first_fit(left: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Fills sequences one kind at a time with the longest pieces that still fit."""
    left, plan = left.copy(), []
    while left.any():
        pattern, free = np.zeros(len(left), int), len(left)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], free // (i + 1))
            free -= pattern[i] * (i + 1)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def slots(plan: list[tuple[int, np.ndarray]]) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of which length go where.

    Rows of the planned length, its first and last rank, the first of the pattern's sequences, their
    number, and the first slot: ranks go to one slot of all sequences, then to the next slot.
    """
    rows, ranks, sequence = [], {}, 0
    for times, pattern in plan:
        slot = 0
        for i in np.flatnonzero(pattern)[::-1].tolist():
            first, count = ranks.get(i, 0), times * int(pattern[i])
            rows.append((i + 1, first, first + count - 1, sequence, times, slot))
            ranks[i] = first + count
            slot += int(pattern[i])
        sequence += times
    return rows


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: those of ``pieces``, with ``sequence_id`` and ``offset``, its place in the sequence.

    Every id of every document lies in exactly one piece. Pieces fill a sequence from offset 0 without
    gaps, never beyond ``capacity``. Equal rows are separate documents. An empty table gives no row.
    """
    spark = docs.sparkSession
    cut = pieces(docs, definition, capacity).checkpoint()
    counts = np.zeros(capacity, np.int64)
    for row in cut.groupBy("length").count().collect():  # one row per length at most
        counts[row["length"] - 1] = row["count"]
    if not counts.any():
        return cut.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    planned = planned_lengths(counts)
    demand = np.bincount(planned - 1, counts[: len(planned)], capacity).astype(np.int64)
    cut = cut.withColumn("_planned", F.get(F.lit(planned.tolist()), F.col("length").cast("int") - 1))
    places = spark.createDataFrame(
        slots(cutting_stock(demand)), "planned int, first long, last long, sequence long, sequences long, slot int"
    )
    ranked = numbered(cut, ["_planned"], ["doc_id", "start", "ids_crc32"], "rank", 4 * partitions(spark))
    # A few rows for each pattern, whose number the sequence length bounds.
    placed = ranked.join(F.broadcast(places), (F.col("_planned") == F.col("planned")) & F.col("rank").between(F.col("first"), F.col("last")))
    turn = F.col("rank") - F.col("first")
    seated = placed.withColumn("sequence_id", F.col("sequence") + turn % F.col("sequences")).withColumn(
        "seat", F.col("slot") + F.floor(turn / F.col("sequences"))
    )
    before = Window.partitionBy("sequence_id").orderBy("seat").rowsBetween(Window.unboundedPreceding, -1)
    return seated.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packs documents with the tokenizer of a file, by default one in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return pack(docs, file.read())


def corpus_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents of a folder."""
    return pack_documents(table(spark, folder, "documents"), tokenizer)
