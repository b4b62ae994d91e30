"""Hashes of words and of runs of words, for all texts of an Arrow column at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

FACTOR = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
STEP = 0xD6E8FEB86659FD93
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor and of its inverse, modulo 2**64."""
    known = _tables.get(factor)
    if known is None or len(known[0]) < size:
        both = []
        for base in (factor, pow(factor, -1, 1 << 64)):
            steps = np.full(max(size, 1 << 17), base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        known = _tables[factor] = tuple(both)
    return known


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Runs:
    """Hashes of any runs of a sequence of numbers, from differences of one running sum."""

    def __init__(self, values: np.ndarray, factor: int = FACTOR):
        self.up, self.down = _powers(factor, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * self.up[: len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, one text after the other, and where each text starts, with the end."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[starts[0] : starts[-1]], (starts - starts[0]).astype(np.int64)


def word_places(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin and end. ``gaps`` marks the bytes, by value, that part words; texts part them too."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gaps[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[starts] = True
    return np.flatnonzero(inside & (~before | fresh)), np.flatnonzero(before & (~inside | fresh))


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cuts batches where the bytes of their ``text`` pass ``most``, so that only a longer text needs more memory."""
    for batch in batches:
        if len(batch):
            parts = text_bytes(batch["text"])[1][:-1] // most
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(parts)) + 1, [len(batch)]))
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)
