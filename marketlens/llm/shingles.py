"""Hashes of the word shingles of a text."""

from __future__ import annotations

import numpy as np

WIDTH = 5
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _grown(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        room = max(size, 2 * len(_powers["up"]), 1 << 17)
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(room, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``width`` words; A-Z count as a-z.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    # With single blanks between words, each shingle is a stretch of the text. Differences of one
    # running sum give the hashes of all stretches.
    line = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _grown(len(line) + 1)
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum((line.astype(np.uint64) + np.uint64(1)) * up[: len(line)], out=sums[1:])
    blanks = np.flatnonzero(line == 32)
    starts = np.concatenate(([0], blanks + 1))
    ends = np.concatenate((blanks, [len(line)]))
    if len(words) >= width:
        starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(mixed((sums[ends] - sums[starts]) * down[starts]))
