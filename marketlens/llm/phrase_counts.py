"""A weighted acyclic automaton of word pairs and triples: reading a phrase leads to its count.

States are the beginnings of phrases, arcs are words in sorted order, and an arc's weight is how often the phrase that it
completes occurs. Everything lies in flat arrays, one level of arcs after the other, so an automaton is small to store and send.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class PhraseCounts:
    """Arcs of pairs ``first``-``second`` with ``weight``, and of their ``fan`` continuations ``third`` with ``deeper`` weights."""

    first: np.ndarray
    second: np.ndarray
    weight: np.ndarray
    fan: np.ndarray
    third: np.ndarray
    deeper: np.ndarray

    @staticmethod
    def build(first: np.ndarray, second: np.ndarray, third: np.ndarray, goes_on: np.ndarray, n: np.ndarray | None = None) -> PhraseCounts:
        """Adds ``n`` occurrences (one by default) of each phrase, in sorted order; where ``goes_on`` is false it ends after two words."""
        n = np.ones(len(first), np.int64) if n is None else n
        order = np.lexsort((third, goes_on, second, first))
        first, second, third, goes_on, n = (column[order] for column in (first, second, third, goes_on, n))
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        pairs = np.flatnonzero(new)
        new[1:] |= (third[1:] != third[:-1]) | (goes_on[1:] != goes_on[:-1])
        phrases = np.flatnonzero(new)
        sums = np.concatenate(([0], np.cumsum(n)))
        counts = np.diff(sums[np.append(phrases, len(n))])
        going = goes_on[phrases]
        before = np.concatenate(([0], np.cumsum(going)))
        fan = np.diff(before[np.searchsorted(phrases, np.append(pairs, len(n)))])
        return PhraseCounts(first[pairs], second[pairs], np.diff(sums[np.append(pairs, len(n))]), fan, third[phrases[going]], counts[going])

    @staticmethod
    def union(parts: list[PhraseCounts]) -> PhraseCounts:
        """The automaton of all phrases of ``parts``, with their weights added up."""
        nothing = np.empty(0, np.int64)
        columns = [(nothing, nothing, nothing, nothing.astype(bool), nothing)]
        for part in parts:
            pair = np.repeat(np.arange(len(part.first)), part.fan)
            ended = part.weight - np.bincount(pair, part.deeper, len(part.first)).astype(np.int64)
            short = np.flatnonzero(ended)
            columns.append((
                np.concatenate((part.first[pair], part.first[short])), np.concatenate((part.second[pair], part.second[short])),
                np.concatenate((part.third, np.zeros(len(short), part.third.dtype))),
                np.arange(len(pair) + len(short)) < len(pair), np.concatenate((part.deeper, ended[short])),
            ))
        return PhraseCounts.build(*(np.concatenate(column) for column in zip(*columns)))

    def frequent(self, least: int) -> PhraseCounts:
        """Only the phrases that occur ``least`` times or more; then those that begin them do too."""
        pair, deep = self.weight >= least, self.deeper >= least
        owner = np.repeat(np.arange(len(self.first)), self.fan)[deep]
        fan = np.bincount(owner, minlength=len(self.first))[pair]
        return PhraseCounts(self.first[pair], self.second[pair], self.weight[pair], fan, self.third[deep], self.deeper[deep])

    def split(self, parts: np.ndarray) -> dict[int, PhraseCounts]:
        """One automaton for each number in ``parts``, which deals the pairs."""
        order = np.argsort(parts, kind="stable")
        edges = np.flatnonzero(np.diff(parts[order], prepend=-1))
        starts = np.concatenate(([0], np.cumsum(self.fan)))
        found = {}
        for start, end in zip(edges, np.append(edges[1:], len(order))):
            rows = order[start:end]
            fan = self.fan[rows]
            below = np.repeat(starts[rows] - (np.cumsum(fan) - fan), fan) + np.arange(fan.sum())
            found[int(parts[rows[0]])] = PhraseCounts(
                self.first[rows], self.second[rows], self.weight[rows], fan, self.third[below], self.deeper[below]
            )
        return found

    def pack(self) -> bytes:
        """Words as they are, counts in four bytes; a part of a corpus has fewer than 2**32 words."""
        sizes = np.array([len(self.first), len(self.third)], np.int64).tobytes()
        counts = (self.weight, self.fan, self.deeper)
        return sizes + b"".join(w.tobytes() for w in (self.first, self.second, self.third)) + b"".join(c.astype(np.uint32).tobytes() for c in counts)

    @staticmethod
    def unpack(data: bytes) -> PhraseCounts:
        pairs, triples = np.frombuffer(data, np.int64, 2)
        at, read = 16, []
        for size, kind in ((pairs, np.int64), (pairs, np.int64), (triples, np.int64), (pairs, np.uint32), (pairs, np.uint32), (triples, np.uint32)):
            read.append(np.frombuffer(data, kind, size, at))
            at += size * np.dtype(kind).itemsize
        first, second, third, *counts = read
        weight, fan, deeper = (c.astype(np.int64) for c in counts)
        return PhraseCounts(first, second, weight, fan, third, deeper)
