"""Repairs the structure of conversations with the cheapest edits: the system may open, then user and assistant alternate.

Each conversation is read as a stream in the order of its turns. For each place that a repaired
conversation can stand at, the stream carries the cheapest way to get there: its cost, its running hash and,
in a file that moves to disk when it grows, one byte a row that tells the way back. So a conversation may have any
number of rows. Its hash depends on all texts in order, which is why one task reads the whole conversation.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SCHEMA = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
NO_ROWS = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}

# Places in a repaired conversation: at its start, or after a system, user or assistant message.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LAST_INSERTS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
DELETE, REROLE, INSERT, UNFINISHED = 2, 1, 5, 5
# From one place any other's continuation can be copied for at most this much, so dearer ways are given up.
HOPELESS = 2 * INSERT + DELETE
EDITS = ["I" * inserts + edit for inserts in range(3) for edit in "DKR"]


def _due(place: int) -> int:
    return AFTER[place, DUE[place][0]]


def _edited(place: int, edits: str, initial: str, unfinished: bool) -> tuple[int, int] | None:
    """The place and cost after ``edits``, of which the last treats a row; None where the row can't be kept."""
    for _ in edits[:-1]:
        place = _due(place)
    cost = INSERT * (len(edits) - 1)
    if edits[-1] == "D":
        return place, cost + DELETE
    cost += UNFINISHED * unfinished
    if edits[-1] == "R":
        return _due(place), cost + REROLE
    return (AFTER[place, initial], cost) if (place, initial) in AFTER else None


@lru_cache(maxsize=100_000)
def _advance(ways: tuple, initial: str, fault: str) -> tuple[tuple, int, bytes]:
    """The best ways after one more row: them, what the cheapest costs more than before, and the steps back.

    A way is (place, cost above the cheapest, where it comes from, edits). Ways are sorted by their edits
    so far; no way's edits begin another's, so this order stays whatever follows.
    """
    best = {}
    for rank, (place, cost, _, _) in enumerate(ways):
        for edits in EDITS:
            if fault in ("blank", "duplicate") and edits[-1] != "D":
                continue
            step = _edited(place, edits, initial, fault == "truncated")
            if step:
                found = (cost + step[1], rank, edits, place)
                best[step[0]] = min(best.get(step[0], found), found)
    least = min(found[0] for found in best.values())
    kept = sorted((rank, edits, place, cost, came) for place, (cost, rank, edits, came) in best.items() if cost <= least + HOPELESS)
    back = bytearray(len(PLACES))
    for _, edits, place, _, came in kept:
        back[place] = came * len(EDITS) + EDITS.index(edits)
    return tuple((place, cost - least, came, edits) for _, edits, place, cost, came in kept), least, bytes(back)


class _Conversation:
    """What is known of a conversation after the rows read so far."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.turns = self.rows = self.cost = 0
        self.initial = None
        self.ways = ((START, 0, START, ""),)
        self.hashes = {START: (hashlib.sha256(), "")}
        self.back = tempfile.SpooledTemporaryFile(max_size=1 << 20)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        said = text.strip(SPACES)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else ""
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.rows and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        self.ways, dearer, back = _advance(self.ways, initial, fault)
        self.cost += dearer
        self.back.write(back)
        self.rows += 1
        self.hashes = {place: self._said(came, edits, role, text) for place, _, came, edits in self.ways}

    def _said(self, place: int, edits: str, role: str = "", text: str = "") -> tuple:
        """The running hash of a way after further edits, and what separates the next message."""
        running, gap = self.hashes[place]
        if edits == "D":
            return running, gap
        running = running.copy()
        for edit in edits:
            if edit == "D":
                continue
            message = f"{role}:{text}" if edit == "K" else f"{DUE[place]}:{text if edit == 'R' else ''}"
            running.update(f"{gap}{message}".encode("utf-8", "surrogatepass"))
            gap = "\n"
            place = place if edit == "K" else _due(place)
        return running, gap

    def _audit(self, place: int) -> str:
        """The edits that led to a place, read backwards in blocks."""
        parts, end, width = [], self.rows, len(PLACES)
        while end:
            start = max(0, end - 65_536)
            self.back.seek(start * width)
            block = self.back.read((end - start) * width)
            edits = []
            for row in range(end - start - 1, -1, -1):
                place, edit = divmod(block[row * width + place], len(EDITS))
                edits.append(EDITS[edit])
            parts.append("".join(reversed(edits)))
            end = start
        return "".join(reversed(parts))

    def result(self) -> tuple:
        ends = [(cost + INSERT * len(LAST_INSERTS[place]), rank, place) for rank, (place, cost, _, _) in enumerate(self.ways)]
        dearer, _, place = min(ends)
        running, _ = self._said(place, LAST_INSERTS[place])
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        audit = self._audit(place) + LAST_INSERTS[place]
        self.back.close()
        return (self.conv_id, gaps, *self.counts.values(), self.cost + dearer, audit, running.hexdigest())


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    current = None
    for batch in batches:
        done = []
        for conv_id, has_turn, turn, role, text, repeated in batch.itertuples(index=False):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv_id)
            current.add(turn if has_turn else None, role, text, repeated)
        yield pd.DataFrame(done, columns=names)
    if current is not None:
        yield pd.DataFrame([current.result()], columns=names)


def _or_blank(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``): faults, cheapest repair and its hash.

    A row's first fault counts: ``blank`` without a visible character, ``duplicate`` if the conversation has the same role
    and text earlier, ``truncated`` if the last visible character isn't one of ``.!?``. ``gaps`` are turn numbers missing
    between the first and the last; ``illegal`` are neighbours whose roles don't follow each other.

    ``audit`` lists the edits: Keep (free), Rerole to user or assistant (1), Delete (2), Insert an empty user or
    assistant message (5). Blank and duplicate rows must go; a truncated row that stays costs 5. Of equally cheap edits the first
    by ASCII count. What remains is nothing, or pairs of user and assistant messages that a system message may precede.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    A null role or text counts as one blank; null turns come first and leave no gaps. Rows of the same turn are ordered by role and
    text. Rows without a ``conv_id`` form one conversation. A role that begins with none of s, u and a is never kept as it is.
    """
    kind = rows.schema["conv_id"].dataType
    turn = F.col("turn").cast("long")
    read = rows.select(
        F.col("conv_id").cast("string"), turn.isNotNull().alias("has_turn"), F.coalesce(turn, F.lit(0)).alias("turn"), _or_blank("role"), _or_blank("text")
    )
    # Equal messages meet by a digest, which spreads the rows of a large conversation over all tasks.
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("has_turn", "turn")
    marked = read.withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "has_turn", "turn", "role", "text", "repeated")
    return ordered.mapInPandas(_repaired, SCHEMA).withColumn("conv_id", F.col("conv_id").cast(kind))


def with_all_conversations(repaired: DataFrame, ids: DataFrame) -> DataFrame:
    """Adds the conversations of ``ids`` that have no rows left: no faults, no edits, the hash of nothing."""
    found = repaired.withColumnRenamed("conv_id", "_repaired")
    joined = ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_repaired")), "left").drop("_repaired")
    return joined.fillna(0, [c for c in joined.columns if c != "conv_id"]).fillna(NO_ROWS)
