"""Repairs of conversations against a search through all edits. All chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

from marketlens.llm import conversation_repair
from marketlens.llm.conversation_repair import repair_conversations, with_all_conversations

SCHEMA = "conv_id long, turn long, role string, text string, ways string"
FINE = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Uniform-cost search over whole edit strings: the cheapest that is first by ASCII, and the messages it leaves."""
    found, heap, done = faults(rows), [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(rows) and FINE.fullmatch(initials):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
        if (at, initials, audit) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials, audit))
        if len(audit) < len(rows) + 4:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, kept))
            if found[at] in ("", "truncated"):
                more = 5 * (found[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, (*kept, (new, text))))


def made_up(seed):
    draw = random.Random(seed)
    rows = [(draw.choice([None, 1, 2, 3, 5, 9]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
             draw.choice(["Hi.", "Why?", "Well", " \t", "Yes!", f"No {seed}."])) for _ in range(draw.randrange(1, 7))]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_equal_a_search_through_all_edits(spark):
    talks = {seed: made_up(seed) for seed in range(150)}
    rows = [(i, *row, "clash") for i, talk in talks.items() for row in talk]
    random.Random(0).shuffle(rows)
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        cost, audit, left = cheapest(talk)
        assert (got[i]["cost"], got[i]["audit"]) == (cost, audit), talk
        assert got[i]["repaired_sha256"] == hashlib.sha256(left.encode()).hexdigest()
        found = faults(talk)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        turns = {t for t, _, _ in talk if t is not None}
        assert got[i]["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert got[i]["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_nulls_empty_tables_and_conversations_without_rows(spark):
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", ""), (None, 2, None, None, ""), (2**60 + 1, None, "user", "Hi.", "")], SCHEMA)
    ids = rows.select("conv_id").union(spark.createDataFrame([(7,)], "conv_id long"))
    got = {r["conv_id"]: r for r in with_all_conversations(repair_conversations(rows), ids).collect()}
    assert got.keys() == {None, 2**60 + 1, 7}
    assert (got[None]["blank"], got[None]["audit"]) == (1, "DD")
    assert (got[7]["cost"], got[7]["audit"], got[7]["repaired_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(rows.limit(0)).count() == 0


def test_a_long_conversation_passes_through_disk():
    talk = conversation_repair._Conversation("long")
    lines = [(("user", "assistant")[turn % 2], f"Line {turn}.") for turn in range(300_000)]
    for turn, (role, text) in enumerate(lines):
        talk.add(turn, role, text, False)
    *_, cost, audit, digest = talk.result()
    assert (cost, audit) == (0, "K" * len(lines))
    assert digest == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
