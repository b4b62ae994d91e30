"""Phrases and their counts against plain counting in Python."""

import random
import re
from collections import Counter

import numpy as np

from marketlens.llm.collocations import collocations
from marketlens.llm.phrase_counts import PhraseCounts

SCHEMA = "lang string, text string, word string, part int, n long, score long"


def brute_force(rows, most=2000):
    counts = {}
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                mine.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in often.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


def made_up():
    draw = random.Random(3)
    words = ["new", "New", "york", "é", "東京", "the", "of", "a", "b", "c"] + [f"w{i}" for i in range(30)]
    texts = ["".join(draw.choice(words) + draw.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", " \x0b"]) for _ in range(draw.randrange(400))) for _ in range(300)]
    return [(draw.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), (None, "!?"), ("fr", "a b c"), ("en", "new york city " * 3000)]


def test_equals_plain_counting(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, "clash", 1, 1, 1) for r in rows], SCHEMA).repartition(6)
    assert sorted(tuple(r) for r in collocations(docs).collect()) == brute_force(rows)
    assert sorted(tuple(r) for r in collocations(docs, most=7).collect()) == brute_force(rows, 7)
    assert collocations(docs.limit(0)).count() == 0


def test_united_cut_and_packed_automata_keep_all_counts():
    draw = np.random.default_rng(1)
    found = []
    for _ in range(5):
        first, second, third = draw.integers(0, 6, (3, 400))
        goes_on = draw.random(400) < 0.8
        found.append((first, second, np.where(goes_on, third, 0), goes_on))
    expected = Counter()
    for phrases in found:
        for x, y, z, more in zip(*(c.tolist() for c in phrases)):
            expected.update([(x, y), (x, y, z)] if more else [(x, y)])
    built = [PhraseCounts.build(*phrases) for phrases in found]
    parts = [part for counts in built for part in counts.split(np.arange(len(counts.first)) % 3).values()]
    whole = PhraseCounts.union([PhraseCounts.unpack(part.pack()) for part in parts])
    owner = np.repeat(np.arange(len(whole.first)), whole.fan)
    got = {(x, y): n for x, y, n in zip(whole.first.tolist(), whole.second.tolist(), whole.weight.tolist())}
    got |= {(*p, z): n for p, z, n in zip(zip(whole.first[owner].tolist(), whole.second[owner].tolist()), whole.third.tolist(), whole.deeper.tolist())}
    assert got == expected
