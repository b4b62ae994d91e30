"""Removal of repeated passages against a comparison of all windows."""

import hashlib
import random
import re

from marketlens.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, version string, at int, fresh string"


def brute_force(texts):
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up():
    draw = random.Random(5)

    def prose(n, letters="abcdefghij"):
        return [draw.choice(letters) + draw.choice(letters) for _ in range(n)]

    shared = [prose(n) for n in (19, 20, 21, 35, 60, 300)]
    texts = {i: " ".join(prose(draw.randrange(60)) + draw.choice(shared) + prose(draw.randrange(60)) + draw.choice(shared)) for i in range(300)}
    # Few different words: windows that repeat at a short distance, and anchors with equal hashes.
    texts |= {300 + i: " ".join(prose(draw.randrange(15, 60), "ab")) for i in range(60)}
    texts |= {400: "x " * 500, 401: "x y " * 40, 402: None, 403: "", 404: " \n\t", 405: "é 東京   ß " * 15, 406: "x " * 19, 407: "X " * 30, 408: texts[3], 409: " ".join(prose(20_000))}
    return texts | {410: texts[409]}


def test_equals_a_comparison_of_all_windows(spark):
    texts = made_up()
    rows = [(i, t, "clash", 1, "clash") for i, t in texts.items()]
    random.Random(0).shuffle(rows)
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], hashlib.sha256(r["kept_text"].encode()).hexdigest()) for r in got} == brute_force(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(1, long), (1, long), (1, other), (2, other), (None, "short"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [("1", 30, 0), ("1", 30, 0), ("1", 30, 0), ("2", 30, 30), ("None", 0, 0), ("None", 1, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
