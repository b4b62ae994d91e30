"""Corpus operators against brute force, on small rows with nulls, repeats, ties and clashing columns."""

import random
import re
from collections import Counter
from importlib import metadata

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    license_scan, mixing, near_duplicates, near_vectors, packing, quality_classifier, quality_rules, sharding, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, source string, id long, component string, steps int"
WORDS = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "lan mer nos pit ruk sta".split()]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: near copies, exact copies, a repeated row, odd texts and missing values."""
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (0, 60, 119)]
    texts = [" ".join(base), *near, " ".join(base).upper(), prose(2, 400), prose(3, 4), prose(3, 4), "one", "", None, " \n\t ", "ß é 東京 " * 6, prose(4, 9000)]
    made = [(i, t, ("a", "b", None)[i % 3], 1, "x", 2) for i, t in enumerate(texts)]
    return [*made, made[5], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    place = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    place[a] = min(place[a], place[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == place
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got if r["doc_id"] is not None)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    """Two changed words, far apart, leave 106 of 126 shingles in common: 84 percent."""
    pairs = []
    for k in range(30):
        one = [f"{w}{k}x{i}" for i, w in enumerate(prose(k, 120).split())]
        pairs += [(2 * k, " ".join(one)), (2 * k + 1, " ".join([*one[:40], "changed", *one[41:80], "changed", *one[81:]]))]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == list(range(0, 60, 2))


def test_coordinates_asked_for_follow_the_similarity():
    assert near_duplicates.least_matches(85) == 45
    draws = np.random.default_rng(0).binomial(near_duplicates.COORDINATES, 0.8, 200_000)
    assert (draws < near_duplicates.least_matches(80)).mean() < 0.0015


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((6, 16))
    vectors = [(centres[i % 6] + 0.12 * draw.standard_normal(16)).tolist() for i in range(90)] + [centres[0].tolist()] * 5
    rows = [(i, i % 2, v) for i, v in enumerate(vectors)]
    odd = [(900, 0, None), (901, None, vectors[0]), (902, 0, [0.0] * 16), (903, 0, [float("nan")] * 16), (904, 0, []), (905, 0, [1.0] * 3)]
    unit = np.array([v / np.linalg.norm(v) for v in np.array(vectors)])
    label = np.array([r[1] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    place = np.arange(len(rows))
    for _ in rows:
        place = np.minimum(place, np.where(linked, place, 10**6).min(axis=1))
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(frame).collect()}
    assert got == {i: (int(linked[i].sum()), int(place[i])) for i in range(len(rows))} | {o[0]: (0, o[0]) for o in odd}


def test_intervals_of_blocks_lose_no_link(spark):
    """Many small blocks over several partitions, so that the join descends through intervals and skips some."""
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((150, 12))
    vectors = np.repeat(centres, 8, axis=0) + 0.1 * draw.standard_normal((1200, 12))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.where(np.arange(1200) % 4 == 0, "b", "a")
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    place = np.arange(1200)
    for _ in range(20):
        place = np.minimum(place, np.where(linked, place, 10**6).min(axis=1))
    rows = [(i, str(label[i]), v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(frame, block=5).collect()}
    assert got == {i: (int(linked[i].sum()), int(place[i])) for i in range(1200)} and linked.any()


def test_distant_blocks_are_skipped(spark):
    near = [[x] + [0.0] * (near_vectors.LEADING - 1) for x in (0.0, 0.1, 0.25, 0.9, 0.95)]
    blocks = [("a", b"12345678", x, n + (n // 3 << near_vectors.PART)) for n, x in enumerate(near)] + [("b", b"12345678", near[0], 9)]
    frame = spark.createDataFrame(blocks, "label string, vector binary, near array<double>, block long")
    got = {(r["one"], r["other"]) for r in near_vectors.near_blocks(frame, 0.2).collect()}
    number = [b[3] for b in blocks]
    close = [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3), (3, 4), (4, 4), (5, 5)]
    assert got == {(number[i], number[j]) for i, j in close}


def test_only_pairs_with_enough_collisions_stay(spark):
    signed = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 9]), (3, [1, 2, 8, 9])], "doc_id long, marks array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert {tuple(r) for r in near_duplicates.colliding(pairs, signed, 3).collect()} == {(1, 2), (2, 3)}


def test_long_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    """Chains of texts that each differ a little from the one before, in blocks of four documents."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = [f"w{n}" for n in range(400)]
    rows = [(10 * chain + step, " ".join([f"c{chain}"] * 3 + words[step * 8 : step * 8 + 200])) for chain in range(3) for step in range(9)]
    sets = [shingles(text) for _, text in rows]
    place = {doc: doc for doc, _ in rows}
    for _ in rows:
        for (a, _), x in zip(rows, sets, strict=True):
            for (b, _), y in zip(rows, sets, strict=True):
                if 100 * len(x & y) >= 85 * len(x | y):
                    place[a] = min(place[a], place[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == place and len(set(place.values())) < len(rows)


def test_packing_places_every_id_once(docs, rows, empty):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    got = packing.pack_documents(docs, path).collect()
    want = Counter((r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1) for r in rows)
    assert Counter((r["doc_id"], r["doc_tokens"]) for r in got if r["start"] == 0) == want
    assert sum(r["length"] for r in got) == sum(n * k for (_, n), k in want.items())
    sequences = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= packing.CAPACITY
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_ids_are_the_tokenizers_and_short_texts_leave_little_empty(spark):
    """Texts made up for the test: letters that normalisation turns into a letter and a mark, before signs; many of one short length."""
    import os
    import struct
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    odd = ["İ.", "DİYARBAKIRİ, İ!", "\u0958. \ufb1d;", "ΑΣ. Straße! é, e\u0301.", "one,two;three 12.5% <|endoftext|>.", prose(5, 3000)]
    texts = odd + [" ".join(["the"] * 16)] * 3000
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    ids = [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
    for r in got:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(piece), zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))) == (r["length"], r["ids_crc32"])
    room = packing.CAPACITY * len({r["sequence_id"] for r in got})
    assert sum(r["length"] for r in got) == sum(map(len, ids)) > 0.95 * room


def test_cutting_stock_meets_the_demand_with_little_waste():
    demand = np.random.default_rng(1).integers(0, 200, 64)
    plan = packing.cutting_stock(demand)
    assert (sum(n * p for n, p in plan) == demand).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for _, p in plan)
    least = (demand * np.arange(1, 65)).sum() / 64
    assert sum(n for n, _ in plan) <= 1.25 * least


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, rows, empty):
    many = spark.createDataFrame([(i, prose(i, 5 + i % 90)) for i in range(600)], "doc_id long, text string")
    sizes = [r["b"] for r in sharding.shard(many).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 8
    got = sharding.shard(docs).collect()
    assert Counter(r["size"] for r in got) == Counter(len((r[1] or "").encode()) + 1 for r in rows)
    assert all(len({r["shard"] for r in got if r["text_crc32"] == crc}) == 1 for crc in {r["text_crc32"] for r in got})
    for s in range(8):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert sharding.shard(empty).count() == 0


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    share, caps = dict(zip(["a", "b", None], (3, 1, 2), strict=True)), {s: 2 * n for s, n in sizes.items()}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        level = left / sum(share[s] for s in open_)
        over = {s for s in open_ if level * share[s] > caps[s]}
        target |= {s: level * share[s] for s in open_}
        if not over:
            break
        for s in over:
            target[s], left = caps[s], left - caps[s]
        open_ -= over
    assert {round(r["target"], 3) for r in got} == {round(t, 3) for t in target.values()}
    for t in {r["target"] for r in got}:
        assert abs(sum(r["taken"] for r in got if r["target"] == t) - t) <= 1
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    assert mixing.mix(empty).count() == 0


def test_rule_counts_equal_brute_force(docs, rows, empty):
    got = Counter(tuple(r)[:7] for r in quality_rules.judge(docs, docs).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k for i, w in enumerate(windows) if w in twice for k in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        want[(doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)] += 1
    assert got == want
    assert quality_rules.judge(empty, empty).count() == 0


def test_all_good_documents_are_trusted(spark):
    docs = spark.range(50_000).selectExpr("id as doc_id", "'a text' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    assert quality_rules.trusted_documents(docs, labels.union(labels), None).count() == 25_000
    assert quality_rules.trusted_documents(docs, labels.union(labels)).count() == quality_rules.TRUSTED


def test_licenses(spark, docs, rows):
    texts = [(1, prose(1, 50) + "\nReleased under the MIT licence."), (2, "Some words. Licensed under the Apache License, version 2.0! More."),
             (3, "license license apache"), (4, "released under the MIT License.\nAll rights reserved.")]
    got = {r["doc_id"]: r["license"] for r in license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), least=0.7).collect()}
    assert got == {1: "MIT", 2: "Apache-2.0", 3: None, 4: "MIT"}
    assert license_scan.scan_licenses(docs).filter("license is null").count() == len(rows)


def test_whole_licences_headers_and_long_notices(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:"""
    bsd = """# Redistribution and use in source and binary forms, with or without
        # modification, are permitted provided that the following conditions are met:
        #
        # 1. Redistributions of source code must retain the above copyright notice, this
        # list of conditions and the following disclaimer."""
    header = """ * This program is free software: you can redistribute it and/or modify
        * it under the terms of the GNU {}General Public License as published by
        * the Free Software Foundation, either version {} of the License, or
        * (at your option) any later version."""
    creative = "This work is licensed under {} Creative Commons Attribution{} 4.0 International License."
    cases = [
        ("MIT", mit), ("MIT", " ".join(mit.split())), ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
        ("GPL-3.0", header.format("", 3)), ("GPL-2.0", header.format("", 2)), ("AGPL-3.0", header.format("Affero ", 3)),
        ("LGPL-3.0", header.format("Lesser ", 3)), ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("CC-BY-4.0", creative.format("a", "")), ("CC-BY-NC-4.0", creative.format("a", "-NonCommercial")),
        ("CC-BY-SA-4.0", creative.format("the", "-ShareAlike")), ("CC-BY-NC-ND-4.0", creative.format("a", "-NonCommercial-NoDerivatives")),
    ]
    whole = {}
    for name, line in license_scan.whole_texts():
        whole.setdefault(name, []).append(line)
    telling = {name: sentence for name, _, sentence in license_scan.VARIANTS}
    cases += [(name, "\n\n".join([*lines, telling.get(name, "")])) for name, lines in whole.items()]
    frame = spark.createDataFrame([(i, f"{prose(i, 30)}.\n\n{text}\n\n{prose(i + 99, 30)}") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["license"] for r in license_scan.scan_licenses(frame).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_installed_three_clause_licences_are_named(spark):
    """Licence files of installed packages, whose owners' names differ from the template's."""
    files = [f for name in ("psutil", "protobuf", "pyahocorasick") for f in (metadata.files(name) or ()) if "LICENSE" in f.name]
    texts = [text for f in files if "Neither the name of" in " ".join((text := f.locate().read_text("utf-8")).split())]
    if not texts:
        pytest.skip("no package with this licence is installed")
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["license"] for r in got.collect()} == {"BSD-3-Clause"}


def test_context_limits(spark, empty):
    lengths = [0, 3, 3, 10, 2000, 5000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "length long, documents long")
    for r in token_counts.context_limits(histogram).collect():
        limit = r["context_limit"]
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["documents_longer"] == sum(n > limit for n in lengths)
        assert r["total_tokens"] == sum(lengths)


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality_classifier, "quality")])
def test_classifiers_learn_and_survive_odd_rows(spark, docs, rows, module, label):
    """Marked words and doubled words, both made up for the test, stand for the two labels."""
    def text(i):
        words = prose(i, 60).split()
        if label == "toxic":
            return " ".join(words[:20] + ["vilebrat"] * (i % 2) + words[20:40] + ["grimlout"] * (i % 2) + words[40:])
        return " ".join(words) if i % 2 else " ".join(w for w in words[:12] for _ in range(5))

    some = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], f"doc_id long, {label} int")
    model = module.train(some, labels)
    held = [r for r in model.score(some).collect() if r["held_out"]]
    assert len(held) > 40 and sum(r["predicted"] == r["doc_id"] % 2 for r in held) >= 0.95 * len(held)
    assert model.score(docs).filter("score between 0 and 1").count() == len(rows)
    assert module.train(docs, labels.limit(0)).score(docs).count() == len(rows)
