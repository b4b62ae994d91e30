"""Finds licence notices inside documents by comparing their sentences with those of licences.

Templates are short notices, the headers of source files and the sentences of whole licence texts. Texts
are normalised (lower case, no punctuation but points inside version numbers) and cut at sentence ends
and blank lines; such a sentence is compared as a whole and line by line, since a notice may be a line of
its own or run over several. A sentence and a template are alike by the Dice coefficient of their sets of
word bigrams; set sizes alone rule most pairs out before any bigram is compared. Everything happens
inside the row with built-in functions, so nothing is shuffled, and texts without a telling word pair of
any template skip the comparison.
"""

from __future__ import annotations

import json
import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import neighbours, table

# Short notices and file headers by which texts name their licence, with the SPDX name of the licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-3.0", "either version 3 of the License, or (at your option) any later version"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("All rights reserved", "All rights reserved"),
]
TEMPLATES += [
    (name, f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by "
           f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version")
    for name, kind, version in [("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
]
for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TEMPLATES += [(f"CC-{_short}-4.0", notice) for notice in (
        f"Licensed under CC {_short} 4.0",
        f"This work is licensed under a Creative Commons {_long} 4.0 International License",
        f"To view a copy of this license, visit http://creativecommons.org/licenses/{_short.lower()}/4.0/",
    )]

# Licences whose texts lie in the folder ``licenses``. A sentence of several counts for the first of them.
WHOLE_TEXTS = ["Apache-2.0", "BSD-2-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
# Licences that have most sentences of another one, and what tells them from it.
VARIANTS = [
    ("BSD-3-Clause", "BSD-2-Clause", "Neither the name of the University nor the names of its contributors may be used to endorse or promote "
                                     "products derived from this software without specific prior written permission"),
    ("AGPL-3.0", "GPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
TEMPLATES += [(name, telling) for name, _, telling in VARIANTS]
FEWEST_PAIRS = 8  # shorter sentences of licence texts, such as headings, are found in other texts too

END = "\x01"  # of a sentence in a normalised text
LINE_ENDS = r"\n\x0B\f\r\x85\u2028\u2029"


def normalise(text: Column) -> Column:
    """Lower-case words with blanks or line ends between them and ``END`` between sentences."""
    broken = F.lower(F.regexp_replace(text, r"[.!?;:]\s+|\R[^\p{L}\p{N}]*\R", END))
    return F.regexp_replace(broken, rf"[^\p{{L}}\p{{N}}.\x01{LINE_ENDS}]+|\.(?!\p{{N}})", " ")


def words(normal: Column) -> Column:
    return F.array_remove(F.split(normal, rf"[ \x01{LINE_ENDS}]+"), "")


def bigrams(normal: Column) -> Column:
    """The hashes of all word pairs, in their order."""
    return neighbours(words(normal), lambda a, b: F.xxhash64(a, b))


def whole_texts() -> list[tuple[str, str]]:
    """Licence names and sentences of the licence texts; variants share those of the text that they are made from."""
    folder = Path(__file__).with_name("licenses")
    texts = {name: (folder / f"{name}.txt").read_text("utf-8").splitlines() for name in WHOLE_TEXTS}
    texts |= {name: texts[base] for name, base, _ in VARIANTS}
    return [(name, line) for name, lines in texts.items() for line in lines]


def _template_sets(spark: SparkSession, templates: list[tuple[str, str]], texts: list[tuple[str, str]]) -> list[dict]:
    """Each template's bigrams, by the same functions that the documents go through.

    ``own`` is 2 for a sentence of one licence, 1 for one that several share, and 0 if it names none.
    """
    rows = [(i, name, line, i >= len(templates)) for i, (name, line) in enumerate(templates + texts)]
    cut = spark.createDataFrame(rows, "i int, name string, line string, long boolean").select(
        "i", "name", "long", F.posexplode(F.split(normalise(F.col("line")), END)).alias("k", "s")
    )
    pair = neighbours(words(F.col("s")), lambda a, b: F.struct(F.xxhash64(a, b).alias("hash"), F.length(F.concat(a, b)).alias("size")))
    sets: dict[frozenset, dict] = {}
    for r in sorted(cut.select("i", "k", "name", "long", F.array_distinct(pair).alias("pairs")).collect()):
        sizes = {p["hash"]: p["size"] for p in r["pairs"]}
        if len(sizes) < (FEWEST_PAIRS if r["long"] else 1):
            continue
        known = sets.setdefault(frozenset(sizes), {"name": r["name"], "own": 2 * (r["name"] != "All rights reserved"), "sizes": sizes})
        if known["name"] != r["name"]:
            known["own"] = min(known["own"], 1)
    return list(sets.values())


def telling_pairs(sizes: dict[int, int], ratio: float) -> list[int]:
    """Bigrams of a template of which any sentence like it holds one.

    Such a sentence shares at least ``ratio`` of the template's bigrams, so it can't miss all of any
    set that is larger than the rest; the longest are the rarest.
    """
    missing = len(sizes) - math.ceil(len(sizes) * ratio - 1e-9)
    return sorted(sizes, key=lambda p: (-sizes[p], p))[: missing + 1]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``license``, ``dice`` and ``notices``.

    ``notices`` lists, in reading order, each sentence or line whose best template reaches the Dice
    coefficient ``least``: ``{dice, license, notice}``, the notice being the normalised sentence. One that
    runs over several lines is left out if a line of it names the same licence. ``license`` and ``dice``
    are those of the best notice: sentences that no other licence has come first, then the most alike, then the
    last name. They are null without a notice, as for null and empty texts. ``templates`` are pairs of a
    licence name and a notice, by default ``TEMPLATES`` and the sentences of the licence texts.
    """
    sets = _template_sets(docs.sparkSession, templates or TEMPLATES, [] if templates else whole_texts())
    if not sets:
        raise ValueError("no template has two words in a sentence")
    listed = json.dumps([{"name": t["name"], "own": t["own"], "n": len(t["sizes"]), "pairs": list(t["sizes"])} for t in sets])
    known = F.from_json(F.lit(listed), "array<struct<name: string, own: int, n: int, pairs: array<bigint>>>")
    sizes = [len(t["sizes"]) for t in sets]
    ratio = least / (2 - least)  # sets whose sizes differ more can't reach the coefficient
    # As one literal, not thousands of them, which would take long to plan.
    telling = F.from_json(F.lit(json.dumps(sorted({pair for t in sets for pair in telling_pairs(t["sizes"], ratio)}))), "array<bigint>")

    def tells(pairs: Column) -> Column:
        return F.coalesce(F.arrays_overlap(pairs, telling), F.lit(False))

    def best(piece: Column) -> Column:
        def dice(template: Column) -> Column:
            n, m = F.size(piece["pairs"]), template["n"]
            near = (n >= m * ratio) & (n * ratio <= m)
            common = F.size(F.array_intersect(piece["pairs"], template["pairs"]))
            return F.when(near, 2.0 * common / (n + m)).otherwise(0.0)

        return F.array_max(F.transform(known, lambda t: F.struct(
            dice(t).alias("dice"), t["own"].alias("own"), t["name"].alias("license"), piece["notice"].alias("notice")
        )))

    def found(parts: Column) -> Column:
        """The notices among some sentences or lines."""
        pieces = F.transform(parts, lambda s: F.struct(
            F.array_join(words(s), " ").alias("notice"), F.array_distinct(bigrams(s)).alias("pairs")
        ))
        fitting = F.filter(pieces, lambda p: F.size(p["pairs"]).between(min(sizes) * ratio, max(sizes) / ratio) & tells(p["pairs"]))
        return F.filter(F.transform(fitting, best), lambda x: x["dice"] >= least)

    def both(sentence: Column) -> Column:
        lines = F.split(sentence, r"\R")
        whole = F.filter(F.array(sentence), lambda _: F.size(lines) > 1)
        return F.struct(found(lines).alias("lines"), found(whole).alias("whole"))

    joined = F.transform(F.transform(F.split("normal", END), both), lambda b: F.concat(
        b["lines"], F.filter(b["whole"], lambda w: ~F.exists(b["lines"], lambda x: x["license"] == w["license"]))
    ))
    read = docs.select("doc_id", normalise(F.col("text").cast("string")).alias("normal"))
    listed_notices = F.when(tells(bigrams(F.col("normal"))), F.flatten(joined)).otherwise(F.array())
    top = F.array_max(F.transform("all", lambda x: F.struct(x["own"].alias("own"), x["dice"].alias("dice"), x["license"].alias("license"))))
    return read.select("doc_id", listed_notices.alias("all")).select(
        "doc_id", top["license"].alias("license"), top["dice"].alias("dice"),
        F.transform("all", lambda x: F.struct(x["dice"].alias("dice"), x["license"].alias("license"), x["notice"].alias("notice"))).alias("notices"),
    )


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
