"""Names that hold one product twice: cut-off names, and names changed or written differently."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import clean_name
from marketlens.plans.offers import composed

CUT_END = r"(?U)(\.\.\.|…)\s*$"
STEM_END = r"(?U)[…\s]+$"
FACTOR = 0x9E3779B97F4A7C15  # odd, so that its powers stay apart modulo 2**64


def restore_cut_names(listings: DataFrame) -> DataFrame:
    """The full name of each name that was only ever listed cut off, if exactly one full name of its source begins like it.

    ``listings`` has ``source`` and ``name_raw``. Full names are counted under each of their beginnings that is as long as
    some stem, before they meet the stems: a beginning that many names share is one row then.
    """
    names = listings.select("source", clean_name(F.col("name_raw")).alias("name"), F.col("name_raw").rlike(CUT_END).alias("cut"))
    known = names.filter("name is not null").groupBy("source", "name").agg(F.bool_and("cut").alias("cut"), F.count(F.lit(1)).alias("listings")).checkpoint()
    stems = known.filter("cut").withColumn("stem", F.regexp_replace("name", STEM_END, "")).filter("stem <> ''")
    # The lengths that occur are no more than the longest name has characters.
    lengths = F.lit([row["n"] for row in stems.select(F.length("stem").alias("n")).distinct().collect()] or [0])
    begun = known.filter("not cut").select("source", "name", F.explode(F.filter(lengths, lambda n: n <= F.length("name"))).alias("n"))
    found = begun.groupBy("source", F.left("name", "n").alias("stem")).agg(F.count(F.lit(1)).alias("candidates"), F.min("name").alias("only"))
    return stems.join(found, ["source", "stem"], "left").select(
        "source", "name", F.when(F.col("candidates") == 1, F.col("only")).alias("full_name"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "listings",
    )


def shortened(name: str, most: int) -> np.ndarray:
    """Hashes of a name with up to ``most`` (0 to 2) characters left out, each once."""
    letters = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    size = len(letters)
    powers = np.full(size + 1, FACTOR, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    back = np.uint64(pow(FACTOR, -1, 1 << 64))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(letters * powers[:size], out=sums[1:])
    found = [sums[-1:]]
    if most > 0 and size:
        found.append(sums[:-1] + (sums[-1] - sums[1:]) * back)
    if most > 1 and size > 1:
        i, j = np.triu_indices(size, 1)
        found.append(sums[i] + (sums[j] - sums[i + 1]) * back + (sums[-1] - sums[j + 1]) * back * back)
    return np.unique(np.concatenate(found))


def renamed_products(names: DataFrame, k: int = 2) -> DataFrame:
    """Pairs of one source's names that at most ``k`` (0 to 2) edits of single characters turn into each other.

    Case and accents' composition don't count. Pairs also need the same digits in the same order, and a distance of at most
    a tenth of the shorter name. Names so alike become equal when each loses as many characters as there are edits; they
    only meet under such shortened forms, so a phrase that many names share brings nobody together.
    """
    if not 0 <= k <= 2:
        raise ValueError("k must be 0, 1 or 2")
    digits = F.regexp_replace("plain", "[^0-9]", "")
    stored = (
        names.filter("source is not null and name is not null").select("source", "name").distinct()
        .withColumn("plain", F.lower(composed(F.col("name"))))
        .withColumns({"group": F.xxhash64("source", digits), "id": F.xxhash64("source", "plain")}).checkpoint()
    )

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                # The shorter name of a pair binds both, so each may lose what its own length allows.
                found = [shortened(name, min(k, len(name) // 10)) for name in part["plain"].to_pylist()]
                sizes = [len(forms) for forms in found]
                group, ids = (np.repeat(part[c].to_numpy(), sizes) for c in ("group", "id"))
                forms = np.concatenate(found).view(np.int64) ^ group
                yield pa.record_batch([pa.array(forms), pa.array(ids)], names=["form", "id"])

    # Small rows with many forms each: a set number of parts keeps them from being made in one task.
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = stored.select("source", "plain", "group", "id").distinct()
    forms = plain.repartition(parts, "id").mapInArrow(shorten, "form long, id long")
    # Spark takes the forms for as small as their names and would broadcast them, so they are merged on both sides.
    met = forms.join(forms.select("form", F.col("id").alias("other")).hint("merge"), "form").filter("id < other").select("id", "other").distinct()
    # Hashes only bring names together; what they are is compared here.
    first = plain.select("id", "source", F.col("plain").alias("a"), digits.alias("digits"))
    second = plain.select(F.col("id").alias("other"), F.col("source").alias("_source"), F.col("plain").alias("b"), digits.alias("_digits"))
    close = met.join(first, "id").join(second, "other").filter("source = _source and digits = _digits").withColumn("distance", F.levenshtein("a", "b")).filter(
        (F.col("distance") <= k) & (F.col("distance") * 10 <= F.least(F.length("a"), F.length("b")))
    )
    left, right = (stored.select("source", F.col("plain").alias(side), F.col("name").alias(f"name_{side}")) for side in "ab")
    changed = close.join(left, ["source", "a"]).join(right, ["source", "b"]).select("source", "name_a", "name_b", "distance")
    same = left.join(right.withColumnRenamed("b", "a"), ["source", "a"]).filter("name_a < name_b").select("source", "name_a", "name_b", F.lit(0).alias("distance"))
    pairs = changed.union(same)
    return pairs.select("source", F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance")
