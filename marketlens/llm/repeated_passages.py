"""Removes passages that an earlier text, or the same text earlier, already holds word for word.

Documents meet at anchors, short runs of words that winnowing picks: of all runs inside a window, the one with the
least hash. Equal windows pick equal anchors, so a repeat of a whole window can't be missed. Each anchor is extended both
ways over all windows that picked it. Where such a stretch equals an earlier one as a whole, all its windows are repeats. Only where
an anchor stands in different stretches, as at the ends of a repeated passage, are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import table
from marketlens.llm.words import FACTOR, STEP, Runs, mixed, small_batches, text_bytes, word_places

WINDOW = 20  # words that must be equal
ANCHOR = 10  # words of an anchor
GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
KEY = ["doc_id", "version"]
STRETCH = "doc_id long, version int, anchor long, stretch long, at int, n int, again boolean"


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words start, with the end."""
    data, starts = text_bytes(texts)
    begin, end = word_places(data, starts, GAPS)
    return Runs(data.astype(np.uint64)).hashes(begin, end), np.searchsorted(begin, starts)


def _stretches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, anchor, hash of the whole stretch, first window and number of windows of every stretch."""
    windows = np.arange(max(0, len(words) - WINDOW + 1))
    text = np.searchsorted(bounds, windows, "right") - 1
    windows = windows[windows + WINDOW <= bounds[text + 1]]
    if not len(windows):
        return (np.empty(0, np.int64),) * 5
    runs = Runs(words)
    heads = np.arange(len(words) - ANCHOR + 1)
    anchors = runs.hashes(heads, heads + ANCHOR)
    picked = windows + sliding_window_view(anchors, WINDOW - ANCHOR + 1)[windows].argmin(axis=1)
    # A stretch is a row of neighbouring windows of one text that picked the same anchor.
    text = np.searchsorted(bounds, windows, "right") - 1
    new = np.flatnonzero(np.concatenate(([True], (picked[1:] != picked[:-1]) | (text[1:] != text[:-1]))))
    n = np.diff(np.append(new, len(windows)))
    first = windows[new]
    # The second hash has another factor, so that both together tell stretches apart.
    whole = Runs(words, STEP).hashes(first, first + n + WINDOW - 1)
    return text[new], anchors[picked[new]].view(np.int64), whole.view(np.int64), first - bounds[text[new]], n


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch, and whether the same batch holds it ``again`` after an earlier place.

    Those are settled. They get anchors of their own, so that common passages don't meet in one task.
    """
    for batch in small_batches(batches):
        text, anchor, whole, at, n = _stretches(*_word_hashes(batch["text"]))
        # Rows that repeat exactly share a place.
        ordered = pc.sort_indices(batch, [(name, "ascending") for name in KEY], null_placement="at_start").to_numpy()
        keys = [pc.fill_null(batch[name], 0).to_numpy()[ordered] for name in KEY] + [pc.is_null(batch["doc_id"]).to_numpy(zero_copy_only=False)[ordered]]
        place = np.zeros(len(batch), np.int64)
        place[ordered[1:]] = np.cumsum(np.any([key[1:] != key[:-1] for key in keys], axis=0))
        spot = place[text] << 32 | at
        order = np.lexsort((spot, whole, anchor))
        new = np.ones(len(order), bool)
        new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (whole[order[1:]] != whole[order[:-1]])
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = np.zeros(len(text), bool)
        again[order] = spot[order] != spot[first]
        anchor = np.where(again, mixed(anchor.view(np.uint64) + spot.view(np.uint64)).view(np.int64), anchor)
        columns = [batch[name].take(pa.array(text)) for name in KEY]
        found = [anchor, whole, at.astype(np.int32), n.astype(np.int32), again]
        yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], ["doc_id", "version", "anchor", "stretch", "at", "n", "again"])


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window of the stretches ``open``."""
    for batch in small_batches(batches):
        words, bounds = _word_hashes(batch["text"])
        spans = batch["open"]
        text = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
        spans = spans.flatten()
        at, n = (spans.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("at", "n"))
        row = np.repeat(np.arange(len(at)), n)
        at = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = bounds[text[row]] + at
        hashes = [Runs(words, factor).hashes(start, start + WINDOW).view(np.int64) for factor in (FACTOR, STEP)]
        columns = [batch[name].take(pa.array(text[row])) for name in KEY]
        yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, hashes), pa.array(at.astype(np.int32))], ["doc_id", "version", "h1", "h2", "at"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, stretches, windows in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "repeated", "windows"))):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            for span in (*(stretches or ()), *(windows or ())):
                edges[span["at"]] += 1
                edges[span["at"] + span["n"] + WINDOW - 1] -= 1
            kept = np.cumsum(edges[:-1]) == 0
            left = b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])
            rows.append((doc_id, len(words), len(words) - int(kept.sum()), left))
        ids, n_words, n_removed, texts = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _by_document(rows: DataFrame, **lists) -> DataFrame:
    """Lists of stretches of each document, which its own length bounds."""
    span = F.struct("at", "n")
    return rows.groupBy(*[F.col(c).alias(f"_{c}") for c in KEY]).agg(*[F.collect_list(F.when(which, span)).alias(name) for name, which in lists.items()])


def _beside(docs: DataFrame, spans: DataFrame) -> DataFrame:
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    return docs.join(spans, same[0] & same[1], "left").drop(*[f"_{c}" for c in KEY])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in 20 consecutive words that also start earlier: in a document with a smaller id, or
    earlier in its own. Repeats are judged on the texts as given. What stays is joined by single blanks.

    A null text is empty. Texts under 20 words stay whole. A null id comes before all others. Of different texts under one id, either may count
    as the earlier one, always the same; rows that repeat exactly are one document and get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("version"), text.cast("binary").alias("text"))
    stretches = read.mapInArrow(_find_stretches, STRETCH)
    # All stretches of an anchor meet in one partition, sorted, where both windows find what they need.
    earlier = F.dense_rank().over(Window.partitionBy("anchor", "stretch").orderBy("doc_id", "version", "at")) > 1
    anchor = Window.partitionBy("anchor")
    judged = stretches.withColumn("again", F.col("again") | earlier).withColumn("several", F.min("stretch").over(anchor) < F.max("stretch").over(anchor))
    found = _by_document(judged.filter("again or several"), repeated=F.col("again"), open=~F.col("again"))
    marked = _beside(read, found)
    windows = marked.filter(F.size("open") > 0).mapInArrow(_windows_of, "doc_id long, version int, h1 long, h2 long, at int")
    twice = F.dense_rank().over(Window.partitionBy("h1", "h2").orderBy("doc_id", "version", "at")) > 1
    single = _by_document(windows.withColumn("twice", twice).filter("twice").withColumn("n", F.lit(1)), windows=F.lit(True))
    return _beside(marked.drop("open"), single).mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept_text string")


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from each document of a folder."""
    kept = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
