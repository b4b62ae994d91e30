"""Each stage of the corpus pipeline takes effect and keeps the documents' columns, even those with names used inside."""

import corpus_pipeline
from marketlens.llm import mixing

CLASHING = "doc_id long, text string, source string, row long, _size long, _kept long, score long, _id long"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2], 1, 2, 3, 4, 5) for i, t in enumerate(texts)], CLASHING)


def _text(i, extra=""):
    return " ".join(f"w{i * 31 % 97}x{k * 17 % 89}" for k in range(40)) + extra


def test_classifier_stages_drop_what_is_labelled(spark, tmp_path):
    """Marked words and doubled words, both made up for the test, stand for the two labels."""
    bad = [" ".join(w for w in _text(i).split()[:15] for _ in range(4)) + " vilebrat grimlout" for i in range(300)]
    docs = _documents(spark, [bad[i] if i % 2 else _text(i) for i in range(300)])
    spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        ids = [r["doc_id"] for r in kept.collect()]
        assert sum(i % 2 == 0 for i in ids) >= 145 and sum(i % 2 for i in ids) <= 10


def test_later_stages_keep_clashing_columns(spark):
    docs = _documents(spark, [_text(i) for i in range(40)] + [_text(3), None, ""])
    single = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert single.columns == docs.columns and 40 not in {r["doc_id"] for r in single.collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    words = sum(len((r["text"] or "").split()) for r in mixed.collect())
    assert words == sum(r["taken"] for r in mixing.mix(docs).collect())
