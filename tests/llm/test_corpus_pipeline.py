"""The pipeline's stages on rows that repeat and on a corpus without labels. All texts are made up for the tests."""

import random

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "a", len(t or "")) for i, t in rows], SCHEMA)


def passage(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30))


def after_stages(spark, docs, stages):
    for _, stage in stages:
        docs = stage(spark, docs, "").checkpoint()
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] or 0, r[1]))


def test_repeated_rows_become_one(spark):
    rows = [(1, passage(1)), (1, passage(1)), (2, passage(2))]
    assert after_stages(spark, corpus(spark, rows), STAGES[:4]) == [(1, passage(1)), (2, passage(2))]


def test_texts_that_share_an_id_or_have_none_all_stay(spark):
    rows = [(1, passage(1)), (1, passage(2)), (None, passage(3)), (None, passage(4)), (5, passage(2) + " end")]
    kept = after_stages(spark, corpus(spark, rows), STAGES[:4])
    assert kept == sorted(rows[:4], key=lambda r: (r[0] or 0, r[1]))


def test_a_corpus_without_labels_keeps_its_texts(spark):
    rows = [(1, passage(1)), (2, "漢字"), (3, "12 ..."), (4, ""), (5, None)]
    kept = STAGES[0][1](spark, corpus(spark, rows, lang=None), "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(1, passage(1), None), (2, "漢字", None)]
