"""Source divergence against plain Python. All texts are made up for the tests."""

import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from nxguard.llm.divergence import _sum_vectors, audit_sources
from tests.conftest import data_root

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def by_hand(rows, top_terms=200):
    fold = str.maketrans(UPPER, LOWER)
    texts, found_in = defaultdict(list), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(TERM, (text or "").translate(fold))
        texts[lang or "", source or ""].append(terms)
        found_in[lang or ""].update(set(terms))
    out = []
    for lang, docs_with in found_in.items():
        kept = [t for t, n in docs_with.items() if n >= 3]
        counts = {s: Counter(t for terms in docs for t in terms) for (own, s), docs in texts.items() if own == lang}
        counts[None] = sum(counts.values(), Counter())

        sizes = {s: sum(own[t] for t in kept) + len(kept) for s, own in counts.items()}
        p = {s: {t: 1 + 10**9 * (own[t] + 1) // sizes[s] for t in kept} for s, own in counts.items()}
        for s in counts.keys() - {None}:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in counts.keys() - {None, s}]
            terms = [(t, (p[s][t] - p[None][t]) ** 2 // p[None][t]) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                ranked = ranked if part == "pair" else ranked[:top_terms]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


SCHEMA = "text string, lang string, source string, term string, index int"


def compared(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in audit_sources(docs, **options).collect())


def test_equals_the_definition(spark):
    same = [("The cat, the dog", "en", s) for s in ("a", "b", "b")]
    rows = same + [
        ("the the cat ÉTÉ été", "en", "c"), ("dog été x1y x y", "en", None), ("x y été dog", "en", ""), ("only once", "en", "d"),
        (None, "en", "e"), ("", None, "a"), ("chat chat", "fr", "a"), ("chat", "fr", "a"), ("chat noir", "fr", "b"),
        ("漢字 漢字", "zh hant", "a"), ("漢字", "zh hant", "b"), ("漢字", "zh hant", "b"), ("few words", "xx", "a"), ("no others", "xx", "b"),
        ("word " * 50_000, "en", "a"), ("word", "en", "b"), ("word", "en", "b"),
    ]
    assert compared(spark, rows) == by_hand(rows)
    assert compared(spark, rows, top_terms=2) == by_hand(rows, top_terms=2)


def test_a_task_gives_one_row_for_each_group_and_word():
    columns = ["group", "lang_key", "text"]
    batches = [pa.RecordBatch.from_arrays([pa.array([g, g]), pa.array([7, 7]), pa.array(["A été a", "a b"])], names=columns) for g in (1, 2, 1)]
    cells = [row for batch in _sum_vectors(iter(batches)) for row in batch.to_pylist()]
    assert sorted((c["group"], c["term"], c["count"], c["docs"]) for c in cells) == [
        (1, "a", 6, 4), (1, "b", 2, 2), (1, "été", 2, 2), (2, "a", 3, 2), (2, "b", 1, 1), (2, "été", 1, 1),
    ]
    assert len({c["index"] for c in cells}) == 3


def test_no_word_and_no_row(spark):
    assert compared(spark, [("a", "en", "x"), ("b", "en", "y")]) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert compared(spark, []) == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_documents_equal_the_definition(spark, folder):
    from nxguard.llm.queries import source_divergence

    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()]
    assert sorted(tuple(r) for r in source_divergence(spark, data_dir).collect()) == by_hand(rows)
