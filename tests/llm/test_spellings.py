"""Spelling variants against plain Python. All words are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nxguard.llm import spellings
from nxguard.llm.spellings import _marked, couple_bits, group_spellings


def near(word, words):
    letters = set("".join(words))
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    changed = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return ((cut | put | changed) & words.keys()) - {word}


def by_hand(texts, min_length=5, min_count=3):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found = {w: near(w, words) for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in found.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(found[w]), words.get(form.get(w))))
    return sorted(out)


def grouped(spark, texts, **options):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(tuple(r) for r in group_spellings(docs, **options).select(*columns).collect())


def variants(rng, word):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("aeé") + word[i:], word[:i] + rng.choice("tns") + word[i + 1 :]])


@pytest.mark.parametrize("list_places", [128, 4])
def test_equals_the_definition(spark, monkeypatch, list_places):
    monkeypatch.setattr(spellings, "LIST_PLACES", list_places)
    rng = random.Random(list_places)
    parts = ["th", "er", "in", "tion", "é", "ab", "ing", "ss", "o", "aaa"]
    words = ["".join(rng.choice(parts) for _ in range(rng.randrange(2, 6))) for _ in range(400)]
    words += [variants(rng, w) for w in words for _ in range(3)]
    words += [variants(rng, w) for w in words[400:900]]
    texts = [" ".join([w] * rng.randrange(1, 12)) for w in words]
    texts += ["AAAAA aaaaa aaaaa aaaaaa aaaaaa aaaaaa", None, "", "1 2-3", "Straße straße STRAßE ×÷×÷× x漢字words"] * 3
    texts += ["b" * 50_000 + " " + "b" * 49_999] * 3
    assert grouped(spark, texts) == by_hand_long(texts)


def by_hand_long(texts):
    """Runs of tens of thousands of letters have each other as their only near word; both occur equally often."""
    long = [t for t in texts if t and len(t) > 90_000]
    rest = by_hand([t for t in texts if t not in long])
    return sorted(rest + [(w, None, w, len(long), 1, None) for w in long[0].split()])


def test_chains_ties_and_no_words(spark):
    texts = ["stone " * 3, "stony " * 6, "stonys " * 12, "stonyse " * 24, "later " * 3, "latar " * 9, "latxr " * 9]
    assert grouped(spark, texts) == by_hand(texts)
    assert {r[0]: r[2] for r in grouped(spark, texts)}["stone"] == "stonyse"
    assert grouped(spark, ["too few", None]) == []
    assert grouped(spark, []) == []
    with pytest.raises(ValueError):
        grouped(spark, texts, min_length=1)


def test_words_with_the_same_letters_are_told_apart_before_they_are_compared():
    rng = random.Random(5)
    words = ["".join(rng.choice(["th", "er", "in", "ti", "on", "é"]) for _ in range(rng.randrange(3, 7))) for _ in range(2000)]
    own, near, other = (couple_bits(*_marked(pa.array(x))) for x in (words, [variants(rng, w) for w in words], words[1:] + words[:1]))
    assert np.bitwise_count((own ^ near).view(np.uint64)).max() <= 4
    assert (np.bitwise_count((own ^ other).view(np.uint64)) <= 4).mean() < 0.15
