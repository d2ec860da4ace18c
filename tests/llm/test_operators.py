"""Operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nxguard.llm.fingerprint import fingerprint, likeness
from nxguard.llm.importance import BUCKETS, resample_documents
from nxguard.llm.language import identify_languages, train_language_model
from nxguard.llm.lines import dedup_lines, within_edits
from nxguard.llm.mixing import mix_sources
from nxguard.llm.overlap import link_documents
from nxguard.llm.pieces import decode_pieces, encode_pieces, piece_codec
from nxguard.llm.queries import PIECE_MODEL, WORD_VOCABULARY, vocabulary_path
from nxguard.llm.tokenfile import pack_ids, token_file_index, unpack_ids, write_token_blocks
from nxguard.llm.toxicity import fit_toxicity, score_toxicity
from nxguard.llm.vectors import nearest_vectors

SCHEMA = "doc_id long, text string, source string, lang string, set long, key long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, source="a", lang=None):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, source, lang, 1, 2) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 6)))
    base = [word() for _ in range(120)]
    near = [" ".join(base[:k] + [word()] + base[k + 1 :]) for k in range(0, 120, 7)]
    long = " ".join(word() for _ in range(30_000))
    return [None, "", " \n\t ", "one", "one", "two words", " ".join(base), " ".join(base).upper(), *near, long, "...", "a  b\r\nc <|endoftext|> it's 12.5"]


def test_overlap_links_match_brute_force(spark):
    texts = odd_texts()
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(low))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(table(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert link_documents(table(spark, [])).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance_matches_the_full_one():
    rng = random.Random(1)
    pairs = [tuple(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 7))) for _ in range(2)) for _ in range(400)]
    for edits in (0, 1, 2, 3):
        near = within_edits([a for a, _ in pairs], [b for _, b in pairs], edits)
        assert near.tolist() == [edit_distance(a, b) <= edits for a, b in pairs]


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = "this line has more than twenty bytes"
    texts = [f"{line}\nshort\n\nan own line of the first text", None, "", f"short\n{line}", line.replace("more", "mor"), f"x{line}y two edits away", line + "!", "short\n\nshorts"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(table(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (None, 0), 2: ("", 0), 3: ("", 2), 4: ("", 1), 5: (texts[5], 0), 6: ("", 1), 7: ("\nshorts", 1)}
    assert dedup_lines(table(spark, [])).count() == 0


def test_fingerprints_estimate_the_common_share(spark):
    a = [f"w{i}" for i in range(400)]
    b = a[:300] + [f"v{i}" for i in range(100)]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b), 296 / 496), ("x", "x", 1.0), (None, "", 1.0), ("", "x", 0.0)], "a string, b string, j double")
    out = rows.select("j", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("e")).collect()
    assert all(abs(r.j - r.e) < 0.12 for r in out)


def test_languages_are_told_apart_and_mixed_text_is_split(spark):
    english = "the cat and the dog were in the house with this other thing that they wanted "
    german = "der hund und die katze waren in dem haus mit einem anderen ding das sie wollten "
    docs = table(spark, [english] * 5, lang="en").unionByName(table(spark, [german] * 5, lang="de"))
    model = train_language_model(docs)
    texts = [english, german, english * 2 + german, None, "12 ...", ""]
    got = {r.doc_id: r for r in identify_languages(table(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "en", "und", "und", "und"]
    assert [s.lang for s in got[2].spans] == ["en", "de"]
    assert identify_languages(table(spark, texts), train_language_model(table(spark, []))).where("lang_pred = 'und'").count() == 6


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 80), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = {s: sum(r.size for r in out if r.source == s) for s in ("a", "b", "c", None)}
    assert len(out) == 3000 and all(0 <= r.taken <= 3 * r.size for r in out)
    assert abs(sum({r.source: r.target for r in out}.values()) - sum(sizes.values())) < 1e-3
    for s in sizes:
        taken, target = sum(r.taken for r in out if r.source == s), next(r.target for r in out if r.source == s)
        assert abs(taken - target) < 0.01 * target
    assert mix_sources(table(spark, [])).count() == 0 and mix_sources(table(spark, [None, ""])).where("taken = 0").count() == 2


def test_pieces_round_trip_and_best_score(spark):
    texts = odd_texts()
    path = vocabulary_path(PIECE_MODEL)
    got = {r.doc_id: r.text for r in decode_pieces(encode_pieces(table(spark, texts), path), path).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)}
    codec = piece_codec(path)
    scores = {t: s for t, (_, _, s) in zip(codec.automaton.keys(), codec.automaton.values())}
    text = " the thinning"

    def best_of(rest):
        return max((scores[rest[:k]] + best_of(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in scores), default=float("-inf")) if rest else 0.0

    best = best_of(text)
    assert sum(codec.scores[i] for i in codec.segment(text)) == pytest.approx(best)


def test_token_files_hold_what_the_tokenizer_returns(spark, tmp_dir):
    from tokenizers import Tokenizer

    texts, path = odd_texts(), vocabulary_path(WORD_VOCABULARY)
    write_token_blocks(table(spark, texts), f"{tmp_dir}/blocks", path, 2)
    got, start, tokenizer = {r.doc_id: r for r in token_file_index(spark, f"{tmp_dir}/blocks").collect()}, 0, Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids = np.arange(5000, dtype=np.uint32) * 21
    assert unpack_ids(pack_ids(ids, 17), 17, 1001, 77).tolist() == ids[1001:1078].tolist()


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((600, 16)).astype(np.float32)
    data[100:140] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    right = 0
    for q in range(0, 600, 20):
        scores = (data.astype(float) * data[q].astype(float)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        right += sum(got[q, k + 1] == i for k, i in enumerate(order))
    assert len(got) == 600 and right >= 0.95 * 600


def test_resampling_prefers_what_resembles_the_target(spark):
    texts = ["good plain words here " * 5 if i % 2 else "junk $$$ noise ### " * 5 for i in range(200)] + [None, ""]
    docs = table(spark, texts)
    drawn = resample_documents(docs, docs.where("doc_id % 4 = 1").select("doc_id"), 0.4).collect()
    assert len(drawn) == round(0.4 * 202) and sum(r.doc_id % 2 for r in drawn) > 0.95 * len(drawn)


def test_draw_weighs_whole_texts(spark):
    texts = ["a b c a b", "a b", "c d " * 40, "d c b a", "a", None]
    features = [[*w, *zip(w, w[1:])] for w in ((t or "").split() for t in texts)]
    raw, good = Counter(f for x in features for f in x), Counter(f for x in features[:2] for f in x)
    log_odds = lambda f: math.log((good[f] + 1) / (good.total() + BUCKETS)) - math.log((raw[f] + 1) / (raw.total() + BUCKETS))
    docs = table(spark, texts)
    drawn = resample_documents(docs, docs.where("doc_id < 2").select("doc_id"), 1.0).collect()
    assert {r.doc_id: r.log_ratio for r in drawn} == pytest.approx({i: sum(map(log_odds, x)) for i, x in enumerate(features)})
    # Noise of this distribution leaves this range once in a million rows.
    assert all(-3 < r.draw_key - r.log_ratio < 14 for r in drawn)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    plain, rude = [f"w{chr(97 + i)}rd" for i in range(26)], ["vilest", "rudely", "nastier"]
    def text(i):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 150))]
        return " ".join(words[:3] + [rng.choice(rude)] + words[3:] if i % 4 == 0 else words)
    rows = [(i, text(i), int(i % 4 == 0)) for i in range(800)]
    labelled = spark.createDataFrame(rows[:600], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([r[:2] for r in rows[600:]] + [(1000, None), (1001, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(labelled)).collect()}
    assert np.mean([(got[i] >= 0.5) == t for i, _, t in rows[600:]]) > 0.95 and len(got) == 202
    assert all(0 <= s <= 1 for s in got.values())
