"""Byte-pair ids against the tokenizers library, and round trips. All texts are made up for the tests."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from nxguard.llm.bytepairs import byte_pair_codec, decode_byte_pairs, encode_byte_pairs
from nxguard.llm.queries import BYTE_VOCABULARY, vocabulary_path
from nxguard.llm.words import WordMemo, text_chunks

MARK = "<|endoftext|>"
ODD = [
    "", None, " ", "  ", "\n\n", "a", "  two  blanks ", "it's John's, they'll've 'sure ='s", "x='s 'tis '''ll", "tab\tand\r\nline\x0b\x0c end \n",
    f"a {MARK} b", f"word \n{MARK}\n word", f"{MARK}{MARK} ", f" \n{MARK}", "漢字かな交じり文　全角 空白", "nbsp here  there em  x", "\x1c\x1d \x85 y",
    "3rd 4.5e10 ½ ²x Ⅷ", "naïve café — “quote” … «a»", "é 🙂👩‍👩‍👧 ​", "﻿bom", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 3,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), library.decode(ids, skip_special_tokens=False)


def test_odd_texts_equal_the_library(spark, library):
    rng = random.Random(5)
    alphabet = [*"abcst 's'll\n\t .,-_12", "  ", "é", "ß", "中", " ", "　", "٣", MARK, "🙂", " \n", "the", " of"]
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = vocabulary_path(BYTE_VOCABULARY)
    got = {r.doc_id: r for r in decode_byte_pairs(encode_byte_pairs(docs, path), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (list(got[i].ids), got[i].ids_sha256, got[i].text) == expected(library, text), repr(text)
        assert got[i].text == (text or "")


def test_every_character_is_parted_as_in_the_library(library):
    codec = byte_pair_codec(vocabulary_path(BYTE_VOCABULARY))
    memo = WordMemo(codec.encode_words)
    import pyarrow as pa

    points = [i for i in range(1, 0x30000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{chr(i)} {chr(i)}1{chr(i)}\n" for i in points[k : k + 64]) for k in range(0, len(points), 64)]
    differing = 0
    for row, _, data, offsets in text_chunks(pa.array(texts), 1 << 16):
        ids, lengths = codec.encode(data, offsets, memo)
        at = 0
        for text, n in zip(texts[row:], lengths.tolist()):
            differing += ids[at : at + n].tolist() != library.encode(text, add_special_tokens=False).ids
            at += n
    assert differing == 0


def test_long_repeated_and_missing_rows(spark, library):
    long = "ab" * 300_000 + " end"
    path = vocabulary_path(BYTE_VOCABULARY)
    docs = spark.createDataFrame([(1, long), (1, long), (None, "x y")], "doc_id long, text string")
    rows = decode_byte_pairs(encode_byte_pairs(docs, path), path).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "x y"), (1, long), (1, long)]
    assert rows[0].ids == library.encode(rows[0].text, add_special_tokens=False).ids
    assert encode_byte_pairs(docs.limit(0), path).count() == 0


def test_documents_equal_the_library(spark, sf_small, library):
    from nxguard.llm.queries import document_byte_pairs

    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    rows = document_byte_pairs(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids, digest, text = expected(library, texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest, hashlib.sha256(text.encode()).hexdigest())


def test_words_together_equal_the_library_in_both_ways_to_merge(library):
    codec = byte_pair_codec(vocabulary_path(BYTE_VOCABULARY))
    rng = random.Random(7)
    words = ["".join(rng.choice("etaoinshr'é 1") for _ in range(rng.randrange(1, 40))).encode() for _ in range(5000)]
    words += [MARK.encode(), b" ", b"'s", b"ab" * 200]
    ids, counts = codec.encode_words(words)
    expected_ids = [library.encode(w.decode(), add_special_tokens=False).ids for w in words]
    assert counts.tolist() == [len(x) for x in expected_ids]
    assert ids.tolist() == [i for x in expected_ids for i in x]
    # Both ways to merge give the same ids.
    assert all(codec.merge(w) == codec.merge_short(w) for w in words)
