"""Language of documents, and of the passages inside a document that mixes several.

A word's letters belong to scripts, and only languages learned in that script
are candidates for it. Each candidate scores the word by its character
n-grams. A Viterbi pass over the words, with a penalty for every switch of
language, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.words import ROW_CHUNK_BYTES, WordMemo, Words, column_types, lean, mix, split_words, text_chunks

UNDETERMINED = "und"
GRAM_BUCKETS = 1 << 16

# Unicode ranges of the scripts told apart; other letters share script 0.
SCRIPTS = [
    ("latin", 0x0041, 0x024F),
    ("greek", 0x0370, 0x03FF),
    ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF),
    ("arabic", 0x0600, 0x077F),
    ("devanagari", 0x0900, 0x097F),
    ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF),
    ("thai", 0x0E00, 0x0E7F),
    ("georgian", 0x10A0, 0x10FF),
    ("ethiopic", 0x1200, 0x137F),
    ("latin", 0x1E00, 0x1EFF),
    ("greek", 0x1F00, 0x1FFF),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
    ("han", 0x20000, 0x323AF),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
N_FEATURES = GRAM_BUCKETS + len(SCRIPT_NAMES)

_OUTPUT = "lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its script."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    script = np.zeros(0x110000, np.uint8)
    for name, low, high in SCRIPTS:
        script[low : high + 1] = SCRIPT_NAMES.index(name)
    return letter, script


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of distinct words and how many each has: character 1- to 3-grams, then each letter's script."""
    letter, script = _characters()
    joined = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
    text = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
    of_word = np.cumsum(text == 32) - 1
    is_letter = letter[text]
    known = np.where(is_letter, text, 0).astype(np.uint64)
    at = np.flatnonzero(is_letter)
    before, own, after, wide = known[at - 1], known[at], known[at + 1], np.uint64(1 << 21)
    grams = np.concatenate([own, own * wide + after, (before * wide + own) * wide + after + np.uint64(1 << 63)])
    features = np.concatenate([(mix(grams) % np.uint64(GRAM_BUCKETS)).astype(np.int64), GRAM_BUCKETS + script[text[at]].astype(np.int64)])
    owners = np.tile(of_word[at], 4)
    order = np.argsort(owners, kind="stable")
    return features[order], np.bincount(owners, minlength=len(words))


# Text whose n-grams are counted at a time; they take over a hundred times its room.
COUNTED_BYTES = 1 << 20


def _count_features(n_langs: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_langs * N_FEATURES)
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for row, stop, data, offsets in text_chunks(batch.column(1), COUNTED_BYTES):
                words = split_words(data, offsets)
                if not len(words.start):
                    continue
                _, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
                raw = data.tobytes()
                features, lengths = word_features([raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())])
                of_word = langs[row:stop][words.text_of_word()]
                for lang in np.unique(of_word):
                    times = np.bincount(back[of_word == lang], minlength=len(first))
                    total[lang * N_FEATURES : (lang + 1) * N_FEATURES] += np.bincount(features, np.repeat(times, lengths), N_FEATURES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["feature", "n"])

    return count


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets for each language, and the languages each script admits."""

    langs: list[str]
    log_prob: np.ndarray
    admits: np.ndarray

    def score_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct word one log-likelihood for each language, zeros for a word without letters."""
        features, lengths = word_features(words)
        n, width = len(words), len(self.langs)
        owner = np.repeat(np.arange(n), lengths)
        gram = features < GRAM_BUCKETS
        scores = np.empty((n, width))
        for k in range(width):
            scores[:, k] = np.bincount(owner[gram], self.log_prob[features[gram], k], n)
        scripts = np.zeros((n, len(SCRIPT_NAMES)), bool)
        scripts[owner[~gram], features[~gram] - GRAM_BUCKETS] = True
        admitted = scripts.astype(np.float32) @ self.admits.astype(np.float32) > 0
        scores -= np.where(admitted | ~admitted.any(axis=1, keepdims=True), 0, 1e3)
        return np.column_stack([scores - scores.max(axis=1, keepdims=True), lengths > 0]).astype(np.float32).reshape(-1), np.full(n, width + 1)


def train_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of all rows of ``docs``.

    The driver receives one number for each language and n-gram bucket, at
    most 65,554 for a language, whatever the size of the corpus. Without any
    labelled row the model knows no language.
    """
    known = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    langs = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not langs:
        return LanguageModel([], np.zeros((N_FEATURES, 0)), np.zeros((len(SCRIPT_NAMES), 0), bool))
    number = F.array_position(F.array(*[F.lit(x) for x in langs]), F.col("lang")).cast("int") - 1
    counted = known.select(number.alias("lang"), "text").mapInArrow(lean(_count_features(len(langs))), "feature long, n double")
    table = counted.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(langs) * N_FEATURES)
    counts[table["feature"].to_numpy()] = table["n"].to_numpy()
    counts = counts.reshape(len(langs), N_FEATURES).T
    grams, scripts = counts[:GRAM_BUCKETS] + smoothing, counts[GRAM_BUCKETS:]
    return LanguageModel(langs, np.log(grams / grams.sum(axis=0)), scripts > 0.01 * scripts.sum(axis=0))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word of many texts, where each change of language costs ``penalty``.

    Texts run side by side, so a step handles one word of each text that is
    still that long.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, longest = first[:-1][order], int(lengths.max(initial=0))
    alive = len(order) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    stays = np.zeros(scores.shape, bool)
    jump = np.zeros(len(scores), np.int32)
    state = np.zeros((len(order), scores.shape[1]))
    for t in range(longest):
        n = alive[t]
        at = starts[:n] + t
        best = state[:n].argmax(axis=1)
        other = state[np.arange(n), best][:, None] - penalty
        stays[at] = state[:n] >= other
        jump[at] = best
        state[:n] = np.maximum(state[:n], other) + scores[at]
    label = np.zeros(len(scores), np.int32)
    now = state.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = alive[t]
        at = starts[:n] + t
        label[at] = now[:n]
        now[:n] = np.where(stays[at, now[:n]], now[:n], jump[at])
    return label


def _label_texts(model: LanguageModel, words: Words, memo: WordMemo, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    n, width = len(words.first) - 1, len(model.langs)
    rows = memo.results(words)[0].reshape(-1, width + 1) if len(words.start) else np.zeros((0, width + 1), np.float32)
    label, spoken = viterbi(rows[:, :width], words.first, penalty), rows[:, width] > 0
    text = words.text_of_word()
    share = np.bincount(text[spoken] * width + label[spoken], minlength=n * width).reshape(n, width)
    total = share.sum(axis=1)
    names = np.array([*model.langs, UNDETERMINED], object)
    pred = np.where(total > 0, share.argmax(axis=1), width)
    begins = np.ones(len(label), bool)
    begins[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begins)
    at = at[total[text[at]] > 0]
    ends = np.minimum(np.append(np.flatnonzero(begins), len(label))[np.searchsorted(np.flatnonzero(begins), at) + 1], len(label))
    lang = pa.DictionaryArray.from_arrays(pa.array(label[at], pa.int32()), pa.array(model.langs)).cast(pa.string())
    spans = pa.StructArray.from_arrays([lang, pa.array((at - words.first[text[at]]).astype(np.int32)), pa.array((ends - at).astype(np.int32))], names=["lang", "first_word", "n_words"])
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text[at], minlength=n))]).astype(np.int32)
    return pa.array(names[pred], pa.string()), pa.array(share.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(per_text), spans)


def identify_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, carry: Sequence[str] = ()) -> DataFrame:
    """Label every whole ``text`` of ``docs``: ``doc_id``, ``lang_pred``, ``score``, ``spans``.

    ``lang_pred`` is the language of most words and ``score`` its share of the
    words that have letters. A null text, one without a letter, and every text
    under a model without languages give ``und``, score 0 and no spans. One row
    comes out for each row in. The columns named in ``carry`` follow
    ``doc_id`` unchanged; others are left out.
    """
    if not model.langs:
        none = F.array().cast("array<struct<lang:string,first_word:int,n_words:int>>")
        return docs.select("doc_id", *carry, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), none.alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(shared.value.score_words)
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1), ROW_CHUNK_BYTES):
                done = _label_texts(shared.value, split_words(data, offsets), memo, switch_penalty)
                same = [batch.column(name).slice(row, stop - row) for name in ("doc_id", *carry)]
                yield pa.RecordBatch.from_arrays([*same, *done], names=["doc_id", *carry, "lang_pred", "score", "spans"])

    read = docs.select(F.col("doc_id").cast("long"), "text", *[name for name in carry if name != "text"])
    return read.mapInArrow(lean(label), "doc_id long, " + column_types(docs, carry) + _OUTPUT)
