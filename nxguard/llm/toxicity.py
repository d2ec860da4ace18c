"""Toxicity of documents from a small bidirectional recurrent network.

A text is read in overlapping windows of words. Each word comes in as what the
labelled texts say about the word itself and about its spelling (character
n-grams). Gated recurrent units read a window in both directions, attention
pools their states, and a logistic unit scores the window. A text is as toxic
as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.words import LETTER, LOWER, WordMemo, Words, range_hashes, split_ranges, text_chunks

BUCKETS = 1 << 18
WINDOW, STRIDE = 48, 24
INPUTS, HIDDEN = 4, 6
WINDOWS_AT_ONCE = 8192

# Labelled texts of each class used for training, at most; a fixed choice by a hash of doc_id.
SAMPLE_PER_CLASS = 3_000

_SPOKEN = LETTER.copy()
_SPOKEN[128:] = True


def spoken_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters; every character beyond ASCII counts as one."""
    return split_ranges(data, offsets, _SPOKEN[data])


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of distinct words and the word each belongs to: first all whole words, then 4- to 6-grams with word ends marked."""
    joined = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    blanks = np.cumsum(joined == 32)
    lengths = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(lengths + 1) - lengths
    begin, end, owner = [start], [start + lengths], [np.arange(len(words))]
    for n in (4, 5, 6):
        at = np.arange(len(joined) - n + 1)
        at = at[blanks[at + n - 2] == blanks[at]]
        begin.append(at)
        end.append(at + n)
        owner.append(blanks[at] - 1)
    keys = range_hashes(joined, np.concatenate(begin), np.concatenate(end), LOWER)
    return (keys % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owner)


def word_inputs(evidence: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Inputs of each distinct word: evidence of the word, strongest and mean evidence of its spelling, and 1."""
    keys, owner = spelling(words)
    found, n = evidence[keys], len(words)
    strongest = np.zeros(n, np.float32)
    np.maximum.at(strongest, owner[n:], found[n:])
    mean = np.bincount(owner[n:], found[n:], n) / np.maximum(np.bincount(owner[n:], minlength=n), 1)
    return np.column_stack([found[:n], strongest, mean, np.ones(n)]).astype(np.float32)


def window_index(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of every text, and the text each belongs to. A text has one window at least."""
    lengths = np.diff(first)
    count = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(lengths)), count)
    return first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)), text


def gather_windows(inputs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Word inputs by window position, then window; positions beyond the text's ``end`` hold zeros."""
    at = start + np.arange(WINDOW)[:, None]
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), inputs.dtype)])
    return padded[np.where(at < end, at, len(inputs))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def initial_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
    one_way = lambda d: {f"in{d}": draw(INPUTS, 3 * HIDDEN), f"state{d}": draw(HIDDEN, 3 * HIDDEN), f"bias{d}": np.zeros(3 * HIDDEN, np.float32)}
    return one_way(0) | one_way(1) | {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "level": np.zeros(1, np.float32)}


def _read(x: np.ndarray, w: dict, d: int, keep: list | None) -> np.ndarray:
    """States of one direction over windows ``x`` (position, window, input); ``keep`` collects what training needs."""
    given = x @ w[f"in{d}"] + w[f"bias{d}"]
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
    for t in range(len(x)) if d == 0 else range(len(x) - 1, -1, -1):
        own = h @ w[f"state{d}"]
        gates = _sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, own, hold, reset, new))
        h = new + hold * (h - new)
        states[t] = h
    return states


def score_windows(x: np.ndarray, w: dict, keep: dict | None = None) -> np.ndarray:
    """Probability that each window is toxic."""
    trails = ([], []) if keep is not None else (None, None)
    states = np.concatenate([_read(x, w, d, trails[d]) for d in (0, 1)], axis=2)
    focus = states @ w["attend"]
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", focus, states)
    if keep is not None:
        keep |= {"trails": trails, "states": states, "focus": focus, "pooled": pooled}
    return _sigmoid(pooled @ w["out"] + w["level"])


def gradients(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: dict) -> dict[str, np.ndarray]:
    """Gradient of the weighted logistic loss, back through attention and both directions of time."""
    kept: dict = {}
    wrong = (score_windows(x, w, kept) - y) * weight / len(y)
    states, focus, pooled = kept["states"], kept["focus"], kept["pooled"]
    g = {"out": pooled.T @ wrong, "level": wrong.sum(keepdims=True)}
    to_pooled = wrong[:, None] * w["out"]
    to_focus = focus * np.einsum("tbh,bh->tb", states - pooled, to_pooled)
    g["attend"] = np.einsum("tb,tbh->h", to_focus, states)
    to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * w["attend"]
    for d in (0, 1):
        back = np.zeros_like(kept["trails"][d][0][1])
        u, g_in, g_state, g_bias = w[f"state{d}"], 0, 0, 0
        for t, h, own, hold, reset, new in reversed(kept["trails"][d]):
            back = back + to_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
            to_new = back * (1 - hold) * (1 - new**2)
            to_hold = back * (h - new) * hold * (1 - hold)
            to_reset = to_new * own[:, 2 * HIDDEN :] * reset * (1 - reset)
            to_given = np.concatenate([to_hold, to_reset, to_new], axis=1)
            to_own = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
            g_in, g_state, g_bias = g_in + x[t].T @ to_given, g_state + h.T @ to_own, g_bias + to_given.sum(axis=0)
            back = back * hold + to_own @ u.T
        g |= {f"in{d}": g_in, f"state{d}": g_state, f"bias{d}": g_bias}
    return g


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01, seed: int = 5) -> dict:
    """Train on windows ``x`` with labels ``y`` by stochastic gradient steps with adaptive moments."""
    w, rng, step = initial_weights(), np.random.default_rng(seed), 0
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            step += 1
            for k, g in gradients(x[:, at], y[at], weight[at], w).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w


@dataclass
class ToxicityModel:
    """Evidence of each bucket and the network's weights; without labels of both classes, no network and one constant score."""

    evidence: np.ndarray
    network: dict | None
    constant: float

    def memo(self) -> WordMemo:
        def look(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            return word_inputs(self.evidence, words).reshape(-1), np.full(len(words), INPUTS)

        return WordMemo(look)

    def score_texts(self, data: np.ndarray, offsets: np.ndarray, memo: WordMemo) -> np.ndarray:
        """Score of each whole text, over all its windows."""
        words = spoken_words(data, offsets)
        inputs = memo.results(words)[0].astype(np.float32).reshape(-1, INPUTS)
        start, text = window_index(words.first)
        scores = np.zeros(len(offsets) - 1)
        for at in range(0, len(start), WINDOWS_AT_ONCE):
            own = slice(at, at + WINDOWS_AT_ONCE)
            found = score_windows(gather_windows(inputs, start[own], words.first[text[own] + 1]), self.network)
            np.maximum.at(scores, text[own], found)
        return scores


def _evidence(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of each bucket from the texts of either class that hold it."""
    share = (counts + 0.5) / (texts[:, None] + 1)
    rare = counts.sum(axis=0)
    return (np.log(share[1] / share[0]) * rare / (rare + 1)).astype(np.float32)


def train_toxicity(texts: list[str | None], toxic: np.ndarray, prior: float | None = None) -> ToxicityModel:
    """Fit evidence and network on labelled texts; ``prior`` is the true share of toxic ones if the sample has another.

    Texts fall in two halves, each with half of either class. The network trains on each half with the
    evidence counted in the other, so it learns how far evidence holds for
    texts that it hasn't seen. It sees the window of each text that has the
    strongest evidence.
    """
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), None, float(share))
    column = pa.array(texts, pa.large_string())
    half = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0)) % 2
    counts = np.zeros((2, 2, BUCKETS))
    for row, stop, data, offsets in text_chunks(column):
        words, raw = spoken_words(data, offsets), data.tobytes()
        for i in range(stop - row):
            own = {raw[a:b] for a, b in zip(words.start[words.first[i] : words.first[i + 1]].tolist(), words.end[words.first[i] : words.first[i + 1]].tolist())}
            if own:
                counts[half[row + i], int(toxic[row + i]), np.unique(spelling(sorted(own))[0])] += 1
    totals = np.array([[((half == h) & (toxic == c)).sum() for c in (0, 1)] for h in (0, 1)])
    windows = np.zeros((WINDOW, len(texts), INPUTS), np.float32)
    for h in (0, 1):
        memo = ToxicityModel(_evidence(counts[1 - h], totals[1 - h]), None, 0.0).memo()
        for row, stop, data, offsets in text_chunks(column):
            words = spoken_words(data, offsets)
            inputs = memo.results(words)[0].astype(np.float32).reshape(-1, INPUTS)
            start, text = window_index(words.first)
            sums = np.concatenate([[0], np.cumsum(np.maximum(inputs[:, 0], 0) + inputs[:, 1])])
            weight = sums[np.minimum(start + WINDOW, words.first[text + 1])] - sums[start]
            order = np.lexsort((-weight, text))
            best = order[np.searchsorted(text[order], np.arange(stop - row))]
            own = half[row:stop] == h
            windows[:, row:stop][:, own] = gather_windows(inputs, start[best], words.first[text[best] + 1])[:, own]
    prior = share if prior is None else prior
    weight = np.where(toxic == 1, prior / share, (1 - prior) / (1 - share)).astype(np.float32)
    return ToxicityModel(_evidence(counts.sum(axis=0), totals.sum(axis=0)), fit_network(windows, toxic.astype(np.float32), weight), float(prior))


def fit_toxicity(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many clean rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    The sample is the rows whose hashed ``doc_id`` is smallest; rows with a
    null label are left out.
    """
    known = labelled.where(F.col("toxic").isin(0, 1))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    ids = [
        r["doc_id"]
        for c in (0, 1)
        for r in known.where(F.col("toxic") == c).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()
    ]
    chosen = labelled.sparkSession.createDataFrame([(i,) for i in ids], "doc_id long")
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    prior = totals.get(1, 0) / max(sum(totals.values()), 1)
    return train_toxicity(sample["text"].to_pylist(), sample["toxic"].to_numpy().astype(np.int64), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole ``text``; null counts as empty."""
    if model.network is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(model.constant).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = shared.value.memo()
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1)):
                found = shared.value.score_texts(data, offsets, memo)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), pa.array(found)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
