"""Encode text with a byte-level pair-merging vocabulary, and decode it.

Two neighbouring bytes that stand together in no token of the vocabulary can
never end up in one token. Such a place is a certain cut: what lies left and
right of it is encoded on its own, and the ids are put one after another. The
fragments are short and repeat, so most of them are merged once only.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.words import LETTER, SPACE, WordMemo, split_ranges, spread, text_chunks

# The public pattern that parts a text before pairs are merged.
WHITE = r"\p{White_Space}"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|{WHITE}+(?![^{WHITE}])|{WHITE}+"

# First bytes of characters beyond ASCII that can be white space.
MAYBE_WHITE = np.zeros(256, bool)
MAYBE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

# Text handled at a time, fragments remembered by a worker, and distinct words by a task.
CHUNK_BYTES = 1 << 20
FRAGMENTS_HELD = 1 << 16
WORDS_HELD = 1 << 18
# Ids decoded at a time; a longer text is decoded alone.
IDS_AT_ONCE = 1 << 19


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Merges, ids and certain cuts of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        spelled = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        ids = {token: i for i, token in spelled.items()}
        self.single = [ids[bytes([b])] for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [tuple(bytes(letters[c] for c in side) for side in pair) for pair in merges]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.made = [ids[a + b] for a, b in pairs]
        self.together = np.zeros((256, 256), bool)
        for token in spelled.values():
            at = np.frombuffer(token, np.uint8)
            self.together[at[:-1], at[1:]] = True
        self.added = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        # A token spelled out in a text stands for itself. The longest at a place counts.
        by_length = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile(b"|".join(re.escape(mark) for mark in by_length)) if by_length else None
        spelled |= {i: mark for mark, i in self.added.items()}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(table), np.uint8)
        self.lengths = np.array([len(s) for s in table], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pattern = regex.compile(PATTERN)
        self.merged = lru_cache(maxsize=FRAGMENTS_HELD)(self.merge_short)

    def merge_short(self, fragment: bytes) -> tuple[int, ...]:
        """As :meth:`merge`, but looks through all pairs each time, which is quicker for a few bytes."""
        single, rank, never = self.single, self.ranks.get, len(self.made)
        ids = [single[b] for b in fragment]
        ranks = [rank(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            ids[i : i + 2] = [self.made[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), never)
        return tuple(ids)

    def merge(self, fragment: bytes) -> tuple[int, ...]:
        """Ids of one fragment: the pair of lowest rank is merged first, the leftmost among equals."""
        ids: list[int | None] = [self.single[b] for b in fragment]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(self.merges[pair][0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, left, pair = heapq.heappop(waiting)
            right = after[left]
            if right >= len(ids) or (ids[left], ids[right]) != pair:
                continue
            ids[left], ids[right] = self.merges[pair][1], None
            after[left] = end = after[right]
            if end < len(ids):
                before[end] = left
            for a, b in ((before[left], left), (left, end)):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(waiting, (self.merges[ids[a], ids[b]][0], a, (ids[a], ids[b])))
        return tuple(i for i in ids if i is not None)

    def pieces(self, word: bytes) -> list[int]:
        """Number of bytes of each piece into which the pattern parts a word."""
        if word.isalpha() or (word[:1] == b" " and word[1:].isalpha()):
            return [len(word)]
        return [len(piece.encode()) for piece in self.pattern.findall(word.decode())]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words as one flat array, and the number of each. All words are parted at their certain cuts at once."""
        raw = b"".join(words)
        data = np.frombuffer(raw, np.uint8)
        starts = np.cumsum([0, *map(len, words)])
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.together[data[:-1], data[1:]]
        marks = [i for i, word in enumerate(words) if word in self.added]
        for i in marks:
            cut[starts[i] : starts[i + 1]] = False
        cut[np.cumsum([0, *chain.from_iterable([len(w)] if w in self.added else self.pieces(w) for w in words)])] = True
        edges = np.flatnonzero(cut)
        first = np.searchsorted(edges, starts[:-1])
        # A long fragment is rare and would take too much room to remember.
        found = [self.merged(raw[a:b]) if b - a <= 64 else self.merge(raw[a:b]) for a, b in pairwise(edges.tolist())]
        for i in marks:
            found[first[i]] = (self.added[words[i]],)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), np.add.reduceat(counts, first)

    def word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places where the pattern always begins a new match, whatever lies around them.

        These are: behind an ASCII letter that no letter follows, and at the
        white space directly before a word. Behind that space only if it
        isn't a blank, which belongs to the word.
        """
        if len(data) < 2:
            return np.zeros(0, np.int64)
        white, letter, ascii_ = SPACE[data], LETTER[data], data < 128
        behind_letter = letter[:-1] & ~letter[1:] & ascii_[1:]
        before_word = white[:-1] & ~white[1:] & ~MAYBE_WHITE[data[1:]]
        before_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        cut = np.zeros(len(data), bool)
        cut[:-1] |= before_word
        cut[1:] |= before_word & (data[:-1] != 32)
        # White space in front of an added token ends its text and stays whole.
        found = [m.span() for m in self.marks.finditer(data.tobytes())] if self.marks else []
        found = [(a, b) for a, b in found if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        for start, end in found:
            cut[max(start - 1, 0) : end] = False
        cut[1:] |= behind_letter
        for start, end in found:
            cut[start:end] = False
            cut[start] = True
            cut[end : end + 1] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray, memo: WordMemo) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and the number of ids of each text."""
        words = split_ranges(data, offsets, np.ones(len(data), bool), self.word_cuts(data, offsets))
        ids, per_word = memo.results(words)
        return ids.astype(np.int32), np.diff(np.concatenate([[0], np.cumsum(per_word)])[words.first])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Text of each run of ids. Bytes that aren't UTF-8 become U+FFFD."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.lengths)):
            raise ValueError("an id lies outside the vocabulary")
        sizes = self.lengths[ids]
        data = self.spelling[spread(sizes, self.starts[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())


@lru_cache(maxsize=2)
def byte_pair_codec(path: str) -> BytePairCodec:
    """One codec for each Python worker and vocabulary file."""
    return BytePairCodec(path)


def encode_byte_pairs(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and their checksum ``ids_sha256`` for every whole ``text``.

    The checksum is the lowercase hex SHA-256 of the ids as little-endian
    32-bit integers. Null and empty texts have no ids. One row comes out for
    each row in, repeated rows included; an empty table gives an empty one,
    and other columns are left out. A long text is handled alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pair_codec(vocabulary)
        memo = WordMemo(codec.encode_words, WORDS_HELD)
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                ids, lengths = codec.encode(data, offsets, memo)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                packed = ids.astype("<u4")
                sums = [hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = [batch.column(0).slice(row, stop - row), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(sums, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "ids_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, ids_sha256 string")


def decode_byte_pairs(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, spelled from ``ids``, to the output of :func:`encode_byte_pairs`; null or no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pair_codec(vocabulary)
        for batch in batches:
            lengths = np.nan_to_num(batch.column(1).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ends, row = np.cumsum(lengths), 0
            while row < len(batch):
                stop = max(row + 1, int(np.searchsorted(ends, ends[row] - lengths[row] + IDS_AT_ONCE, "right")))
                own = batch.slice(row, stop - row)
                text = codec.decode(own.column(1).flatten().to_numpy(zero_copy_only=False), lengths[row:stop])
                yield pa.RecordBatch.from_arrays([*own.columns, text], names=["doc_id", "ids", "ids_sha256", "text"])
                row = stop

    return encoded.select("doc_id", "ids", "ids_sha256").mapInArrow(decode, "doc_id long, ids array<int>, ids_sha256 string, text string")
