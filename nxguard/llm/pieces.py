"""Encode text as SentencePiece vocabulary pieces, and decode it.

An Aho-Corasick automaton holds all pieces. One pass over a text finds, at
each position, every piece that ends there (the automaton follows its output
links), and each relaxes the best score of that position. Following the best
choices back gives the segmentation.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.words import ROW_CHUNK_BYTES, WordMemo, lean, split_ranges, spread, text_chunks

SPACE_MARK = "▁"

# Pieces decoded at a time; a longer text is decoded alone.
PIECES_AT_ONCE = 1 << 17
# Distinct words that a task remembers.
WORDS_HELD = 400_000


class PieceCodec:
    """Pieces of a SentencePiece model file with byte fallback.

    Models trained by pair merging rank their pieces but give no
    probabilities, so a piece's score is the logarithm of its share under
    Zipf's law for its rank. Characters without a piece become byte pieces.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        ids = range(size)
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        texts = {i: model.id_to_piece(i).replace(SPACE_MARK, " ") for i in plain}
        ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
        total = np.log(np.sum(1.0 / np.arange(2, len(ranked) + 2)))
        self.scores = {i: float(-np.log(rank + 2) - total) for rank, i in enumerate(ranked)}
        self.byte_score = 2 * min(self.scores.values())
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(texts[i], (len(texts[i]), i, self.scores[i]))
        self.automaton.make_automaton()
        spelled = [texts.get(i, "").encode() for i in ids]
        for value, i in self.byte_ids.items():
            spelled[i] = bytes([value])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # A text may be cut before a space that follows another character, and around white space
        # that is never part of a longer piece, if the vocabulary allows it.
        long = [t for t in texts.values() if len(t) > 1]
        self.cuts_at_space = not any(" " in t.lstrip(" ") for t in long)
        self.alone = np.zeros(256, bool)
        self.alone[[c for c in (9, 10, 11, 12, 13) if not any(chr(c) in t for t in long)]] = True

    def segment(self, text: str) -> list[int]:
        """Ids of the best-scoring segmentation of one text."""
        low = float("-inf")
        best, back = [0.0] + [low] * len(text), [None] * (len(text) + 1)
        reached = 0
        for last, (length, piece, score) in self.automaton.iter(text):
            while reached < last:
                reached += 1
                if best[reached] == low:
                    best[reached] = best[reached - 1] + self.byte_score
            found = best[last + 1 - length] + score
            if found > best[last + 1]:
                best[last + 1], back[last + 1] = found, (length, piece)
        at, out = len(text), []
        while at:
            if back[at] is None:
                out += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                out.append(back[at][1])
                at -= back[at][0]
        return out[::-1]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words as one array, and the number of ids of each word."""
        ids, lengths = array("i"), array("q")
        for word in words:
            own = self.segment(word.decode())
            ids.extend(own)
            lengths.append(len(own))
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray, memo: WordMemo) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and the number of ids of each text.

        As SentencePiece does, a space goes before each text that isn't empty.
        Since no piece reaches from a word into the space after it, the best
        segmentation of a text is that of its words, each with the spaces
        before it.
        """
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        cuts = np.zeros(0, np.int64)
        if self.cuts_at_space and len(data):
            blank, control = data == 32, self.alone[data]
            cuts = np.flatnonzero((blank[1:] & ~blank[:-1]) | control[1:] | control[:-1]) + 1
        words = split_ranges(data, offsets, np.ones(len(data), bool), cuts)
        ids, per_word = memo.results(words)
        return ids.astype(np.int32), np.diff(np.concatenate([[0], np.cumsum(per_word)])[words.first])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts as one array, and their offsets."""
        sizes = self.lengths[ids]
        data = self.spelling[spread(sizes, self.starts[ids])]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]
        full = np.diff(ends) > 0
        return np.delete(data, ends[:-1][full]), ends - np.concatenate([[0], np.cumsum(full)])


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each Python worker and model file."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``pieces`` (ids) of every whole ``text``; a null text is empty and has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        memo = WordMemo(codec.encode_words, WORDS_HELD)
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1), ROW_CHUNK_BYTES):
                ids, lengths = codec.encode(data, offsets, memo)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], names=["doc_id", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lean(encode), "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, spelled from ``pieces``, to ``doc_id`` and ``pieces``; null or no pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            lengths = np.nan_to_num(batch.column(1).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ends, row = np.cumsum(lengths), 0
            while row < len(batch):
                before = ends[row] - lengths[row]
                stop = max(row + 1, int(np.searchsorted(ends, before + PIECES_AT_ONCE, "right")))
                own = batch.slice(row, stop - row)
                ids = own.column(1).flatten().to_numpy(zero_copy_only=False)
                data, offsets = codec.decode(ids, lengths[row:stop])
                text = pa.LargeStringArray.from_buffers(len(own), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), text.cast(pa.string())], names=["doc_id", "pieces", "text"])
                row = stop

    return encoded.select("doc_id", "pieces").mapInArrow(lean(decode), "doc_id long, pieces array<int>, text string")
