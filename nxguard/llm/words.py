"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer. Words are byte ranges in it, and a word's
64-bit hash stands for its content, so that expensive work on a word (looking
up pieces, scoring a language) is done once per distinct word of a task and
not once per occurrence.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True

# Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
# The same where every text gives a row of its own, so that larger chunks would save nothing.
ROW_CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

# Only GNU's C library has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps the Python process of a task for later ones. Without this, each of
    these processes holds as much as its largest task has used.
    """
    global _powers
    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator]) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """A function for ``mapInArrow`` that does ``work`` and releases its memory at the end of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator:
        yield from work(batches)
        release_memory()

    return run


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = n + n // 4
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit content hash of each byte range; ``fold`` maps bytes first, for example to lower case."""
    up, down = _power_tables(len(data) + 1)
    # Eight bytes for each byte of text are held once: every step works in place.
    sums = np.zeros(len(data) + 1, np.uint64)
    own = sums[1:]
    own[:] = fold[data]
    own += np.uint64(1)
    own *= up[: len(data)]
    np.cumsum(own, out=own)
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of ``len(first) - 1`` texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, fold: np.ndarray = SAME) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end, fold)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_ranges(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes marked ``inside``, never across texts, also parted before each ``cuts`` position."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets if cuts is None else np.concatenate([offsets, cuts])
    at = edge[edge < len(data)]
    begins[at] = inside[at]
    before = edge[edge > 0] - 1
    ends[before] = inside[before]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words parted by ASCII white space."""
    return split_ranges(data, offsets, ~SPACE[data])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes: first row, end row, bytes, offsets. Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def column_types(docs: DataFrame, names: Sequence[str]) -> str:
    """Schema text of these columns, each followed by a comma, to put into the schema of a function's output."""
    return "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names)


def spread(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i] .. starts[i] + lengths[i]`` of all i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class WordMemo:
    """Remembers a result of variable length for each distinct word.

    ``work`` takes a list of distinct words as bytes and returns their results
    as one flat array and the length of each. When more than ``limit`` words
    or ``room`` bytes of results are held, the memo starts afresh, which
    bounds its memory. Make one for each task, so that it goes with the task.
    """

    def __init__(
        self, work: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000, room: int = 64 << 20
    ):
        self.work, self.limit, self.room = work, limit, room
        self.clear()

    def clear(self) -> None:
        self.keys, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.lengths, self.starts = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        flat, lengths = self.work(words)
        base = 0 if self.flat is None else len(self.flat)
        slots = len(self.lengths) + np.arange(len(keys))
        self.flat = flat if self.flat is None else np.concatenate([self.flat, flat])
        self.starts = np.concatenate([self.starts, base + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slot = np.insert(self.keys, at, keys), np.insert(self.slot, at, slots)

    def slots(self, words: Words, fold: np.ndarray = SAME) -> np.ndarray:
        """Position of each word's result in ``lengths`` and ``starts``."""
        keys, first, back = np.unique(words.hashes(fold), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit or (self.flat is not None and self.flat.nbytes > self.room):
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            own = first[new]
            raw = words.data.tobytes()
            self._learn(keys[new], [raw[a:b] for a, b in zip(words.start[own].tolist(), words.end[own].tolist())])
        return self.slot[np.searchsorted(self.keys, keys)][back]

    def results(self, words: Words, fold: np.ndarray = SAME) -> tuple[np.ndarray, np.ndarray]:
        """Results of all words in order as one flat array, and the length of each."""
        if not len(words.start):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slots = self.slots(words, fold)
        lengths = self.lengths[slots]
        return self.flat[spread(lengths, self.starts[slots])], lengths
