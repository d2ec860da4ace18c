"""Token ids of documents in a compact, randomly readable file format.

Ids are stored in as few bits as the vocabulary needs, in blocks of whole
documents. A block carries its documents' ids and lengths and its position in
the token stream, so one document can be read without unpacking what lies
before it. The blocks are rows of a Parquet folder, which gives the files
Spark's commit protocol: a lost executor leaves no half-written block behind,
and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.llm.words import LETTER, LOWER, SPACE, WordMemo, split_ranges, text_chunks

BLOCK_SCHEMA = "part int, part_start long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, packed binary"
_BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def id_bits(vocab_size: int) -> int:
    """Fewest bits that hold every id below ``vocab_size``."""
    return max(1, int(vocab_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another, ``bits`` each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spelled = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=bits)
    return np.packbits(spelled.reshape(-1), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype(np.uint32)
    first, skip = divmod(start * bits, 8)
    piece = np.frombuffer(packed, np.uint8, (skip + count * bits + 7) // 8, first)
    spelled = np.unpackbits(piece, bitorder="little")[skip : skip + count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = spelled
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


class TextEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space.

    The tokenizer sees each distinct word of a task once. Words are also
    parted where an ASCII letter is followed by another ASCII character,
    a place where such tokenizers always begin anew. Texts that spell one of
    the tokenizer's added tokens are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = WordMemo(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        done = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(done.word_ids, np.int64), minlength=len(words))
        return np.array(done.ids, np.uint32), counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and the number of ids of each text."""
        raw = data.tobytes()
        if any(mark in raw for mark in self.added):
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
            lengths = np.array([len(i) for i in ids], np.int64)
            return np.array([x for i in ids for x in i], np.uint32), lengths
        letter = LETTER[data]
        cuts = np.flatnonzero(letter[:-1] & ~letter[1:] & (data[1:] < 128)) + 1
        words = split_ranges(data, offsets, ~SPACE[data], cuts)
        ids, per_word = self.memo.results(words, LOWER)
        before = np.concatenate([[0], np.cumsum(per_word)])[words.first]
        return ids.astype(np.uint32), np.diff(before)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and vocabulary file."""
    return TextEncoder(path)


def _encode_blocks(path: str, end_id: int | None):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        bits, part, written = id_bits(encoder.vocab_size), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column(0)
            for row, stop, data, offsets in text_chunks(batch.column(1)):
                ids, lengths = encoder.encode(data, offsets)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(lengths), end_id)
                    lengths = lengths + 1
                own = [[part], [written], [len(ids)], [bits], [doc_ids.slice(row, stop - row).to_pylist()], [lengths], [pack_ids(ids, bits)]]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(own, _BLOCK_ARROW)], schema=_BLOCK_ARROW)
                written += len(ids)

    return blocks


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None) -> None:
    """Encode ``text`` of ``docs`` in ascending ``doc_id`` order and write the blocks to the new folder ``path``.

    A null text is empty. ``end_id`` is appended to every document. Other
    columns are ignored, and an empty table gives a folder without blocks.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode_blocks(tokenizer_path, end_id), BLOCK_SCHEMA).write.parquet(path)


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = unpack_ids(block["packed"], block["bits"], 0, block["n_ids"])
            ends = np.cumsum(np.array(block["lengths"], np.int64))
            starts = ends - block["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ends), block["part"]), pa.int32()),
                    pa.array(starts + block["part_start"], pa.int64()),
                    pa.array(block["lengths"], pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read written blocks back: each document's place in the token stream, its length and a checksum of its ids.

    The driver sees one total for each part of the folder, never rows of
    documents.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    ends = np.cumsum([r["n"] for r in totals]).tolist()
    parts = spark.createDataFrame([(r["part"], e - r["n"]) for r, e in zip(totals, ends)], "part int, before long")
    rows = blocks.mapInArrow(_document_rows, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
