"""Remove lines that repeat an earlier line of the corpus, exactly or but for a few edits.

Lines that differ by at most t edits agree on one of t + 1 segments. Every line
is therefore indexed by its segments, and looks up, among lines of its own and
slightly smaller lengths, the substrings that could be such a segment. Pairs
that meet are verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.buckets import bucket_count, match_buckets
from nxguard.llm.words import Words, column_types, lean, mix, range_hashes, split_ranges, text_chunks
from nxguard.sources.store import shared_dir

MAX_EDITS = 1

# Shorter lines, in bytes, are compared for equality only.
MIN_BYTES = 20

# Stands for a null doc_id, which comes before all others.
NO_ID = -(1 << 63)

ENTRY = np.dtype([("key", "u8"), ("line", "u8"), ("couples", "u8"), ("others", "u8"), ("size", "i4"), ("indexed", "?")])

PLACE = pa.struct([("doc_id", pa.int64()), ("version", pa.int64()), ("number", pa.int64())])
SPELLED = pa.schema([("line", pa.int64()), ("place", PLACE), ("spelled", pa.string())])

# Groups up to this many lines are compared pair by pair; larger ones are parted again by their couples of letters.
SMALL_GROUP = 64

# An edit takes away or adds at most this many couples of neighbouring letters.
COUPLES_OF_EDIT = 4

# The bit of each couple, in one of two tables. A line feed before the other letter counts for nothing.
_HASHED = mix(np.arange(1 << 16, dtype=np.uint64))
_COUPLES = [np.where(_HASHED >> np.uint64(6) & np.uint64(1) == i, np.uint64(1) << (_HASHED & np.uint64(63)), np.uint64(0)) for i in (0, 1)]
for _table in _COUPLES:
    _table[10 << 8 : 11 << 8] = 0


def text_lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Lines of all texts that aren't empty."""
    return split_ranges(data, offsets, data != 10)


def odd_couples(data: np.ndarray, lines: Words) -> list[np.ndarray]:
    """For each line twice 64 bits: whether couples of neighbouring letters that hash to this bit are odd in number."""
    couple = data.astype(np.uint16) << np.uint16(8)
    couple[:-1] |= data[1:]
    out = []
    for table in _COUPLES:
        bits = table[couple]
        bits[lines.end - 1] = 0
        out.append(np.bitwise_xor.reduceat(bits, lines.start))
    return out


def segments(sizes: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Begin and end of each of the ``edits + 1`` segments of lines of these sizes."""
    parts = edits + 1
    return [(sizes * i // parts, sizes * (i + 1) // parts) for i in range(parts)]


def segment_keys(data: np.ndarray, start: np.ndarray, size: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys of every line, the lines that have them, and whether they are its own segments or look-ups.

    A look-up for segment i of a line that is ``gap`` bytes shorter needs only
    the shifts that leave room for the edits before and after the segment.
    """
    for gap in range(edits + 1):
        for i, (begin, end) in enumerate(segments(size - gap, edits)):
            for shift in range(max(-i, gap - (edits - i)), min(i, gap + (edits - i)) + 1):
                fits = np.flatnonzero((begin + shift >= 0) & (end + shift <= size) & (end > begin))
                at = start[fits] + shift
                found = range_hashes(data, at + begin[fits], at + end[fits])
                yield mix(found ^ ((size[fits] - gap) * 64 + i).astype(np.uint64)), fits, gap == 0 and shift == 0


def _emit_keys(edits: int, min_bytes: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                lines = text_lines(data, offsets)
                if not len(lines.start):
                    continue
                couples, others = odd_couples(data, lines)
                hashes, first = np.unique(lines.hashes(), return_index=True)
                size = (lines.end - lines.start)[first]
                long = size >= min_bytes
                hashes, first, size = hashes[long], first[long], size[long]
                for keys, fits, indexed in segment_keys(data, lines.start[first], size, edits):
                    out = np.empty(len(keys), ENTRY)
                    out["key"], out["line"] = keys, hashes[fits]
                    out["couples"], out["others"] = couples[first[fits]], others[first[fits]]
                    out["size"], out["indexed"] = size[fits], indexed
                    yield out

    return emit


def _close_pairs(entries: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lines of one key that an own segment and sizes allow to be near, and whose couples of letters differ in few enough bits.

    ``entries`` are sorted by key. In a large group, the 128 bits are cut into two slices more than near lines can differ
    in, so that near lines agree on two slices at least. Only lines that agree on the same two are compared. Groups
    without a line that has the key as its own segment only look it up, and find nothing.
    """
    _, group, count = np.unique(entries["key"], return_inverse=True, return_counts=True)
    met = np.bincount(group, entries["indexed"])[group] > 0
    entries, large = entries[met], (count[group] > SMALL_GROUP)[met]
    yield from _compare(entries[~large], entries["key"][~large], edits)
    crowd = entries[large]
    slices = COUPLES_OF_EDIT * edits // 2 + 1
    masks = [np.uint64((1 << 64 * (i + 1) // slices) - (1 << 64 * i // slices)) for i in range(slices)]
    parts = [mix(crowd[half] & mask) ^ np.uint64(i) for i, half in enumerate(("couples", "others")) for mask in masks]
    for one, other in combinations(parts, 2) if len(crowd) else ():
        part = mix(crowd["key"] ^ mix(one + np.uint64(3) * other))
        order = np.argsort(part, kind="stable")
        yield from _compare(crowd[order], part[order], edits)


def _compare(entries: np.ndarray, group: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each entry with the next of its group, then with the one after that, until no group is long enough."""
    couples, most = np.ascontiguousarray(entries["couples"]), COUPLES_OF_EDIT * edits
    at, gap = np.arange(len(entries)), 1
    while True:
        at = at[: np.searchsorted(at, len(entries) - gap)]
        at = at[group[at] == group[at + gap]]
        if not len(at):
            return
        apart = np.bitwise_count(couples[at] ^ couples[at + gap])
        likely = np.flatnonzero(apart <= most)
        one, other = entries[at[likely]], entries[at[likely] + gap]
        near = apart[likely] + np.bitwise_count(one["others"] ^ other["others"]) <= most
        near &= (one["indexed"] | other["indexed"]) & (one["line"] != other["line"])
        near &= np.abs(one["size"] - other["size"]) <= edits
        if near.any():
            found = one["line"][near], other["line"][near]
            yield np.minimum(*found), np.maximum(*found)
        gap += 1


def _match_lines(edits: int):
    def match(entries: np.ndarray) -> pa.Table:
        entries = entries[np.lexsort((entries["indexed"], entries["line"], entries["key"]))]
        again = np.zeros(len(entries), bool)
        again[1:] = np.logical_and.reduce([entries[name][1:] == entries[name][:-1] for name in ("key", "line", "indexed")])
        pairs = [(np.zeros(0, np.uint64),) * 2, *_close_pairs(entries[~again], edits)]
        found = np.unique(np.stack([np.concatenate(x) for x in zip(*pairs)]), axis=1).view(np.int64)
        return pa.table({"one": found[0], "other": found[1]})

    return match


def within_edits(one: list[bytes], other: list[bytes], edits: int) -> np.ndarray:
    """Which pairs are at most ``edits`` insertions, deletions or substitutions apart; all pairs advance together.

    A state is a band of ``2 * edits + 1`` bits, one for each shift between the
    two strings; there is one state for each number of edits spent.
    """
    sizes, others = np.array([len(x) for x in one]), np.array([len(x) for x in other])
    longest = int(max(sizes.max(initial=0), others.max(initial=0)))
    a = np.array(one, f"S{longest + 1}").view(np.uint8).reshape(len(one), -1) if len(one) else np.zeros((0, 1), np.uint8)
    b = np.zeros((len(one), longest + 2 * edits + 2), np.uint8)
    if len(one):
        b[:, edits : edits + longest + 1] = np.array(other, f"S{longest + 1}").view(np.uint8).reshape(len(one), -1)
    band = np.uint32((1 << (2 * edits + 1)) - 1)
    reached = [np.full(len(one), ((1 << (e + 1)) - 1) << edits, np.uint32) & band for e in range(edits + 1)]
    for i in range(longest):
        same = np.zeros(len(one), np.uint32)
        for shift in range(2 * edits + 1):
            same |= (b[:, i + shift] == a[:, i]).astype(np.uint32) << np.uint32(shift)
        now = [reached[0] & same]
        for e in range(1, edits + 1):
            now.append((reached[e] & same | reached[e - 1] | reached[e - 1] >> np.uint32(1) | now[e - 1] << np.uint32(1)) & band)
        going = i < sizes
        reached = [np.where(going, new, old) for new, old in zip(now, reached)]
    shift = others - sizes + edits
    inside = (shift >= 0) & (shift <= 2 * edits)
    return inside & (reached[edits] >> np.where(inside, shift, 0).astype(np.uint32) & np.uint32(1) == 1)


def _verify(edits: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = ([x.encode() for x in batch.column(i).to_pylist()] for i in (1, 2))
            order = sorted(range(len(one)), key=lambda i: len(one[i]))
            while order:
                # Pairs of like length together, at most about 16 MB of them at once.
                own = order[-max(1, (16 << 20) // (len(one[order[-1]]) + 1)) :]
                del order[-len(own) :]
                near = within_edits([one[i] for i in own], [other[i] for i in own], edits)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.array(own)[near]))], names=["later"])

    return verify


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        versions = batch.column(2).to_numpy()
        for row, stop, data, offsets in text_chunks(batch.column(1)):
            lines = text_lines(data, offsets)
            text = lines.text_of_word()
            number = np.arange(len(text)) - lines.first[text]
            hashes, doc, version = lines.hashes(), ids[row:stop][text], versions[row:stop][text]
            order = np.lexsort((number, version, doc, hashes))
            own = order[np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[own].view(np.int64)), pa.array(doc[own]), pa.array(version[own]), pa.array(number[own])], names=["line", "doc_id", "version", "number"])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text, which is split once."""
    for batch in batches:
        for text, ids, version, wanted in zip(*(batch.column(name).to_pylist() for name in ("text", "doc_id", "version", "wanted"))):
            lines = [line for line in text.split("\n") if line]
            rows = [{"line": w["line"], "place": {"doc_id": ids, "version": version, "number": w["number"]}, "spelled": lines[w["number"]]} for w in wanted]
            yield pa.RecordBatch.from_pylist(rows, SPELLED)


def near_lines(docs: DataFrame, firsts: DataFrame, max_edits: int, min_bytes: int) -> DataFrame:
    """``line`` hashes of the distinct lines that have an earlier line within ``max_edits`` edits."""
    entries = firsts.count() * (max_edits + 1) * (max_edits + 2)
    pairs = match_buckets(docs.select("text"), _emit_keys(max_edits, min_bytes), bucket_count(entries), [], _match_lines(max_edits), "one long, other long")
    pairs = pairs.distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("one", "other")).alias("line")).distinct().join(firsts, "line")
    wanted = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("line", "number")).alias("wanted"))
    texts = docs.select("doc_id", "version", "text").join(wanted, ["doc_id", "version"])
    texts = texts.mapInArrow(lean(_spell), "line long, place struct<doc_id: long, version: long, number: long>, spelled string").dropDuplicates(["line"])
    one, other = (texts.select(F.col("line").alias(n), F.struct("place", "line", "spelled").alias(f"{n}_text")) for n in ("one", "other"))
    both = pairs.join(one, "one").join(other, "other")
    later = F.greatest("one_text", "other_text")["line"].alias("later")
    return both.select(later, "one_text.spelled", F.col("other_text.spelled").alias("spelled_2")).mapInArrow(lean(_verify(max_edits)), "later long").distinct()


def _drop_lines(carry: Sequence[str]):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, kept in zip(batch.column("text").to_pylist(), batch.column("kept").to_pylist()):
                number, stay, lines, kept = -1, [], (text or "").split("\n"), set(kept or ())
                for line in lines:
                    number += line != ""
                    if number in kept or line == "":
                        stay.append(line)
                removed.append(len(lines) - len(stay))
                texts.append("\n".join(stay) if removed[-1] else text)
            ids = pc.if_else(pc.equal(batch.column("doc_id"), NO_ID), None, batch.column("doc_id"))
            same = [batch.column(name) for name in carry]
            yield pa.RecordBatch.from_arrays([ids, *same, pa.array(texts, pa.string()), pa.array(removed, pa.int32())], names=["doc_id", *carry, "text", "lines_removed"])

    return drop


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, and ``lines_removed``, one row for each row.

    Lines are parted by line feeds. A line goes if the corpus has an equal line
    before it, or one within ``max_edits`` edits (counted in UTF-8 bytes); order
    is by ``doc_id``, then by place in the text. Lines below ``min_bytes`` bytes
    go only if they are equal; empty lines always stay. A text that loses all its lines becomes empty; a null text
    stays null. Rows equal in ``doc_id`` and text count as one document. The
    columns named in ``carry`` follow ``doc_id`` unchanged; others are left out.
    """
    shared_dir(docs.sparkSession)
    types = column_types(docs, carry)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("version"), *carry)
    found = docs.select("doc_id", "text", "version").mapInArrow(lean(_first_lines), "line long, doc_id long, version long, number long")
    firsts = found.groupBy("line").agg(F.min(F.struct("doc_id", "version", "number")).alias("place")).select("line", "place.*").checkpoint()
    kept = firsts.join(near_lines(docs, firsts, max_edits, min_bytes).withColumnRenamed("later", "line"), "line", "left_anti")
    kept = kept.groupBy("doc_id", "version").agg(F.collect_list("number").alias("kept"))
    return docs.join(kept, ["doc_id", "version"], "left").select("doc_id", "text", "kept", *carry).mapInArrow(lean(_drop_lines(carry)), f"doc_id long, {types}text string, lines_removed int")
