"""Link documents whose sets of word n-grams overlap, exactly and at any size.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold, so each holds most of the other's shingles. Three steps use that:

1. Sieve. Of its smallest shingle hashes, a linked text shares a minimum number
   with others. Most texts of a corpus don't, and go no further.
2. Meet. Among those left, each shingle's frequency is known. A text needs only
   its rarest shingles to meet all its partners.
3. Search. Texts that meet form small groups with inverted lists from shingle
   to texts. For each text, its short lists are merged and counted; its long
   lists are only probed, by binary search, for the texts that can still reach
   the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nxguard.llm.buckets import bucket_count, match_buckets
from nxguard.llm.components import connected_components
from nxguard.llm.words import LOWER, ROW_CHUNK_BYTES, Words, lean, mix, split_words, spread, text_chunks
from nxguard.sources.store import shared_dir

WORDS, PERCENT = 4, 85

ENTRY = np.dtype([("key", "u8"), ("set", "u8"), ("size", "u4")])

# Entries that a task gathers before it deals them into buckets.
ENTRIES_AT_ONCE = 1 << 17

# Texts on either side of one search task; larger groups are dealt into several tasks.
TILE_TEXTS = 500

# Weight of a probe against a merged entry when lists are divided into short and long.
PROBE_COST = 0.01


def required_overlap(size, percent: int):
    """Fewest shared shingles with which a set of this size can reach the threshold."""
    return -(-size * percent // 100)


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order; a text shorter than a shingle is one shingle."""
    h = words.hashes(LOWER)
    rolled = h.copy()
    for k in range(1, length):
        rolled = mix(rolled[: len(h) - k] * np.uint64(3) + h[k:]) if len(h) > k else rolled[:0]
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= length:
            yield np.unique(rolled[a : b - length + 1])
        elif b > a:
            short = h[a]
            for x in h[a + 1 : b]:
                short = mix(short[None] * np.uint64(3) + x)[0]
            yield np.array([short ^ np.uint64(b - a)], np.uint64)
        else:
            yield h[:0]


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _describe(length: int, with_shingles: bool):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1), ROW_CHUNK_BYTES):
                sets = list(shingle_sets(split_words(data, offsets), length))
                out = [batch.column(0).slice(row, stop - row), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())]
                if with_shingles:
                    out.append(pa.array([s.tobytes() for s in sets], pa.binary()))
                yield pa.RecordBatch.from_arrays(out, names=["doc_id", "n_shingles", "set", "shingles"][: len(out)])

    return describe


def _entries(heads: dict[int, tuple[np.ndarray, int]]) -> np.ndarray:
    """Entries of some shingles of each set, given with the size of the whole set."""
    taken = [len(head) for head, _ in heads.values()]
    out = np.empty(sum(taken), ENTRY)
    out["key"] = np.concatenate([head for head, _ in heads.values()])
    out["set"] = np.repeat(np.array(list(heads), np.int64).view(np.uint64), taken)
    out["size"] = np.repeat([size for _, size in heads.values()], taken)
    return out


def _emit_smallest(length: int, percent: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        heads, held = {}, 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), ROW_CHUNK_BYTES):
                for s in shingle_sets(split_words(data, offsets), length):
                    if len(s):
                        # A copy, so that the rest of the set isn't held with it.
                        head = s[: 2 * (len(s) - required_overlap(len(s), percent)) + 1].copy()
                        heads[set_key(s)] = head, len(s)
                        held += len(head)
                if held >= ENTRIES_AT_ONCE:
                    yield _entries(heads)
                    heads, held = {}, 0
        if heads:
            yield _entries(heads)

    return emit


def _emit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
        out = np.empty(sum(map(len, shingles)), ENTRY)
        if len(out):
            out["key"] = np.concatenate(shingles)
            sizes = [len(x) for x in shingles]
            out["set"] = np.repeat(batch.column(0).to_numpy().view(np.uint64), sizes)
            out["size"] = np.repeat(sizes, sizes)
            yield out


def _shared(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key several sets have, and how many sets have it."""
    entries = entries[np.lexsort((entries["set"], entries["key"]))]
    new_key = np.diff(entries["key"], prepend=~entries["key"][:1]) != 0
    entries = entries[new_key | (np.diff(entries["set"], prepend=entries["set"][:1]) != 0)]
    _, back, times = np.unique(entries["key"], return_inverse=True, return_counts=True)
    several = times[back] > 1
    return entries[several], times[back][several]


def _count_by_set(entries: np.ndarray) -> np.ndarray:
    """For each set, how many of its shingles in this bucket others share."""
    sets, n = np.unique(_shared(entries)[0]["set"], return_counts=True)
    out = np.empty(len(sets), [("key", "u8"), ("n", "u4")])
    out["key"], out["n"] = sets, n
    return out


def _add_up(entries: np.ndarray) -> pa.Table:
    sets, back = np.unique(entries["key"], return_inverse=True)
    return pa.table({"set": sets.view(np.int64), "shared": np.bincount(back, entries["n"], len(sets)).astype(np.int64)})


def _return_to_set(entries: np.ndarray) -> np.ndarray:
    """Shared shingles with their frequency, keyed by the set that has them."""
    entries, times = _shared(entries)
    out = np.empty(len(entries), [("key", "u8"), ("shingle", "u8"), ("size", "u4"), ("times", "u4")])
    out["key"], out["shingle"], out["size"], out["times"] = entries["set"], entries["key"], entries["size"], times
    return out


def _rarest(percent: int):
    """The shared shingles by which a set must meet its partners: those left of its rarest after the ones that it has alone."""

    def rarest(entries: np.ndarray) -> pa.Table:
        entries = entries[np.lexsort((entries["shingle"], entries["times"], entries["key"]))]
        _, at, n = np.unique(entries["key"], return_index=True, return_counts=True)
        size = entries["size"][at].astype(np.int64)
        take = size - required_overlap(size, percent) + 1 - (size - n)
        own = entries[spread(np.clip(take, 0, n), at)]
        return pa.table({"set": own["key"].astype(np.int64), "key": own["shingle"].astype(np.int64)})

    return rarest


class Forest:
    """Groups that grow by links, so that a link inside a group needn't be kept or looked for."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def group(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = int(self.up[i])
        return i

    def link(self, i: int, j: int) -> bool:
        a, b = self.group(i), self.group(j)
        self.up[max(a, b)] = min(a, b)
        return a != b


def overlap_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between texts of ``left`` and of ``right`` that join all that are linked, one fewer than the texts of a group.

    For a text that needs T shared shingles, the L longest lists are set apart.
    Texts found fewer than T - L times in the other lists can't reach T.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(right, sizes[right])
    tokens = np.concatenate([sets[i] for i in right]) if len(right) else np.zeros(0, np.uint64)
    order = np.lexsort((owner, tokens))
    tokens, owner = tokens[order], owner[order]
    forest, links = Forest(len(sets)), []
    for q in left.tolist():
        need = int(required_overlap(sizes[q], percent))
        begin, end = np.searchsorted(tokens, sets[q]), np.searchsorted(tokens, sets[q], "right")
        length = end - begin
        by_length = np.argsort(length, kind="stable")
        longest = int(length.max(initial=0))
        apart = min(int(need / (PROBE_COST * np.log2(longest + 1) * need + 1)), need - 1)
        short, long = by_length[: len(by_length) - apart], by_length[len(by_length) - apart :]
        found = np.bincount(owner[spread(length[short], begin[short])], minlength=len(sets))
        near = np.flatnonzero(found >= need - apart)
        near = near[(near != q) & (required_overlap(sizes[near], percent) <= sizes[q]) & (need <= sizes[near])]
        for k in long.tolist():
            if not len(near):
                break
            own = owner[begin[k] : end[k]]
            at = np.minimum(np.searchsorted(own, near), max(len(own) - 1, 0))
            found[near] += own[at] == near if len(own) else 0
        both = found[near]
        for j in near[100 * both >= percent * (sizes[q] + sizes[near] - both)].tolist():
            if forest.link(q, j):
                links.append((q, j))
    return links


def _search(percent: int):
    def search(table: pa.Table) -> pa.Table:
        keys = table["set"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        side = table["side"].to_numpy()
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        links = np.array(overlap_links(sets, left, right, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})

    return search


def _tiles(members: DataFrame) -> DataFrame:
    """Deal each group's members into tasks so that every two of them meet in one; ``side`` is 0, 1, or 2 for both."""
    sizes = members.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / TILE_TEXTS).alias("parts"))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    dealt = members.join(sizes, "anchor").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side: Column = F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)
    return dealt.select("set", "anchor", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), side.cast("int").alias("side"))


def link_documents(docs: DataFrame, length: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it reaches by links, for each row.

    Shingles are ``length`` neighbouring words of the whole text, A-Z in lower
    case; a text of fewer words is one shingle. Texts link when their sets'
    Jaccard similarity is at least ``percent`` / 100. Null texts and texts
    without words have no shingles and no links. Texts with equal sets are
    handled once. Other columns are left out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = docs.mapInArrow(lean(_describe(length, False)), "doc_id long, n_shingles long, set long").checkpoint()
    sets = described.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")).checkpoint()

    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = bucket_count(total * 2 * (100 - percent) // 100)
    counted = match_buckets(docs.select("text"), _emit_smallest(length, percent), buckets, [_count_by_set], _add_up, "set long, shared long")
    smaller = F.ceil(F.col("n_shingles") * percent / 100)
    least = smaller - F.ceil(smaller * percent / 100) + 1
    left = counted.join(sets, "set").where(F.col("shared") >= least)
    full = docs.join(left.select("doc_id"), "doc_id").mapInArrow(lean(_describe(length, True)), "doc_id long, n_shingles long, set long, shingles binary")
    full = full.dropDuplicates(["set"]).checkpoint()

    total = full.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    meeting = match_buckets(full.select("set", "shingles"), _emit_all, bucket_count(total), [_return_to_set], _rarest(percent), "set long, key long").checkpoint()

    anchors = meeting.groupBy("key").agg(F.min("set").alias("anchor"), F.max("set").alias("_last")).where("anchor != _last").select("key", "anchor").checkpoint()
    members = meeting.join(anchors, "key").select("anchor", "set").distinct().checkpoint()
    tiles = _tiles(members).join(full.select("set", "shingles"), "set")
    links = tiles.groupBy("anchor", "low", "high").applyInArrow(_search(percent), "a long, b long").distinct()

    named = sets.select("set", F.col("doc_id").alias("first_doc"))
    edges = links.join(named.toDF("a", "doc_a"), "a").join(named.toDF("b", "doc_b"), "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    groups = connected_components(edges.checkpoint())
    labelled = named.join(groups, named["first_doc"] == groups["node"], "left").select("set", F.coalesce("component", "first_doc").alias("component_id"))
    return described.join(labelled, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
