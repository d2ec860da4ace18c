"""Match 64-bit keys across a corpus through packed buckets.

Keys that many texts emit, a few per hundred bytes of text, would be billions
of small rows. Here a task packs all entries of one bucket into one binary
row, Spark shuffles buckets, and a bucket's entries are matched as numpy
arrays. The number of buckets grows with the number of entries, so a bucket's
size stays the same.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nxguard.llm.words import lean, release_memory

# Entries aimed at in one bucket.
BUCKET_ENTRIES = 1 << 19


def bucket_count(entries: int) -> int:
    return max(1, -(-entries // BUCKET_ENTRIES))


PACKED = "bucket int, kind string, entries binary"


def packed(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Deal a structured array by its ``key`` field: one row for each bucket in use, which also names the fields."""
    bucket = (entries["key"] >> np.uint64(16)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    entries, bucket = entries[order], bucket[order]
    at = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    parts = [x.tobytes() for x in np.split(entries, at[1:])] if len(at) else []
    kind = pa.array([json.dumps(entries.dtype.descr)] * len(parts), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(bucket[at].astype(np.int32)), kind, pa.array(parts, pa.binary())], names=["bucket", "kind", "entries"])


def unpacked(table: pa.Table) -> np.ndarray:
    """All entries of a bucket."""
    kind = np.dtype([tuple(field) for field in json.loads(table["kind"][0].as_py())])
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table["entries"]])


def match_buckets(
    docs: DataFrame,
    emit: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    buckets: int,
    steps: list[Callable[[np.ndarray], np.ndarray]],
    finish: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Emit entries from ``docs``, gather them by key, and turn each bucket into rows.

    Entries are structured arrays with a ``key``. Each of ``steps`` takes a
    bucket's entries and returns new ones, which are gathered by their own key;
    ``finish`` returns the rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in emit(batches):
            yield packed(entries, buckets)

    def by_bucket(work: Callable[[np.ndarray], pa.Table]) -> Callable[[pa.Table], pa.Table]:
        def run(table: pa.Table) -> pa.Table:
            out = work(unpacked(table))
            release_memory()
            return out

        return run

    def deal_again(step: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], pa.Table]:
        return lambda entries: pa.Table.from_batches([packed(step(entries), buckets)])

    dealt = docs.mapInArrow(lean(pack), PACKED)
    for step in steps:
        dealt = dealt.groupBy("bucket").applyInArrow(by_bucket(deal_again(step)), PACKED)
    return dealt.groupBy("bucket").applyInArrow(by_bucket(finish), schema)
