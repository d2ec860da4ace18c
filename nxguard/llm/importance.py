"""Choose documents that resemble good ones, by importance resampling.

Two bag models over hashed words and word pairs describe the target texts and
the raw corpus. A document's weight is the ratio of its probability under the
two. Adding Gumbel noise to the logarithm and keeping the largest k draws k
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.words import LOWER, mix, split_words, text_chunks
from nxguard.sources.store import shared_dir

BUCKETS = 1 << 16

# Target documents that the model of good text is learned from, at most: those with the smallest
# hashed doc_id. Their ids, 8 bytes each, go to every task, so that no text is shuffled.
TARGET_SAMPLE = 50_000


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of neighbouring words of each text: bucket numbers, and the text each belongs to."""
    words = split_words(data, offsets)
    h, text = words.hashes(LOWER), words.text_of_word()
    paired = text[1:] == text[:-1]
    pairs = mix(h[:-1] * np.uint64(3) + h[1:])[paired]
    return (np.concatenate([h, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][paired]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column(0).to_numpy(zero_copy_only=False)
        for row, stop, data, offsets in text_chunks(batch.column(1)):
            features, text = text_features(data, offsets)
            raw += np.bincount(features, minlength=BUCKETS)
            target += np.bincount(features[good[row:stop][text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, good_ids: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``doc_id`` and ``log_ratio``, the log-ratio of each whole text's probabilities under the two models; 0 for a text without words.

    It is the sum over all features of the text.
    ``good_ids`` names the target documents by ``doc_id``; at most
    ``TARGET_SAMPLE`` of them are used. The raw model counts all documents. The driver receives
    the counts of 65,536 buckets, however large the corpus is.
    """
    chosen = good_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")
    counted = marked.select(F.coalesce("good", F.lit(False)).alias("good"), "text").mapInArrow(_count, "bucket long, raw long, target long")
    table = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    counts = np.zeros((2, BUCKETS))
    for i, name in enumerate(("raw", "target")):
        counts[i, table["bucket"].to_numpy()] = table[name].to_numpy()
    raw, target = np.log((counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True))
    shared = docs.sparkSession.sparkContext.broadcast(target - raw)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1)):
                features, text = text_features(data, offsets)
                total = np.bincount(text, shared.value[features], stop - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), pa.array(total.astype(float))], names=["doc_id", "log_ratio"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, log_ratio double")


def largest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """Exactly the ``k`` rows with the largest ``column``; of equal values the smaller ``doc_id``.

    Rows are range-partitioned, so the driver only adds up one count for each
    partition and the partition that holds the k-th row is cut.
    """
    shared_dir(rows.sparkSession)
    ordered = rows.orderBy(F.desc(column), "doc_id").withColumn("_part", F.spark_partition_id()).checkpoint()
    left, whole, cut = k, [], None
    for part, n in sorted((r["_part"], r["count"]) for r in ordered.groupBy("_part").count().collect()):
        if n > left:
            cut = part
            break
        whole.append(part)
        left -= n
    kept = ordered.where(F.col("_part") <= (whole[-1] if whole else -1))
    if cut is not None and left > 0:
        kept = kept.unionByName(ordered.where(F.col("_part") == cut).orderBy(F.desc(column), "doc_id").limit(left))
    return kept.drop("_part")


def resample_documents(docs: DataFrame, good_ids: DataFrame, share: float, temperature: float = 1.0, seed: int = 11) -> DataFrame:
    """Draw ``share`` of ``docs`` without replacement, by resemblance to the documents in ``good_ids``.

    Returns ``doc_id``, ``log_ratio`` and ``draw_key`` of the chosen ones. The
    noise comes from a hash of ``doc_id`` and ``seed``, so the same rows give
    the same draw. At ``temperature`` 1 the draw is in proportion to the ratio;
    a lower one follows it more closely. Null
    and blank texts have ratio 0; an empty table gives an empty result.
    """
    weighed = log_ratios(docs, good_ids)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weighed.withColumn("draw_key", F.col("log_ratio") / temperature - F.log(-F.log(uniform)))
    return largest(keyed, "draw_key", round(share * docs.count()))
