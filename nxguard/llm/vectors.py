"""Nearest neighbours by inner product over one-bit codes of rotated vectors.

A random rotation spreads a vector's length evenly over its components, so the
signs alone (one bit each) keep its direction well. Together with two scalars
of the vector they estimate its inner product with a query, and bound the
error. Only vectors whose upper bound reaches a query's k-th best lower bound
are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries and vectors in one comparison task.
QUERY_BLOCK = 1024
VECTOR_BLOCK = 16_384

# Standard deviations of the estimate that its error bound spans.
CONFIDENCE = 4.0


def random_rotation(dim: int, seed: int = 7) -> np.ndarray:
    """An orthogonal matrix drawn evenly from all rotations and reflections; the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode_vectors(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and how well each vector's signs match its direction (0 to 1)."""
    turned = vectors @ rotation
    norms = np.sqrt((turned * turned).sum(axis=1))
    match = np.abs(turned).sum(axis=1) / (norms * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), norms, match


def estimate_products(queries: np.ndarray, codes: np.ndarray, norms: np.ndarray, match: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all coded vectors, and bounds on their errors."""
    dim = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    turned = (queries @ rotation).astype(np.float32)
    scale = (norms / (match * np.sqrt(dim))).astype(np.float32)
    spread = norms * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(max(dim - 1, 1))
    lengths = np.sqrt((queries * queries).sum(axis=1))
    return turned @ signs.T * scale, CONFIDENCE * np.outer(lengths, spread).astype(np.float32) + np.float32(1e-5) * np.outer(lengths, norms).astype(np.float32)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, coded: tuple, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest vectors of this block, itself left out: query numbers, vector numbers, scores."""
    guess, error = estimate_products(queries, *coded, rotation)
    own = query_ids[:, None] == ids[None, :]
    low = np.where(own, -np.inf, guess - error)
    bar = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    found = []
    for q in range(len(queries)):
        near = np.flatnonzero((guess[q] + error[q] >= bar[q]) & ~own[q])
        scores = (vectors[near] * queries[q]).sum(axis=1)
        top = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(top), q), near[top], scores[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared: not null, not zero, all components finite."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(e.isNotNull() & finite & F.exists(e, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``. Vectors that are null, zero,
    or hold null or non-finite components take no part, a query never finds its
    own id, and vectors are compared only with queries of the same length.
    Nearest come first, and of equal scores the smaller ``vec_id``. With fewer
    than ``k`` candidates all are returned; without queries the result is empty.

    Queries and vectors are dealt into blocks, and each pair of blocks is one
    group of rows, so a group's size doesn't depend on the size of the tables.
    """
    size = F.size("embedding").alias("dim")
    rows = usable_vectors(vectors).select("vec_id", "embedding", size)
    asked = usable_vectors(queries).select("vec_id", "embedding", size)
    q_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    v_blocks = max(1, -(-rows.count() // VECTOR_BLOCK))

    def placed(df: DataFrame, own: str, blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        dealt = df.select("vec_id", "embedding", "dim", block, F.lit(is_query).alias("is_query"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    both = placed(asked, "q_block", q_blocks, "v_block", v_blocks, True).unionByName(
        placed(rows, "v_block", v_blocks, "q_block", q_blocks, False)
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["is_query"].to_numpy()
        ids, found = table["vec_id"].to_numpy(), (np.zeros(0, np.int64),) * 3
        q_ids, v_ids = ids[asks], ids[~asks]
        if len(q_ids) and len(v_ids):
            matrix = _matrix(table["embedding"].combine_chunks())
            rotation = random_rotation(matrix.shape[1])
            coded = encode_vectors(matrix[~asks], rotation)
            found = best_in_block(q_ids, matrix[asks], v_ids, matrix[~asks], coded, rotation, k)
        return pa.table({"query_id": q_ids[found[0]], "vec_id": v_ids[found[1]], "score": found[2].astype(np.float64)})

    near = both.groupBy("dim", "q_block", "v_block").applyInArrow(search, "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
