"""How the sources of each language differ in the words they use.

Documents become exact sparse count vectors, and the vectors of each source
are summed. Two sources are compared over all words of their language, but only
the words that both use are looked at one by one: a word that a source lacks
has the same share there as any other it lacks. A 64-bit hash stands for a word
where vectors are added up.

All shares are whole numbers, in parts of a thousand million.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nxguard.llm.words import LETTER, LOWER, lean, mix, split_ranges, spread, text_chunks
from nxguard.sources.store import shared_dir

# Words are runs of ASCII letters and of characters beyond ASCII.
TERM = LETTER | (np.arange(256) >= 128)
PARTS = 1_000_000_000

GROUP = ["lang", "source"]

CELL = ["group", "index", "term", "count", "docs"]
# Cells of vectors that a task gathers before it adds them up.
CELLS_HELD = 1 << 20


def share(count: Column, size: Column, terms: Column) -> Column:
    """Smoothed share of a word in parts of a thousand million, at least 1. ``size`` counts all words, ``terms`` the distinct ones."""
    return 1 + F.call_function("div", F.lit(PARTS).cast("decimal(19,0)") * (count + 1).cast("decimal(19,0)"), (size + terms).cast("decimal(19,0)"))


def divergence(p: Column, q: Column) -> Column:
    """Squared difference of two shares relative to the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _reduced(vectors: list[pa.Table]) -> pa.RecordBatch:
    """Sum of all vectors of each group, as one row for each of its words."""
    cells = pa.concat_tables(vectors).combine_chunks()
    summed = cells.append_column("at", pa.array(np.arange(len(cells)))).group_by(["group", "index"], use_threads=False)
    summed = summed.aggregate([("count", "sum"), ("docs", "sum"), ("at", "min")])
    columns = [summed["group"], summed["index"], cells["term"].take(summed["at_min"]), summed["count_sum"], summed["docs_sum"]]
    return pa.table(columns, names=CELL).combine_chunks().to_batches()[0]


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn documents into sparse count vectors, and add up those of each group as far as a task sees them."""
    vectors, held = [], 0
    for batch in batches:
        lang_keys, group_keys = batch.column("lang_key").to_numpy().view(np.uint64), batch.column("group").to_numpy()
        for row, stop, data, offsets in text_chunks(batch.column("text")):
            words = split_ranges(data, offsets, TERM[data])
            if not len(words.start):
                continue
            text = words.text_of_word()
            # Each language has its own words.
            index, first, word = np.unique(mix(words.hashes(LOWER) ^ lang_keys[row:stop][text]), return_index=True, return_inverse=True)
            entries, times = np.unique(text * len(index) + word, return_counts=True)
            text, word = np.divmod(entries, len(index))
            groups, group = np.unique(group_keys[row:stop], return_inverse=True)
            cells, back = np.unique(group[text] * len(index) + word, return_inverse=True)
            group, word = np.divmod(cells, len(index))
            sizes = (words.end - words.start)[first]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            terms = pa.LargeStringArray.from_buffers(len(index), pa.py_buffer(ends), pa.py_buffer(LOWER[data[spread(sizes, words.start[first])]]))
            counts = [np.bincount(back, times).astype(np.int64), np.bincount(back)]
            vectors.append(pa.table([pa.array(groups[group]), pa.array(index[word].view(np.int64)), terms.cast(pa.string()).take(pa.array(word)), *counts], names=CELL))
            held += len(cells)
            if held >= CELLS_HELD:
                yield _reduced(vectors)
                vectors, held = [], 0
    if vectors:
        yield _reduced(vectors)


def summed_vectors(docs: DataFrame, min_docs: int) -> DataFrame:
    """Sum of the count vectors of each ``group`` of documents, as one row for each word that its language keeps.

    ``index`` stands for a word of one language and ``term`` is the word.
    ``count`` is its number in the group and ``overall`` in the language;
    ``leads`` is true in one row of each word.
    """
    spark = docs.sparkSession
    cells = docs.select("group", F.xxhash64("lang").alias("lang_key"), "text").mapInArrow(lean(_sum_vectors), "group long, index long, term string, count long, docs long")
    # Rows of one word stay together, so that its groups and its language are summed after one shuffle.
    summed = cells.repartition("index").groupBy("index", "group", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("index")
    known = summed.select("*", *[f.over(word).alias(name) for name, f in (("in_docs", F.sum("docs")), ("overall", F.sum("count")), ("_first", F.min("group")))])
    path = f"{shared_dir(spark)}/terms-{uuid.uuid4().hex}"
    known.where(F.col("in_docs") >= min_docs).select("group", "index", "term", "count", "overall", (F.col("group") == F.col("_first")).alias("leads")).write.parquet(path)
    return spark.read.parquet(path)


def compare_pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each source from each other source of its language, over all words of the language.

    ``cells`` has the share ``p`` of each word that a group uses, and ``groups``
    the share ``none`` of a word that it lacks and the number ``used`` of
    words it uses. First every word counts as if the other side lacked it;
    the words that both use then replace that by their true value.
    """
    f, col = divergence, F.col
    one = groups.select("lang", "source", "terms", col("none").alias("p0"), col("used").alias("p_used"))
    two = groups.select("lang", col("source").alias("item"), col("none").alias("q0"), col("used").alias("q_used"))
    pairs = one.join(two, "lang").where("source != item")
    nowhere = (col("terms") - col("p_used") - col("q_used")) * f(col("p0"), col("q0"))
    levels = cells.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("n"))
    left = levels.join(two, "lang").where("source != item").select(*GROUP, "item", (col("n") * f(col("p"), col("q0"))).alias("value"))
    right = levels.select("lang", col("source").alias("item"), col("p").alias("q"), "n").join(one, "lang").where("source != item")
    right = right.select(*GROUP, "item", (col("n") * f(col("p0"), col("q"))).alias("value"))
    mine = cells.select(*GROUP, "index", "p", col("none").alias("p0"))
    other = cells.select("index", col("source").alias("item"), col("p").alias("q"), col("none").alias("q0"))
    both = mine.join(other, "index").where("source != item")
    true = f(col("p"), col("q")) - f(col("p"), col("q0")) - f(col("p0"), col("q")) + f(col("p0"), col("q0"))
    parts = [pairs.select(*GROUP, "item", nowhere.alias("value")), left, right, both.select(*GROUP, "item", true.alias("value"))]
    # Each part is summed by itself, so that its rows are combined before they are shuffled.
    summed = [part.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")) for part in parts]
    return reduce(DataFrame.unionByName, summed).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare every source with the others of its language, and list the words it uses more than its language does.

    Reads ``text``, ``lang`` and ``source``; nulls are empty strings, and
    other columns are ignored. A language keeps the words in at least
    ``min_docs`` of its documents. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (from 1, highest value first, ties by
    ``item``): part ``pair`` has one row for each other source, with value 0
    where the language keeps no word, and part ``term`` the first
    ``top_terms`` words. Repeated rows count again. An empty table gives an
    empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", *GROUP)]).withColumn("group", F.xxhash64(*GROUP))
    counted = summed_vectors(docs, min_docs)
    col = F.col
    used = counted.groupBy("group").agg(F.sum("count").alias("size"), F.count(F.lit(1)).alias("used"), F.count_if("leads").alias("led"))
    groups = docs.select(*GROUP, "group").distinct().join(used, "group", "left").fillna(0, ["size", "used", "led"]).checkpoint()
    langs = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.sum("led").alias("terms"))
    none = F.when(col("terms") > 0, share(F.lit(0), col("size"), col("terms"))).otherwise(1)
    groups = groups.join(langs, "lang").withColumn("none", none).checkpoint()
    rated = counted.join(groups, "group").withColumn("p", share(col("count"), col("size"), col("terms")))
    pairs = compare_pairs(rated.select(*GROUP, "index", "p", "none"), groups).select(*GROUP, F.lit("pair").alias("part"), "item", "value")

    above = rated.withColumn("q", share(col("overall"), col("lang_size"), col("terms"))).where("p > q")
    terms = above.select(*GROUP, F.lit("term").alias("part"), col("term").alias("item"), divergence(col("p"), col("q")).alias("value"))
    order = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    first = terms.withColumn("rank", F.row_number().over(order)).where(col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)
