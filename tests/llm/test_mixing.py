"""Source mixing: targets, tilted rates and odd tables. All texts are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from nxguard.llm.mixing import MAX_REPEATS, mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string"


def by_source(rows):
    out = {}
    for r in rows:
        out.setdefault(r.source, []).append(r)
    return out


def reshared(sizes, weights=(5.0, 2.0, 1.0)):
    """Targets by repeated resharing: whatever is above three times a source's size goes to the others."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(5)
    for _ in range(5):
        sizes = {s: int(10 ** rng.uniform(0, 5)) for s in ["a", "b", "c", "d", "é", "z", None]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {r.source: r.target for r in source_targets(table).collect()} == pytest.approx(reshared(sizes))


def test_many_small_sources_and_a_large_one_of_equal_texts_meet_their_targets(spark):
    small = spark.range(60_000).select("id", F.format_string("s%04d", F.col("id") % 3000).alias("source"))
    large = spark.range(60_000, 150_000).select("id", F.lit("t").alias("source"))
    docs = small.unionByName(large).select(F.col("id").alias("doc_id"), F.lit("ten words " * 5).alias("text"), "source")
    sums = mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in sums.collect():
        assert abs(r.taken - r.target) <= max(10, 0.01 * r.target) and r.most <= MAX_REPEATS


def test_rates_are_tilted_by_length_and_copies_follow_them(spark):
    rng = random.Random(3)
    rows = [(i, "w " * int(rng.lognormvariate(3, 1)), rng.choice("aabbbbbc")) for i in range(4000)]
    rows += [(5000, "w " * 50_000, "b"), (5001, None, "a"), (5002, " ", "only blank"), *rows[:3]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("x")).withColumn("copies", F.lit("x"))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    for source, own in by_source(got).items():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
        tilts = [math.log(r.rate) / r.size for r in own if r.size and r.rate < MAX_REPEATS]
        assert tilts == pytest.approx([tilts[0]] * len(tilts) if tilts else [])
        assert sum(r.size * r.rate for r in own) == pytest.approx(own[0].target, rel=1e-5)
        assert all(0 <= r.copies <= MAX_REPEATS for r in own)
