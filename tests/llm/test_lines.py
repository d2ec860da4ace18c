"""Line dedup against a brute-force version and on lines of one template. All texts are made up for the tests."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from nxguard.llm.lines import _emit_keys, _match_lines, dedup_lines
from tests.llm.test_operators import edit_distance


def template(number):
    return f"Posted by member number {number:010d} on the forum"


def brute_force(texts, edits=1, min_bytes=20):
    """Lines kept of each text: those without an equal or a near one anywhere before them."""
    before, kept = {}, []
    for text in texts:
        own = []
        for line in text.split("\n"):
            raw = line.encode()
            long = [x for x in before if len(x) >= min_bytes and abs(len(x) - len(raw)) <= edits]
            near = len(raw) >= min_bytes and any(edit_distance(raw, x) <= edits for x in long)
            if not line or not (raw in before or near):
                own.append(line)
            if line:
                before[raw] = 1
        kept.append("\n".join(own))
    return kept


def test_whole_result_matches_brute_force(spark):
    rng = random.Random(9)
    lines = [template(rng.randrange(10**10)) for _ in range(120)] + ["short", "shorts", "été à la plage avec mes amis", ""]
    for line in rng.sample(lines[:120], 60):
        k = rng.randrange(len(line))
        lines.append(rng.choice([line[:k] + line[k + 1 :], line[:k] + "9" + line[k:], line[:k] + "8" + line[k + 1 :]]))
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in dedup_lines(docs).orderBy("doc_id").collect()] == brute_force(texts)


def test_candidates_grow_in_step_with_lines_of_one_template():
    import pyarrow as pa

    def candidates(count):
        rng = np.random.default_rng(1)
        text = "\n".join(map(template, rng.integers(0, 10**10, count).tolist()))
        batch = pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])
        return _match_lines(1)(np.concatenate(list(_emit_keys(1, 20)(iter([batch]))))).num_rows

    start = time.time()
    assert candidates(100_000) < 100_000
    assert time.time() - start < 60


def test_a_long_text_of_one_template_keeps_its_lines(spark):
    text = "\n".join(template(i * 1_001_001) for i in range(5_000))
    docs = spark.range(2).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert [r.lines_removed for r in dedup_lines(docs).orderBy("doc_id").collect()] == [0, 5_000]
