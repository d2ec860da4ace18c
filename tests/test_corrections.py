"""Edge cases of name scores, stream envelopes and the place of stored tables."""

import os

from pyspark.sql import functions as F

from nxguard.operators.namemodel import score_names
from nxguard.sources.store import dataset_tag
from nxguard.streaming.messages import unwrap_envelope


def test_a_zero_factor_makes_the_score_zero_after_an_overflow(spark):
    model = spark.createDataFrame([("aa", 1e300), ("ab", 1.0)], "pair string, possibility double")
    names = spark.createDataFrame([("a" * 300 + "b",), ("a" * 300,)], "name string")
    scores = {len(r.name): r.score for r in score_names(names, model).collect()}
    assert scores == {301: 0.0, 300: float("inf")}


def test_text_behind_the_envelope_gives_no_line(spark):
    # Made-up messages.
    wrong = ['{"payload":"ok"} trailing', '{"payload":"ok"} {}', '{"payload":"ok"}, {}', '{"payload":"ok"}]', '{"payload":"ok"}}', '{"payload":"ok"}, 22, {}']
    rows = spark.createDataFrame([(v,) for v in [*wrong, ' {"payload":"ok"} \n']], "value string").coalesce(1)
    assert [r.line for r in rows.select(unwrap_envelope(F.col("value")).alias("line")).collect()] == [None] * len(wrong) + ["ok"]


def test_a_dataset_keeps_its_store_from_every_working_directory(tmp_path, monkeypatch):
    here = dataset_tag("s3a://bucket/data"), dataset_tag(os.path.abspath("data"))
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://bucket/data/") == here[0]
    assert dataset_tag("data") != here[1]
