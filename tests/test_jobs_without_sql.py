"""Jobs whose result SQL can't state: checked by brute force, bounds or held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from nxguard.operators.evaluate import classification_metrics
from nxguard.plans import labelled, logs, models, streams


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_level_spaces_approx_within_bounds(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    exact = logs.level_spaces(spark, data_dir).withColumnsRenamed({"names": "en", "clients": "ec"})
    approx = logs.level_spaces_approx(spark, data_dir)
    joined = exact.join(approx, ["minute", "level", "domain"], "full").collect()
    assert all(r.en is not None and r.names is not None for r in joined)
    for exact_col, est_col in (("en", "names"), ("ec", "clients")):
        errors = [abs(r[est_col] - r[exact_col]) / max(r[exact_col], 1) for r in joined]
        assert all(r[est_col] == r[exact_col] for r in joined if r[exact_col] <= 1)
        assert max(errors) <= 0.25
        assert sum(e > 0.10 for e in errors) <= 0.01 * len(errors)


def test_query_ids_follow_line_text(spark, sf_mid):
    ids = logs.query_ids(spark, sf_mid)
    lines = spark.read.parquet(os.path.join(sf_mid, "query_lines.parquet")).dropDuplicates(["log_file", "line_no"])
    j = ids.join(lines, ["log_file", "line_no"])
    assert j.groupBy("line").agg(F.count_distinct("id").alias("n")).where("n > 1").count() == 0
    assert j.groupBy("id").agg(F.count_distinct("line").alias("n")).where("n > 1").count() == 0
    assert ids.count() == logs.parse_log_lines(spark, sf_mid).count()


def test_perceptron_accuracy_and_repeatability(spark, sf_mid):
    pred = models.train_perceptron_classifier(spark, sf_mid)
    first = sorted(pred.collect())
    assert classification_metrics(pred).first().accuracy >= 0.85
    assert {r.prediction for r in first} <= {0.0, 1.0}
    assert sorted(models.train_perceptron_classifier(spark, sf_mid).collect()) == first


def test_decision_tree_metrics(spark, sf_mid):
    r = models.train_decision_tree(spark, sf_mid).first()
    assert r.weighted_recall == pytest.approx(r.accuracy)
    assert 0.5 < r.accuracy <= 1.0
    assert models.train_decision_tree(spark, sf_mid).first() == r
    from nxguard.operators.models import describe_model
    from nxguard.sources.store import TableStore

    nodes = describe_model(spark, TableStore.for_dataset(spark, sf_mid).path(models.TREE))
    assert nodes.select("tree").distinct().count() == 1
    assert nodes.where("is_leaf").count() == nodes.where("NOT is_leaf").count() + 1
    assert nodes.where("NOT is_leaf AND (feature IS NULL OR threshold IS NULL)").count() == 0


def test_batch_scoring_covers_every_feature_row(spark, sf_mid):
    scored = models.batch_score_feature_table(spark, sf_mid)
    rows = spark.read.parquet(os.path.join(sf_mid, "eval_queries.parquet")).count()
    assert scored.count() == rows
    assert scored.where("prediction NOT IN (0.0, 1.0)").count() == 0
    first = sorted(scored.collect())
    assert sorted(models.batch_score_feature_table(spark, sf_mid).collect()) == first


def test_log_detection_keeps_log_features(spark, sf_mid):
    pred = models.detect_attacks_in_logs(spark, sf_mid)
    features = logs.log_features(spark, sf_mid)
    assert pred.count() == features.count()
    assert pred.drop("prediction").exceptAll(features).count() == 0


def test_micro_batch_features_by_arrival_minute(spark, sf_mid):
    out = streams.stream_micro_batch_features(spark, sf_mid)
    parsed = streams.stream_parse_to_table(spark, sf_mid)
    minute = F.floor(F.unix_seconds("msg_time") / 60).alias("arrival_minute")
    per_sld = parsed.groupBy(minute, "sld").agg(F.log(F.count(F.lit(1)).cast("double")).alias("expected"))
    got = out.groupBy("arrival_minute", "sld").agg(F.min("gpm").alias("lo"), F.max("gpm").alias("hi"))
    joined = got.join(per_sld, ["arrival_minute", "sld"], "full")
    assert joined.where("coalesce(abs(lo - expected) > 1e-9 OR abs(hi - expected) > 1e-9, true)").count() == 0
    assert out.count() == parsed.count()


def test_feature_table_is_stored(spark, sf_mid):
    stored = labelled.build_feature_table(spark, sf_mid)
    assert stored.count() == spark.read.parquet(os.path.join(sf_mid, "labelled_queries.parquet")).count()


def test_stream_level_spaces_approx_within_bounds(spark, sf_mid):
    from nxguard.operators.features import level_spaces as exact_level_spaces
    from nxguard.streaming.messages import counted, split_messages

    est = streams.stream_level_spaces_approx(spark, sf_mid)
    msgs = spark.read.parquet(os.path.join(sf_mid, "stream_messages.parquet"))
    parsed, _ = split_messages(msgs.dropDuplicates(["topic", "msg_partition", "msg_offset"]))
    exact = exact_level_spaces(counted(parsed)).withColumnsRenamed({"names": "en", "clients": "ec"})
    joined = exact.join(est, ["minute", "level", "domain"], "full").collect()
    assert joined and all(r.en is not None and r.names is not None for r in joined)
    for r in joined:
        for e, a in ((r.en, r.names), (r.ec, r.clients)):
            assert a == e if e <= 1 else abs(a - e) <= 0.1 * e


def test_every_line_lands_once_in_table_or_quarantine(spark, sf_mid):
    from nxguard.sources.store import TableStore

    stored = logs.ingest_query_logs(spark, sf_mid).select("log_file", "line_no")
    quarantine = TableStore.for_dataset(spark, sf_mid).read(logs.QUARANTINE_TABLE).select("log_file", "line_no")
    keys = spark.read.parquet(os.path.join(sf_mid, "query_lines.parquet")).select("log_file", "line_no").distinct()
    both = stored.unionByName(quarantine)
    assert both.count() == keys.count()
    assert both.distinct().count() == both.count()
    assert keys.exceptAll(both).count() == 0


def test_every_record_lands_once_in_stream_table_or_quarantine(spark, sf_mid):
    key = ["topic", "msg_partition", "msg_offset"]
    parsed = streams.stream_parse_to_table(spark, sf_mid).select(*key)
    quarantined = streams.stream_reject_quarantine(spark, sf_mid).select(*key)
    records = spark.read.parquet(os.path.join(sf_mid, "stream_messages.parquet")).select(*key).distinct()
    both = parsed.unionByName(quarantined)
    assert both.count() == records.count() == both.distinct().count()
    assert records.exceptAll(both).count() == 0
