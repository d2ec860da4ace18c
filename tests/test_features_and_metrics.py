"""Hand cases for features, the rule tree and the quality metrics."""

import math

import pytest
from pyspark.sql import functions as F

from nxguard.functions.features import rule_tree, rule_tree_flag_count
from nxguard.operators.evaluate import classification_metrics, confusion_matrix, error_rates
from nxguard.operators.features import build_feature_table
from nxguard.operators.namemodel import fit_bigram_model, score_names

LABELLED = "id bigint, min double, sec bigint, name string, thirdld string, sld string, tld string, src_ip string, label double"


def features(spark, rows, distinct=False):
    df = spark.createDataFrame(rows, LABELLED)
    model = fit_bigram_model(spark.createDataFrame([("abc",)], "name string"))
    return build_feature_table(df, score_names(df, model), distinct_spaces=distinct)


def test_group_rates_count_and_distinct(spark):
    rows = [
        (1, 5.0, 300, "a.x.cn", "a", "x", "cn", "10.0.0.1", 0.0),
        (2, 5.0, 300, "a.x.cn", "a", "x", "cn", "10.0.0.1", 0.0),
        (3, 5.0, 300, "b.x.cn", "b", "X", "cn", "10.0.0.1", 0.0),
    ]
    for r in features(spark, rows).collect():
        assert (r.gpm, r.nsp, r.ipsp, r.ipc) == pytest.approx((math.log(3),) * 4)
    for r in features(spark, rows, distinct=True).collect():
        assert (r.gpm, r.nsp, r.ipsp) == pytest.approx((math.log(3), math.log(2), 0.0))


def test_shared_ids_keep_row_count(spark):
    rows = [(7, 1.0, 60, "a.x.cn", "a", "x", "cn", "10.0.0.1", 1.0), (7, 1.0, 60, "b.x.cn", "b", "x", "cn", "10.0.0.2", 0.0)]
    assert features(spark, rows).count() == 2


@pytest.mark.parametrize("label3, flag", [("ns1", 1.0), ("ns20", 1.0), ("NS3", 1.0), ("ns21", 0.0), ("ns", 0.0), ("ns01", 0.0), (None, 0.0)])
def test_nameserver_flag(spark, label3, flag):
    rows = [(1, 1.0, 60, "q.x.cn", label3, "x", "cn", "10.0.0.1", 0.0)]
    assert features(spark, rows).first().is_ns == flag


def test_name_shape_and_reverse_lookup(spark):
    rows = [
        (1, 1.0, 60, "7.2.0.192.in-addr.arpa", "192", "in-addr", "arpa", "10.0.0.1", 0.0),
        (2, 1.0, 60, None, None, None, "cn", "10.0.0.1", 0.0),
        (3, 1.0, 60, "WWW.Example.COM.CN.", "www", "example", "cn", "10.0.0.1", 0.0),
    ]
    got = {r.id: (r.name, r.name_len, r.name_lvl, r.is_arpa) for r in features(spark, rows).collect()}
    assert got == {
        1: ("7.2.0.192.in-addr.arpa", 22, 6, 0.0),
        2: ("", 0, 0, 1.0),
        3: ("www.example.com.cn", 18, 4, 1.0),
    }


CHECKS = [(97, 10, 3, 1.0, 1.0), (97, 24, 6, 0.0, 0.0), (96, 10, 3, 1.0, 0.0), (96, 27, 4, 1.0, 1.0),
          (13, 24, 5, 1.0, 0.0), (12, 24, 5, 1.0, 1.0), (8, 28, 3, 1.0, 0.0), (7, 24, 3, 1.0, 0.0)]


@pytest.mark.parametrize("c, nl, lv, ar, expected", CHECKS)
def test_rule_tree(spark, c, nl, lv, ar, expected):
    df = spark.createDataFrame([(c, nl, lv, ar)], "c long, nl int, lv int, ar double")
    assert df.select(rule_tree(F.col("c"), F.col("nl"), F.col("lv"), F.col("ar"))).first()[0] == expected


@pytest.mark.parametrize("c, nl, lv, ar, expected", CHECKS)
def test_group_flag_count_agrees_with_rows(spark, c, nl, lv, ar, expected):
    not_arpa, long_shallow = int(ar == 1.0), int(23 < nl <= 27 and lv <= 4)
    long_any = int(23 < nl <= 27)
    df = spark.createDataFrame([(c, not_arpa, long_shallow, long_any)], "t long, a long, b long, d long")
    got = df.select(rule_tree_flag_count(F.col("t"), F.col("a"), F.col("b"), F.col("d"))).first()[0]
    assert got == int(expected)


def predictions(spark, tp, fn, fp, tn):
    rows = [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fn + [(0.0, 1.0)] * fp + [(0.0, 0.0)] * tn + [(None, 1.0)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics(spark):
    p = predictions(spark, 3, 1, 2, 4)
    assert confusion_matrix(p).first().asDict() == {"tp": 3, "tn": 4, "fp": 2, "fn": 1}
    e = error_rates(p).first()
    assert (e.fnr, e.fpr) == pytest.approx((0.25, 1 / 3))
    m = classification_metrics(p).first()
    assert (m.accuracy, m.weighted_precision, m.weighted_recall) == pytest.approx((0.7, 0.72, 0.7))


def test_metrics_match_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    p = predictions(spark, 30, 7, 11, 52).where("label IS NOT NULL")
    m = classification_metrics(p).first()
    for metric, value in [("accuracy", m.accuracy), ("weightedPrecision", m.weighted_precision), ("weightedRecall", m.weighted_recall)]:
        assert MulticlassClassificationEvaluator(metricName=metric).evaluate(p) == pytest.approx(value)


def test_error_rate_without_attacks_is_null(spark):
    assert error_rates(predictions(spark, 0, 0, 2, 4)).first().fnr is None


def test_nameserver_flag_stream_form(spark):
    from nxguard.functions.features import is_nameserver

    df = spark.createDataFrame([("ns10",), ("ns11",), ("www",)], "ld3 string")
    got = [r[0] for r in df.select(is_nameserver(F.col("ld3"), max_n=10, invert=True)).collect()]
    assert got == [0.0, 1.0, 1.0]
