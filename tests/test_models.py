"""Trained classifiers: accuracy floors, repeatability and save/load."""

import pytest
from pyspark.sql import functions as F

from nxguard.operators.evaluate import classification_metrics
from nxguard.operators.models import TRAIN_FEATURES, describe_model, fit, forest_pipeline, load_model, predict, save_model
from nxguard.operators.split import add_split_side, split_train_test
from nxguard.plans import models
from nxguard.plans.labelled import feature_rows


@pytest.fixture(scope="module")
def features(spark, sf_mid):
    return feature_rows(spark, sf_mid).persist()


def test_forest_accuracy_and_repeatability(spark, features, tmp_dir):
    train, test = split_train_test(features, 0.7, 11)
    a = fit(forest_pipeline(TRAIN_FEATURES, seed=3), train)
    b = fit(forest_pipeline(TRAIN_FEATURES, seed=3), train.repartition(3))
    pa = predict(a, test).select("id", "name", "min", "src_ip", F.col("prediction").alias("pa"))
    pb = predict(b, test).select("id", "name", "min", "src_ip", F.col("prediction").alias("pb"))
    assert classification_metrics(predict(a, test)).first().accuracy >= 0.95
    assert pa.join(pb, ["id", "name", "min", "src_ip"]).where("pa <> pb").count() == 0
    save_model(a, tmp_dir + "/m")
    save_model(a, tmp_dir + "/m")  # overwrites
    loaded = load_model(tmp_dir + "/m")
    pl = predict(loaded, test).select("id", "name", "min", "src_ip", F.col("prediction").alias("pl"))
    assert pa.join(pl, ["id", "name", "min", "src_ip"]).where("pa <> pl").count() == 0
    nodes = describe_model(spark, tmp_dir + "/m")
    assert nodes.select("tree").distinct().count() == 20
    assert nodes.where("NOT is_leaf AND feature IS NULL").count() == 0


def test_train_forest_job_outputs(spark, sf_mid):
    pred = models.train_forest_classifier(spark, sf_mid)
    assert set(r.prediction for r in pred.select("prediction").distinct().collect()) <= {0.0, 1.0}
    assert classification_metrics(pred).first().accuracy >= 0.95
    first = sorted(pred.collect())
    again = models.train_forest_classifier(spark, sf_mid)
    assert sorted(again.collect()) == first


def test_saved_model_on_second_run(spark, sf_mid):
    r = models.evaluate_saved_model(spark, sf_mid).first()
    rows = spark.read.parquet(f"{sf_mid}/eval_queries.parquet").count()
    assert r.tp + r.fn + r.fp + r.tn == rows
    assert (r.tp + r.tn) / rows >= 0.9


def test_round_trip_predictions_equal(spark, sf_mid):
    rt = models.model_round_trip(spark, sf_mid)
    assert rt.count() == spark.read.parquet(f"{sf_mid}/eval_queries.parquet").count()
    assert rt.where("prediction_before <> prediction_after").count() == 0


def test_time_holdout(spark, sf_mid):
    r = models.time_holdout_evaluation(spark, sf_mid).first()
    assert r.test_rows > 0 and r.accuracy >= 0.9


def test_split_is_keyed_by_id_and_seed(spark, features):
    a = add_split_side(features, 0.7, 1).select("id", "side")
    assert a.groupBy("id").agg(F.count_distinct("side").alias("n")).where("n > 1").count() == 0
    b = add_split_side(features.repartition(5), 0.7, 1).select("id", "side")
    assert a.exceptAll(b).count() == 0
    c = add_split_side(features, 0.7, 2).select("id", "side")
    assert a.exceptAll(c).count() > 0
    ids = a.distinct()
    share = ids.where("side = 'train'").count() / ids.count()
    assert abs(share - 0.7) <= 0.05
