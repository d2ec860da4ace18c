"""Training, evaluation and scoring jobs with Spark ML classifiers.

The forest trained on the labelled traffic is saved under the shared folder
(``models/forest``); the scoring jobs load it once and reuse it. A scoring
job that finds no saved forest trains it first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.operators import drift
from nxguard.operators.evaluate import (
    classification_metrics, confusion_matrix, misclassified, threshold_curve, with_error_rates,
)
from nxguard.operators.features import REPORT_COLUMNS
from nxguard.operators.models import (
    SCORING_FEATURES,
    TRAIN_FEATURES,
    describe_model as describe_saved,
    fit,
    forest_pipeline,
    load_model,
    perceptron_pipeline,
    predict,
    save_model,
    tree_pipeline,
)
from nxguard.operators.split import split_train_test
from nxguard.plans import logs as log_jobs
from nxguard.plans.labelled import SPLIT_SEED, TRAIN_SHARE, feature_rows
from nxguard.sources.store import TableStore, written_out
from nxguard.sources.tables import EVAL_QUERIES

FOREST = "models/forest"
LOG_FOREST = "models/forest_on_logs"
PERCEPTRON = "models/perceptron"
TREE = "models/tree"

# Minutes of the labelled hour used for training in the time hold-out.
HOLDOUT_TRAIN_MINUTES = 42


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore.for_dataset(spark, data_dir)


def _train_and_report(spark: SparkSession, data_dir: str, pipeline, model_name: str, prefix: str) -> DataFrame:
    """Fit on the 70% side, store predictions, wrong predictions and error rates, save the model."""
    store = _store(spark, data_dir)
    features = store.replace(feature_rows(spark, data_dir), f"{prefix}_features")
    train, test = split_train_test(features, TRAIN_SHARE, SPLIT_SEED)
    model = fit(pipeline, train)
    save_model(model, store.path(model_name))
    report = predict(load_model(store.path(model_name)), test).select(*REPORT_COLUMNS)
    stored = store.replace(report, f"{prefix}_predictions")
    store.replace(misclassified(stored), f"{prefix}_wrong_predictions")
    store.replace(with_error_rates(confusion_matrix(stored)), f"{prefix}_error_rates")
    return stored


def train_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 20-tree forest on the 70% side; return the stored test predictions."""
    return _train_and_report(spark, data_dir, forest_pipeline(TRAIN_FEATURES), FOREST, "forest")


def train_perceptron_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 7-17-2 perceptron on the same split; return the stored test predictions."""
    return _train_and_report(spark, data_dir, perceptron_pipeline(TRAIN_FEATURES), PERCEPTRON, "perceptron")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one depth-5 tree on the eight scoring features; report held-out metrics."""
    store = _store(spark, data_dir)
    features = store.replace(feature_rows(spark, data_dir), "tree_features")
    train, test = split_train_test(features, TRAIN_SHARE, SPLIT_SEED)
    model = fit(tree_pipeline(SCORING_FEATURES), train)
    save_model(model, store.path(TREE))
    return classification_metrics(predict(model, test))


def saved_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The forest saved by :func:`train_forest_classifier`, trained first if missing."""
    store = _store(spark, data_dir)
    if not store.exists(f"{FOREST}/metadata"):
        train_forest_classifier(spark, data_dir)
    return load_model(store.path(FOREST))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved forest to the second lab run; confusion counts and error rates."""
    store = _store(spark, data_dir)
    model = saved_forest(spark, data_dir)
    report = predict(model, feature_rows(spark, data_dir, EVAL_QUERIES)).select(*REPORT_COLUMNS)
    stored = store.replace(report, "eval_predictions")
    store.replace(misclassified(stored), "eval_wrong_predictions")
    cells = with_error_rates(confusion_matrix(stored))
    return cells.select("tp", "fn", "fp", "tn", "fnr", "fpr")


def alarm_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed attacks and false alarms of the saved forest on the second lab run, at each alarm threshold."""
    scored = predict(saved_forest(spark, data_dir), feature_rows(spark, data_dir, EVAL_QUERIES))
    return threshold_curve(scored.select("label", F.get(vector_to_array("probability"), 1).alias("p")))


def retrain_forest_on_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest trained on live logs beside the one from lab traffic, both judged on held-out log queries.

    The new forest is saved under a name of its own; the earlier one stays.
    """
    store = _store(spark, data_dir)
    line = F.concat_ws(":", "log_file", "line_no").alias("line")
    features = store.replace(log_jobs.log_features(spark, data_dir).select("*", line), "retrain_features")
    train, test = split_train_test(features, TRAIN_SHARE, SPLIT_SEED, id_col="line")
    save_model(fit(forest_pipeline(TRAIN_FEATURES), train, order=["log_file", "line_no"]), store.path(LOG_FOREST))
    forests = {"logs": load_model(store.path(LOG_FOREST)), "lab": saved_forest(spark, data_dir)}
    judged = [
        with_error_rates(confusion_matrix(predict(forest, test))).select(
            F.lit(name).alias("model"), "tp", "fn", "fp", "tn", "fnr", "fpr"
        )
        for name, forest in forests.items()
    ]
    return judged[0].unionByName(judged[1])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the forest has moved from the lab traffic to the live logs."""
    lab, log = feature_rows(spark, data_dir), log_jobs.log_features(spark, data_dir)
    sides = [written_out(rows.select(*TRAIN_FEATURES)) for rows in (lab, log)]
    return drift.feature_drift(*sides, TRAIN_FEATURES, ("lab", "log"))


def batch_score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored feature table of the second lab run with the saved forest."""
    store = _store(spark, data_dir)
    table = store.replace(feature_rows(spark, data_dir, EVAL_QUERIES), "eval_features")
    model = saved_forest(spark, data_dir)
    return predict(model, table).select("id", "name", *TRAIN_FEATURES, "prediction")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the forest in memory and after a save and load, per row."""
    store = _store(spark, data_dir)
    features = store.replace(feature_rows(spark, data_dir), "round_trip_features")
    train, _ = split_train_test(features, TRAIN_SHARE, SPLIT_SEED)
    model = fit(forest_pipeline(TRAIN_FEATURES), train)
    save_model(model, store.path(f"{FOREST}_round_trip"))
    loaded = load_model(store.path(f"{FOREST}_round_trip"))
    rows = store.replace(
        feature_rows(spark, data_dir, EVAL_QUERIES).withColumn("_row", F.monotonically_increasing_id()), "round_trip_rows"
    )
    before = predict(model, rows).select("_row", "id", F.col("prediction").alias("prediction_before"))
    after = predict(loaded, rows).select("_row", F.col("prediction").alias("prediction_after"))
    return before.join(after, "_row").select("id", "prediction_before", "prediction_after")


def time_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 42 minutes of the labelled hour, test on the rest."""
    features = _store(spark, data_dir).replace(feature_rows(spark, data_dir), "holdout_features")
    m0 = features.agg(F.min("min")).first()[0]
    cut = F.col("min") < F.lit(m0 + HOLDOUT_TRAIN_MINUTES)
    model = fit(forest_pipeline(TRAIN_FEATURES), features.where(cut))
    pred = predict(model, features.where(~cut))
    cells = with_error_rates(confusion_matrix(pred))
    return cells.select(
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("test_rows"),
        F.when(
            (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")) > 0,
            (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")),
        ).alias("accuracy"),
        "fnr",
        "fpr",
    )


def describe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and leaves of the saved forest, one row per node."""
    store = _store(spark, data_dir)
    saved_forest(spark, data_dir)
    return describe_saved(spark, store.path(FOREST))


def detect_attacks_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every parsed log query with the saved forest; store the predictions.

    Lines that fail the checks are stored in the job's quarantine table.
    """
    store = _store(spark, data_dir)
    store.replace(log_jobs.reject_malformed_lines(spark, data_dir), "log_predictions_quarantine")
    model = saved_forest(spark, data_dir)
    features = log_jobs.log_features(spark, data_dir)
    pred = predict(model, features).select(*features.columns, "prediction")
    return store.replace(pred, "log_predictions")
