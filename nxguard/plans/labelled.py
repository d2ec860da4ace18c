"""Jobs over labelled lab traffic: loading, features, the rule tree and metrics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nxguard.operators.evaluate import classification_metrics as metrics_of
from nxguard.operators.evaluate import confusion_matrix as confusion_of
from nxguard.operators.evaluate import error_rates as error_rates_of
from nxguard.operators.evaluate import misclassified
from nxguard.operators.features import build_feature_table as features_of
from nxguard.operators.features import prediction_report as report_of
from nxguard.operators.split import add_split_side
from nxguard.plans.common import labelled_name_scores
from nxguard.sources.labelled import LABELLED_COLUMNS, conform_labelled, read_labelled_csv, write_labelled_csv
from nxguard.sources.store import TableStore
from nxguard.sources.tables import LABELLED_QUERIES, read_table

LABELLED_TABLE = "labelled"
FEATURE_TABLE = "features"
REPORT_TABLE = "rule_tree_predictions"
WRONG_TABLE = "rule_tree_wrong_predictions"

SPLIT_SEED = 20240320
TRAIN_SHARE = 0.7


def load_labelled_queries(spark: SparkSession, data_dir: str, table: str = LABELLED_QUERIES) -> DataFrame:
    """Store labelled rows with the nine-column schema; NULL text fields become ``""``."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(conform_labelled(read_table(spark, data_dir, table)), f"{LABELLED_TABLE}_{table}")


def export_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled rows as headerless unquoted CSV and read the files back."""
    store = TableStore.for_dataset(spark, data_dir)
    path = store.path(f"labelled_csv/{uuid.uuid4().hex}")
    write_labelled_csv(read_table(spark, data_dir, LABELLED_QUERIES).select(*LABELLED_COLUMNS), path)
    return read_labelled_csv(spark, path)


def feature_rows(spark: SparkSession, data_dir: str, table: str = LABELLED_QUERIES, distinct_spaces: bool = False) -> DataFrame:
    """The feature table of a labelled table, scores from the name corpus."""
    scores = labelled_name_scores(spark, data_dir, table)
    return features_of(read_table(spark, data_dir, table), scores, distinct_spaces=distinct_spaces)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-query feature table of the labelled traffic."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(feature_rows(spark, data_dir), FEATURE_TABLE)


def feature_table_distinct_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with ``nsp`` and ``ipsp`` as distinct counts."""
    return feature_rows(spark, data_dir, distinct_spaces=True)


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_of(feature_rows(spark, data_dir))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with the rule tree's prediction, stored."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(_report(spark, data_dir), REPORT_TABLE)


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows that disagree with the label, stored."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(misclassified(_report(spark, data_dir)), WRONG_TABLE)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of the rule tree on labelled traffic."""
    return confusion_of(_report(spark, data_dir)).select("tp", "tn", "fp", "fn")


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-negative and false-positive rates of the rule tree."""
    return error_rates_of(_report(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision and recall of the rule tree."""
    return metrics_of(_report(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's side of the seeded 70/30 split."""
    sided = add_split_side(feature_rows(spark, data_dir), TRAIN_SHARE, SPLIT_SEED)
    return sided.select("id", "label", "side")
