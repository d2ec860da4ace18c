"""The results that analysts read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nxguard.operators.evaluate import misclassified
from nxguard.operators.features import prediction_report
from nxguard.operators.namemodel import score_names
from nxguard.plans import logs
from nxguard.plans.common import bigram_model
from nxguard.plans.labelled import feature_rows
from nxguard.sources.catalog import publish, row_counts
from nxguard.sources.labelled import conform_labelled
from nxguard.sources.tables import LABELLED_QUERIES, NAME_LIST, read_table

DATABASE = "nxguard"


def publish_tables(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Store logs, names, model, scores, features and predictions as tables of ``database``, and list them.

    A table that builds on another one reads it by name, so nothing is computed twice.
    """
    labelled = read_table(spark, data_dir, LABELLED_QUERIES)
    model = bigram_model(spark, data_dir)
    publish(logs.queries(spark, data_dir), database, "queries")
    publish(logs.reject_malformed_lines(spark, data_dir), database, "queries_rejected")
    publish(read_table(spark, data_dir, NAME_LIST).select("name"), database, "names")
    publish(conform_labelled(labelled), database, "labelled")
    publish(model, database, "bigram_model")
    publish(score_names(labelled, model).select("name", "score"), database, "name_scores")
    features = publish(feature_rows(spark, data_dir), database, "features")
    report = publish(prediction_report(features), database, "prediction_result")
    publish(misclassified(report), database, "prediction_wrong")
    return row_counts(spark, database, [
        "queries", "queries_rejected", "names", "labelled", "bigram_model", "name_scores",
        "features", "prediction_result", "prediction_wrong",
    ])
