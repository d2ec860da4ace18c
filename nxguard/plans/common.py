"""Inputs shared by the jobs: parsed logs, name scores, victims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nxguard.operators.features import victim_list
from nxguard.operators.ingest import parse_query_lines
from nxguard.operators.namemodel import fit_bigram_model, score_names
from nxguard.sources.tables import LABELLED_QUERIES, NAME_LIST, QUERY_LINES, VICTIM_DOMAINS, read_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines, as the input's splits deal them."""
    return read_table(spark, data_dir, QUERY_LINES).select("log_file", "line_no", "line")


def parsed_and_rejected(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed queries and rejected lines of the raw log (before dedup by key)."""
    return parse_query_lines(log_lines(spark, data_dir))


def bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_bigram_model(read_table(spark, data_dir, NAME_LIST))


def labelled_name_scores(spark: SparkSession, data_dir: str, table: str = LABELLED_QUERIES) -> DataFrame:
    """Scores of the distinct names of a labelled table, model from the name corpus."""
    return score_names(read_table(spark, data_dir, table), bigram_model(spark, data_dir))


def victims(spark: SparkSession, data_dir: str) -> DataFrame:
    return victim_list(read_table(spark, data_dir, VICTIM_DOMAINS))
