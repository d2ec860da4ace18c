"""Input tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUERY_LINES = "query_lines"
STREAM_MESSAGES = "stream_messages"
LABELLED_QUERIES = "labelled_queries"
EVAL_QUERIES = "eval_queries"
NAME_LIST = "name_list"
VICTIM_DOMAINS = "victim_domains"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
