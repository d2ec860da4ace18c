"""Name corpus: one host name per line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, as written: no cleaning, no dedup."""
    return spark.read.text(path).withColumnRenamed("value", "name")
