"""Results as named tables of a database, replaced only when the new rows are complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nxguard.sources.store import shared_dir


def publish(df: DataFrame, database: str, table: str) -> DataFrame:
    """Store ``df`` as ``database.table``, whole, and return the table read by its name.

    The rows go to a new folder first. Only once they are all there does the
    name point to that folder, so a failed run leaves the earlier table
    readable. Folders of earlier versions stay, for queries still reading them.
    """
    spark = df.sparkSession
    name, place = f"`{database}`.`{table}`", f"{shared_dir(spark)}/published/{database}/{table}/{uuid.uuid4().hex}"
    df.write.parquet(place)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    stored = spark.read.parquet(place)
    if spark.catalog.tableExists(f"{database}.{table}") and spark.table(name).schema != stored.schema:
        spark.sql(f"DROP TABLE {name}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    else:
        spark.catalog.createTable(f"{database}.{table}", path=place, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def row_counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """``table_name`` and ``row_count`` of named tables, one row each."""
    counts = [(t, spark.table(f"`{database}`.`{t}`").count()) for t in tables]
    return spark.createDataFrame(counts, "table_name string, row_count long")
