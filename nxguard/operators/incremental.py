"""Idempotent ingest of newly arrived log files.

The query table and the quarantine are partitioned by ``log_file``. A run
parses only files missing from the manifest of finished files, overwrites
exactly those files' partitions (dynamic partition overwrite), and records
them in the manifest last. A run stopped midway leaves files unrecorded;
the next run parses them again and overwrites their partitions, so no line
is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nxguard.operators.ingest import LINE_KEY, QUERY_COLUMNS, distinct_lines, parse_query_lines
from nxguard.sources.store import TableStore


def _write_partitions(df: DataFrame, path: str) -> None:
    """Overwrite the files' own folders; a file with many rows is written by several tasks."""
    (
        df.hint("rebalance", "log_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_file")
        .parquet(path)
    )


def _read_partitioned(store: TableStore, name: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    if not store.exists(name):
        return store.spark.createDataFrame([], schema).select(*columns)
    return store.spark.read.schema(schema).parquet(store.path(name)).select(*columns)


def ingest_new_log_files(
    lines: DataFrame,
    store: TableStore,
    table: str = "incremental/queries",
    quarantine: str = "incremental/quarantine",
    manifest: str = "incremental/files",
) -> DataFrame:
    """Merge the files of ``lines`` not yet stored; return the stored query table."""
    done = (
        store.read(manifest).select("log_file").distinct()
        if store.exists(manifest)
        else store.spark.createDataFrame([], "log_file string")
    )
    new_lines = lines.join(done, on="log_file", how="left_anti")
    _, rejects = parse_query_lines(new_lines)
    queries, _ = parse_query_lines(distinct_lines(new_lines))
    _write_partitions(distinct_lines(rejects), store.path(quarantine))
    _write_partitions(queries.select(*LINE_KEY, *QUERY_COLUMNS), store.path(table))
    new_lines.select("log_file").distinct().write.mode("append").parquet(store.path(manifest))
    return stored_queries(store, table)


def stored_queries(store: TableStore, table: str = "incremental/queries") -> DataFrame:
    """The incrementally stored query table, in query-table column order."""
    sample = store.spark.read.parquet(store.path(table)) if store.exists(table) else None
    if sample is None:
        raise FileNotFoundError(store.path(table))
    fields = {f.name: f for f in sample.schema.fields}
    schema = T.StructType([T.StructField("log_file", T.StringType())] + [fields[c] for c in ["line_no", *QUERY_COLUMNS]])
    return _read_partitioned(store, table, schema, [*LINE_KEY, *QUERY_COLUMNS])
