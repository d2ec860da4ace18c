"""Stream jobs over the ``stream_messages`` table, read as a message stream.

Each job streams the table's Parquet file through its query with an
``availableNow`` trigger, checkpointing under the shared folder, and returns
the sink's rows. Run again, a job restarts from its checkpoint and the
output stays the same. On a live topic the same builders run with
:func:`nxguard.sources.messages.read_message_topic` and a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.plans.common import bigram_model, victims
from nxguard.plans.models import saved_forest
from nxguard.plans.names import log_name_score
from nxguard.sources.messages import read_message_files
from nxguard.sources.store import TableStore
from nxguard.sources.tables import STREAM_MESSAGES, read_table, table_path
from nxguard.streaming import jobs, minutes
from nxguard.streaming.messages import PARSED_SCHEMA, QUARANTINE_SCHEMA
from nxguard.streaming.sinks import run_to_end, stored_batches

RUN_TO_END = {"availableNow": True}


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table of a data folder as a file stream.

    A file stream reads a folder or a glob; a glob matching exactly the
    table's file keeps the folder's other tables out.
    """
    path = table_path(data_dir, STREAM_MESSAGES)
    return read_message_files(spark, f"{path[:-1]}[{path[-1]}]")


def topic_partitions(spark: SparkSession, data_dir: str) -> int:
    """The number of partitions of the message table's topic."""
    return read_table(spark, data_dir, STREAM_MESSAGES).select("topic", "msg_partition").distinct().count()


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    store = TableStore.for_dataset(spark, data_dir)
    return store.path(f"streams/{job}/out"), store.path(f"streams/{job}/checkpoint")


def _stats_job(spark: SparkSession, data_dir: str, job: str, stats: minutes.StreamStats) -> DataFrame:
    out, ckpt = _paths(spark, data_dir, job)
    run_to_end(jobs.start_stats(message_stream(spark, data_dir), stats, out, ckpt, RUN_TO_END, topic_partitions(spark, data_dir)))
    return minutes.read_stats(spark, out, stats)


def _ingest_stream(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run the stream ingest (parsed table and quarantine) to the end of the input."""
    table, ckpt = _paths(spark, data_dir, "ingest")
    quarantine, _ = _paths(spark, data_dir, "ingest_quarantine")
    run_to_end(jobs.start_ingest(message_stream(spark, data_dir), table, quarantine, ckpt, RUN_TO_END))
    return table, quarantine


def stream_parse_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream into a stored query table, each message exactly once."""
    table, _ = _ingest_stream(spark, data_dir)
    return stored_batches(spark, table, PARSED_SCHEMA)


def stream_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without a parsable query line, with the reason."""
    _, quarantine = _ingest_stream(spark, data_dir)
    return stored_batches(spark, quarantine, QUARANTINE_SCHEMA)


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries that arrived more than a minute after they were asked."""
    out, ckpt = _paths(spark, data_dir, "arrival_lag")
    run_to_end(jobs.start_arrival_lag(message_stream(spark, data_dir), out, ckpt, RUN_TO_END))
    return stored_batches(spark, out, jobs.ARRIVAL_LAG_SCHEMA)


def stream_enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live queries with the stored score of their name."""
    store = TableStore.for_dataset(spark, data_dir)
    scores = store.replace(log_name_score(spark, data_dir).select("name", "score"), "streams/enrich_scores/table")

    out, ckpt = _paths(spark, data_dir, "enrich_scores")
    run_to_end(jobs.start_enrich_scores(message_stream(spark, data_dir), scores, out, ckpt, RUN_TO_END))
    return stored_batches(spark, out, jobs.ENRICH_SCHEMA)


def stream_windowed_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute and domain: queries, gpm, nsp and ipsp."""
    return _stats_job(spark, data_dir, "domain_stats", minutes.DOMAIN_STATS)


def stream_client_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute and client address: queries and ipc."""
    return _stats_job(spark, data_dir, "client_rate", minutes.CLIENT_RATE)


def stream_distinct_client_space_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute and domain: estimated distinct clients."""
    return _stats_job(spark, data_dir, "approx_clients", minutes.APPROX_CLIENTS)


def stream_level_spaces_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute, level and domain: estimated distinct names and clients."""
    return _stats_job(spark, data_dir, "level_spaces_approx", minutes.APPROX_LEVEL_SPACES)


def stream_rule_tree_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute, domains with queries flagged by the rule tree."""
    return _stats_job(spark, data_dir, "rule_tree_alerts", minutes.RULE_TREE_COUNTS).where(F.col("flagged") > 0)


def stream_amplification_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute, clients asking amplifying query types, with their queries and distinct names."""
    return _stats_job(spark, data_dir, "amplification_sources", minutes.AMPLIFICATION_SOURCES)


def stream_query_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per arrival minute, and how many carried a parsable query."""
    return _stats_job(spark, data_dir, "query_volume", minutes.ARRIVAL_VOLUME)


def stream_micro_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with rates counted over the queries that arrived in the same 60 seconds."""
    store = TableStore.for_dataset(spark, data_dir)
    model = store.replace(bigram_model(spark, data_dir), "streams/micro_batch_features/bigram_model")
    v = victims(spark, data_dir)
    rows, ckpt = _paths(spark, data_dir, "micro_batch_rows")
    out, _ = _paths(spark, data_dir, "micro_batch_features")
    q = jobs.start_micro_batch_features(
        message_stream(spark, data_dir), model, v, rows, out, ckpt, RUN_TO_END, topic_partitions(spark, data_dir)
    )
    run_to_end(q)
    result = spark.read.parquet(out).withColumn("arrival_minute", F.col("arrival_minute").cast("long"))
    return result.select(*jobs.MICRO_BATCH_COLUMNS)


def stream_detect_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify live queries with the saved forest on per-minute features."""
    store = TableStore.for_dataset(spark, data_dir)
    classifier = saved_forest(spark, data_dir)
    model = store.replace(bigram_model(spark, data_dir), "streams/detect/bigram_model")
    v = store.replace(victims(spark, data_dir), "streams/detect/victims")
    rows, ckpt = _paths(spark, data_dir, "detect_rows")
    out, _ = _paths(spark, data_dir, "detect")
    quarantine, _ = _paths(spark, data_dir, "detect_quarantine")
    q = jobs.start_detection(
        message_stream(spark, data_dir), classifier, model, v, rows, out, ckpt, RUN_TO_END, quarantine,
        topic_partitions(spark, data_dir),
    )
    run_to_end(q)
    result = spark.read.parquet(out).withColumn("minute", F.col("minute").cast("long"))
    return result.select(*jobs.DETECT_COLUMNS)


def unwrap_stream_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log line of every message record, enveloped or bare (each record once)."""
    from nxguard.streaming.messages import dedup_messages, with_line

    messages = read_table(spark, data_dir, STREAM_MESSAGES)
    return with_line(dedup_messages(messages)).select("topic", "msg_partition", "msg_offset", "msg_time", "line")
