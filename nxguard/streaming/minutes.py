"""Aggregates over a stream by minute, with state for open minutes only.

A batch adds its counts and sketches to those of the minutes still open. Once
every partition of the topic has passed the last time at which a message could
count for a minute, that minute's rows go to the final table, once, and leave
the state. So the answer is the same however the stream is cut, late
partitions included, and a long stream keeps no more than a short one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.functions.features import (
    is_arpa, log_count, name_length, name_level, rule_tree_flag_count, rule_tree_group_counts,
)
from nxguard.functions.logline import reject_reason
from nxguard.operators.features import level_domains
from nxguard.operators.ingest import with_tokens
from nxguard.sources.messages import MESSAGE_SCHEMA
from nxguard.sources.store import path_exists
from nxguard.streaming.messages import LATENESS_LIMIT_MINUTES, counted, split_messages, with_line
from nxguard.streaming.progress import (
    last_stored, passed, reached_with, slot, slowest_before, slowest_partition, state_before, store_reached,
)

AMPLIFYING_TYPES = ["ANY", "TXT"]
SKETCH_LG_K = 12


def last_arrival(minute: str = "minute") -> Column:
    """When the last counted query of an event minute can have arrived."""
    return F.timestamp_seconds((F.col(minute) + 1 + LATENESS_LIMIT_MINUTES) * 60)


@dataclass(frozen=True)
class StreamStats:
    """``partial`` turns a batch's messages into partial rows, and ``merge`` all partial rows into the result.

    Partial rows hold ``keys``, counts and sketches. A row of the result is
    final once every partition's arrival time has passed ``final_at``.
    """

    keys: tuple[str, ...]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    final_at: Callable[[], Column] = last_arrival

    def combine(self, partials: DataFrame) -> DataFrame:
        """One partial row for each key: counts added, sketches united."""
        rest = [(c, F.hll_union_agg if kind == "binary" else F.sum) for c, kind in partials.dtypes if c not in self.keys]
        return partials.groupBy(*self.keys).agg(*[unite(F.col(c)).alias(c) for c, unite in rest])


def counted_queries(messages: DataFrame) -> DataFrame:
    """The parsed queries of messages that arrived soon enough to count."""
    return counted(split_messages(messages)[0])


def _sums(partials: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def _sketch(col: str) -> Column:
    return F.hll_sketch_agg(F.col(col), SKETCH_LG_K).alias(col)


def _estimate(col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(F.col(col))).cast("long")


def _domain_partial(messages: DataFrame) -> DataFrame:
    return counted_queries(messages).groupBy("minute", "sld").agg(
        F.count(F.lit(1)).alias("queries"), F.count("name").alias("names"), F.count("src_ip").alias("ips")
    )


def _domain_merge(partials: DataFrame) -> DataFrame:
    total = _sums(partials, ["minute", "sld"], ["queries", "names", "ips"])
    logs = [log_count(F.col(c)).alias(a) for c, a in (("queries", "gpm"), ("names", "nsp"), ("ips", "ipsp"))]
    return total.select("minute", "sld", "queries", *logs)


def _client_partial(messages: DataFrame) -> DataFrame:
    return counted_queries(messages).groupBy("minute", "src_ip").agg(F.count(F.lit(1)).alias("queries"))


def _client_merge(partials: DataFrame) -> DataFrame:
    return _sums(partials, ["minute", "src_ip"], ["queries"]).withColumn("ipc", log_count(F.col("queries")))


def _approx_clients_partial(messages: DataFrame) -> DataFrame:
    return counted_queries(messages).groupBy("minute", "sld").agg(_sketch("src_ip"))


def _approx_clients_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("minute", "sld").agg(_estimate("src_ip").alias("clients"))


def _level_partial(messages: DataFrame) -> DataFrame:
    queries = counted_queries(messages).select("minute", "name", "src_ip", "tld", "sld", "ld3", "ld4", "ld5")
    return level_domains(queries).groupBy("minute", "level", "domain").agg(_sketch("name"), _sketch("src_ip"))


def _level_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("minute", "level", "domain").agg(
        _estimate("name").alias("names"), _estimate("src_ip").alias("clients")
    )


def _rule_tree_partial(messages: DataFrame) -> DataFrame:
    counts = rule_tree_group_counts(name_length(F.col("name")), name_level(F.col("name")), is_arpa(F.col("sld")))
    return counted_queries(messages).groupBy("minute", "sld").agg(*counts)


def _rule_tree_merge(partials: DataFrame) -> DataFrame:
    counts = ["_total", "_not_arpa", "_long_shallow", "_long_any"]
    flagged = rule_tree_flag_count(*[F.col(c) for c in counts]).alias("flagged")
    return _sums(partials, ["minute", "sld"], counts).select("minute", "sld", flagged, F.col("_total").alias("total"))


def _amplification_partial(messages: DataFrame) -> DataFrame:
    return counted_queries(messages).groupBy("minute", "src_ip", "name").agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(F.col("qtype").isin(AMPLIFYING_TYPES)).alias("amplifying")
    )


def _amplification_merge(partials: DataFrame) -> DataFrame:
    by_name = _sums(partials, ["minute", "src_ip", "name"], ["queries", "amplifying"])
    by_client = by_name.groupBy("minute", "src_ip").agg(
        F.sum("queries").alias("queries"), F.sum("amplifying").alias("amplifying"), F.count("name").alias("names")
    )
    share = (F.col("amplifying") / F.col("queries")).alias("amplifying_share")
    return by_client.where("amplifying > 0").select("*", share)


def _volume_partial(messages: DataFrame) -> DataFrame:
    parsed = F.col("line").isNotNull() & reject_reason(F.col("_tokens")).isNull()
    return with_tokens(with_line(messages), "line").groupBy(F.date_trunc("minute", "msg_time").alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(parsed).alias("parsed")
    )


def _volume_merge(partials: DataFrame) -> DataFrame:
    return _sums(partials, ["arrival_minute"], ["messages", "parsed"])


# Per event minute and domain: queries, gpm, nsp, ipsp.
DOMAIN_STATS = StreamStats(("minute", "sld"), _domain_partial, _domain_merge)
# Per event minute and client address: queries, ipc.
CLIENT_RATE = StreamStats(("minute", "src_ip"), _client_partial, _client_merge)
# Per event minute and domain: estimated distinct clients.
APPROX_CLIENTS = StreamStats(("minute", "sld"), _approx_clients_partial, _approx_clients_merge)
# Per event minute, level and domain: estimated distinct names and clients.
APPROX_LEVEL_SPACES = StreamStats(("minute", "level", "domain"), _level_partial, _level_merge)
# Per event minute and domain: queries that the rule tree flags, and all queries.
RULE_TREE_COUNTS = StreamStats(("minute", "sld"), _rule_tree_partial, _rule_tree_merge)
# Per event minute and client address that sends amplifying queries: their number, share and names.
AMPLIFICATION_SOURCES = StreamStats(("minute", "src_ip", "name"), _amplification_partial, _amplification_merge)
# Per arrival minute: messages, and those with a parsable query.
ARRIVAL_VOLUME = StreamStats(
    ("arrival_minute",), _volume_partial, _volume_merge, lambda: F.col("arrival_minute") + F.expr("INTERVAL 1 MINUTE")
)


def add_batch(batch: DataFrame, batch_id: int, stats: StreamStats, path: str, partitions: int | None = None) -> None:
    """Add a batch to the open minutes, and move the minutes that it closes to the final table.

    ``partitions`` is the topic's number of partitions. Without it no minute
    closes, since a partition not yet seen may still bring older messages.
    """
    spark = batch.sparkSession
    partials = stats.partial(batch)
    earlier = state_before(spark, path, batch_id, "open")
    if earlier is not None:
        partials = partials.unionByName(earlier.where(~passed(stats.final_at(), slowest_before(spark, path, batch_id))))
    stats.combine(partials).write.mode("overwrite").parquet(f"{slot(path, batch_id)}/open")
    reached = reached_with(batch, batch_id, path)
    slowest = slowest_partition(reached, partitions)
    closed = spark.read.parquet(f"{slot(path, batch_id)}/open").where(passed(stats.final_at(), slowest))
    if slowest is not None and not closed.isEmpty():
        stats.merge(closed).write.mode("overwrite").parquet(f"{path}/final/batch_id={batch_id}")
    store_reached(reached, slowest, batch_id, path)


def read_stats(spark: SparkSession, path: str, stats: StreamStats, final_only: bool = False) -> DataFrame:
    """The result over all batches stored so far.

    With ``final_only`` it leaves out rows that a later message may still
    change. A silent partition holds rows back but never loses one. A finite
    input that has ended needs no such wait.
    """
    last = last_stored(spark, path)
    if last is None:
        return stats.merge(stats.partial(spark.createDataFrame([], MESSAGE_SCHEMA)))
    batch_id, slowest = last
    still_open = spark.read.parquet(f"{slot(path, batch_id)}/open").where(~passed(stats.final_at(), slowest))
    result = stats.merge(still_open.where(F.lit(not final_only)))
    if path_exists(spark, f"{path}/final"):
        final = spark.read.parquet(f"{path}/final").where(F.col("batch_id") <= batch_id)
        result = final.select(*result.columns).unionByName(result)
    return result
