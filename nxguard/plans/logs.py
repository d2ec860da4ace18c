"""Jobs over the raw resolver query log (``query_lines``).

Every job parses lines with column expressions, drops lines read twice
(equal ``log_file`` and ``line_no``) with the narrowest shuffle it can, and
then aggregates or joins on plain keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.functions.domain import LEVEL_NAMES
from nxguard.functions.features import (
    is_arpa,
    is_nameserver,
    name_length,
    name_level,
    rule_tree,
)
from nxguard.operators import episodes
from nxguard.operators.features import add_name_features, label_by_victims
from nxguard.operators.features import level_spaces as level_spaces_of
from nxguard.operators.features import log_features as log_features_of
from nxguard.operators.ingest import (
    LINE_KEY,
    QUERY_COLUMNS,
    add_domain_levels,
    distinct_lines,
    parse_query_lines,
    parse_tokens,
    split_malformed,
)
from nxguard.operators.namemodel import attach_log_score, score_names
from nxguard.operators.stats import attach, client_stats, domain_stats, query_volume
from nxguard.plans.common import bigram_model, log_lines, parsed_and_rejected, victims
from nxguard.sources.logs import read_log_files
from nxguard.sources.store import TableStore, shared_dir, written_out
from nxguard.sources.tables import VICTIM_DOMAINS, read_table

QUERY_TABLE = "queries"
QUARANTINE_TABLE = "quarantine"


# From this many parsed columns on, the raw line is the smaller thing to shuffle.
RAW_DEDUP_MIN_COLUMNS = 6
# Lines of one task in jobs that make many rows of each line.
LINES_PER_TASK = 50_000


def queries(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Parsed queries of the log, each ``(log_file, line_no)`` once.

    ``cols`` picks the query-table columns a job needs. Lines read twice are
    dropped by a shuffle of whichever is narrower: the few parsed columns a
    job needs (parse, then deduplicate) or the raw line (deduplicate, then
    parse). Both give the same rows.
    """
    cols = list(cols or QUERY_COLUMNS)
    lines = log_lines(spark, data_dir)
    if len(cols) >= RAW_DEDUP_MIN_COLUMNS:
        parsed, _ = parse_query_lines(distinct_lines(lines))
        return parsed.select(*LINE_KEY, *cols)
    parsed, _ = parse_query_lines(lines)
    return distinct_lines(parsed.select(*LINE_KEY, *cols))


def level_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed queries with their domain levels, for jobs that make a row of each level.

    Lines are dealt into tasks by their number, so what a task holds of these
    rows doesn't grow with the log. The same shuffle serves to drop lines read twice.
    """
    lines = log_lines(spark, data_dir)
    dealt = lines.repartition(max(1, -(-lines.count() // LINES_PER_TASK)), *LINE_KEY)
    parsed, _ = parse_query_lines(distinct_lines(dealt))
    return parsed.select("minute", "name", "src_ip", *LEVEL_NAMES)


def shared_queries(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Parsed queries for a job that reads them more than once.

    The projected, deduplicated queries are written once to the shared
    checkpoint folder, so the raw log is scanned, parsed and shuffled once
    however many aggregates and joins the job builds on them, and a lost
    executor costs a re-read rather than a re-parse.
    """
    shared_dir(spark)
    return queries(spark, data_dir, cols).checkpoint(eager=True)


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that can't be parsed as queries, with the first failing check."""
    _, rejects = parsed_and_rejected(spark, data_dir)
    return distinct_lines(rejects).select("log_file", "line_no", "line", "reason")


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client, name, class, type, flags and server of each well-formed line."""
    return queries(spark, data_dir, ["date", "time", "src_ip", "src_port", "infer_name", "name", "ntype", "qtype", "param", "ns_ip"])


def query_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp, epoch minute and second/minute/millisecond-of-day buckets."""
    return queries(spark, data_dir, ["ts", "minute", "sec", "min", "msec"])


def domain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top, second and lower domain levels of each query name."""
    return queries(spark, data_dir, ["name", "tld", "sld", "ld3", "ld4", "ld5"])


def domain_levels_under_cn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain levels fusing a two-label suffix only under the ``cn`` top level."""
    good, _ = split_malformed(log_lines(spark, data_dir))
    parsed = parse_tokens(good, LINE_KEY).select("log_file", "line_no", "name")
    return add_domain_levels(distinct_lines(parsed), "name", only_under="cn")


def query_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-bit id per well-formed line, hashed from its text."""
    good, _ = split_malformed(log_lines(spark, data_dir))
    return distinct_lines(good.select("log_file", "line_no", F.xxhash64("line").alias("id")))


def earliest_queries(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest queries, ties broken by log file and line number."""
    from nxguard.operators.limits import take_rows

    q = queries(spark, data_dir, ["ts", "name", "src_ip"])
    return take_rows(q, n, ["ts", F.col("log_file").cast("binary"), "line_no"])


def ingest_query_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the whole log, store the query table and the quarantine, replacing both.

    The query table needs every field, so lines read twice are dropped
    before parsing: three raw columns cross the shuffle instead of twenty
    parsed ones. Rejects are few and are deduplicated after the checks.
    """
    store = TableStore.for_dataset(spark, data_dir)
    lines = log_lines(spark, data_dir)
    _, rejects = parse_query_lines(lines)
    store.replace(distinct_lines(rejects).select("log_file", "line_no", "line", "reason"), QUARANTINE_TABLE)
    parsed, _ = parse_query_lines(distinct_lines(lines))
    return store.replace(parsed.select(*LINE_KEY, *QUERY_COLUMNS), QUERY_TABLE)


def ingest_log_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Parse the text files below ``folder`` into the stored query table and the quarantine, replacing both."""
    parsed, rejects = parse_query_lines(read_log_files(spark, folder))
    store.replace(rejects.select("log_file", "line_no", "line", "reason"), QUARANTINE_TABLE)
    return store.replace(parsed.select(*LINE_KEY, *QUERY_COLUMNS), QUERY_TABLE)


def _per_group_rates(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    q = queries(spark, data_dir, ["minute", "sld", "name", "src_ip"]).select("minute", "sld", "name", "src_ip")
    return domain_stats(q, keys=("minute", "sld"), **kw)


def domain_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and domain, ``gpm`` = ln(queries)."""
    q = queries(spark, data_dir, ["minute", "sld"]).select("minute", "sld")
    return q.groupBy("minute", "sld").agg(F.log(F.count(F.lit(1)).cast("double")).alias("gpm"))


def domain_name_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and domain, ``nsp`` = ln(queries with a name)."""
    return _per_group_rates(spark, data_dir).select("minute", "sld", "nsp")


def domain_distinct_name_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and domain, ``nsp`` = ln(distinct names)."""
    return _per_group_rates(spark, data_dir, distinct=True).select("minute", "sld", "nsp")


def domain_client_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and domain, ``ipsp`` = ln(queries with a client address)."""
    return _per_group_rates(spark, data_dir).select("minute", "sld", "ipsp")


def domain_distinct_client_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and domain, ``ipsp`` = ln(distinct client addresses)."""
    return _per_group_rates(spark, data_dir, distinct=True).select("minute", "sld", "ipsp")


def client_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and client address, ``ipc`` = ln(queries)."""
    q = queries(spark, data_dir, ["minute", "src_ip"]).select("minute", "src_ip")
    return client_stats(q, keys=("minute", "src_ip"))


def query_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of parsed queries per minute."""
    return query_volume(queries(spark, data_dir, ["minute"]).select("minute"))


def level_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and clients per minute under each domain at every level."""
    return level_spaces_of(level_queries(spark, data_dir))


def level_spaces_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of :func:`level_spaces`, with fixed memory per group."""
    return level_spaces_of(level_queries(spark, data_dir), approx=True)


def name_length_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and labels of each query name."""
    q = queries(spark, data_dir, ["name"])
    return q.select(
        "log_file", "line_no", "name", name_length(F.col("name")).alias("name_len"), name_level(F.col("name")).alias("name_lvl")
    )


def nameserver_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_ns`` = 1.0 when the third level is ns1 to ns20."""
    q = queries(spark, data_dir, ["ld3"])
    return q.select("log_file", "line_no", "ld3", is_nameserver(F.col("ld3")).alias("is_ns"))


def reverse_lookup_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_arpa`` = 0.0 for reverse lookups under ``in-addr``."""
    q = queries(spark, data_dir, ["sld"])
    return q.select("log_file", "line_no", "sld", is_arpa(F.col("sld")).alias("is_arpa"))


def attach_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query with its minute-and-domain ``gpm``, ``nsp`` and ``ipsp``."""
    q = shared_queries(spark, data_dir, ["minute", "sld", "name", "src_ip"])
    stats = domain_stats(q, keys=("minute", "sld"))
    return attach(q, stats, ["minute", "sld"]).select("log_file", "line_no", "minute", "sld", "gpm", "nsp", "ipsp")


def attach_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query with its minute-and-client ``ipc``."""
    q = shared_queries(spark, data_dir, ["minute", "src_ip"])
    return attach(q, client_stats(q), ["minute", "src_ip"]).select("log_file", "line_no", "minute", "src_ip", "ipc")


def attach_name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query with the logged bigram score of its name."""
    q = shared_queries(spark, data_dir, ["name"])
    scores = score_names(q, bigram_model(spark, data_dir))
    return attach_log_score(q, scores).select("log_file", "line_no", "name", "score")


def label_by_victim_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label`` 1.0 for queries under a known victim domain."""
    q = queries(spark, data_dir, ["sld"])
    return label_by_victims(q, victims(spark, data_dir)).select("log_file", "line_no", "sld", "label")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-query feature table straight from the raw log, labelled by the victim list."""
    q = shared_queries(spark, data_dir, ["minute", "sld", "ld3", "name", "src_ip"])
    scores = score_names(q, bigram_model(spark, data_dir))
    return log_features_of(q, scores, victims(spark, data_dir))


def rule_tree_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query flagged by the published depth-5 tree over its group's query count."""
    q = shared_queries(spark, data_dir, ["minute", "sld", "name"])
    rows = add_name_features(q, "name", "name", "sld").select(
        "log_file", "line_no", "minute", "sld", "name_len", "name_lvl", "is_arpa"
    )
    counts = rows.groupBy("minute", "sld").agg(F.count(F.lit(1)).alias("c"))
    joined = attach(rows, counts, ["minute", "sld"])
    return joined.select(
        "log_file", "line_no", "minute", "sld", "c", "name_len", "name_lvl", "is_arpa",
        rule_tree(F.col("c"), F.col("name_len"), F.col("name_lvl"), F.col("is_arpa")).alias("prediction"),
    )


def flagged_domains_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains under attack per minute: flagged and total queries, by the published tree.

    One aggregate: the tree's leaf is fixed by the group's count, so the
    flagged rows are counted per group alongside the total, with no join
    back to the rows.
    """
    return _domain_minutes(spark, data_dir).where(F.col("flagged") > 0)


def _domain_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.domain_minutes(queries(spark, data_dir, ["minute", "sld", "name"]))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged minutes of each domain joined into attacks with start, end, size, peak, names and clients."""
    return episodes.attack_episodes(shared_queries(spark, data_dir, ["minute", "sld", "name", "src_ip"]))


def suppression_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the attack traffic stopped and ordinary queries lost by blocking each flagged domain a minute later."""
    return episodes.suppression_replay(written_out(_domain_minutes(spark, data_dir)), victims(spark, data_dir))


def victim_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The victim list against the logs: confirmed, quiet and new domains."""
    return episodes.victim_list_review(_domain_minutes(spark, data_dir), read_table(spark, data_dir, VICTIM_DOMAINS))


def incremental_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log files not yet stored into the query table; return the stored table."""
    from nxguard.operators.incremental import ingest_new_log_files

    return ingest_new_log_files(log_lines(spark, data_dir), TableStore.for_dataset(spark, data_dir))


# Query types whose answers are much larger than the question, favoured by amplification.
AMPLIFYING_TYPES = ["ANY", "TXT"]


def amplification_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients asking amplifying query types, per minute.

    One row per minute and client address with at least one ANY or TXT
    query: ``queries`` from that client, ``amplifying`` of them ANY or TXT,
    ``names`` distinct names asked and ``amplifying_share``. Spoofed
    amplification sources ask few names, mostly of these types, at a high
    rate; busy resolvers ask many names of ordinary types.
    """
    q = queries(spark, data_dir, ["minute", "src_ip", "name", "qtype"])
    agg = q.groupBy("minute", "src_ip").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.upper("qtype").isin(AMPLIFYING_TYPES)).alias("amplifying"),
        F.count_distinct("name").alias("names"),
    )
    return agg.where(F.col("amplifying") > 0).withColumn(
        "amplifying_share", F.col("amplifying") / F.col("queries")
    )


def log_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines read, parsed and rejected, and the span of query times.

    ``resolver`` is the file's directory. A file whose rejected share jumps,
    or whose last query time stops short of its hour, points at a resolver
    whose logging broke. Each line is checked once, in one pass.
    """
    from nxguard.functions.logline import time_columns
    from nxguard.operators.ingest import with_reason

    checked = with_reason(log_lines(spark, data_dir))
    t = F.col("_tokens")
    ts = F.when(F.col("reason").isNull(), time_columns(F.get(t, 0), F.get(t, 1))["ts"])
    rows = distinct_lines(checked.select("log_file", "line_no", "reason", ts.alias("ts")))
    return rows.groupBy("log_file").agg(
        F.substring_index(F.first("log_file"), "/", 1).alias("resolver"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
