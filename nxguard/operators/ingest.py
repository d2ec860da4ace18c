"""Parse raw query-log lines into the typed query table.

All parsing is column expressions in one projection, so it runs inside
whole-stage code generation and pushes nothing through Python. Lines that
fail a check are split off with the first failing reason instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.functions.domain import LEVEL_NAMES, fused_levels, level, reversed_labels
from nxguard.functions.logline import field_columns, reject_reason, split_tokens, time_columns, tok

LINE_KEY = ["log_file", "line_no"]

FIELD_NAMES = ["date", "time", "src_ip", "src_port", "infer_name", "name", "ntype", "qtype", "param", "ns_ip"]
TIME_NAMES = ["ts", "minute", "msec", "sec", "min"]
# Column order of the stored query table after its key.
QUERY_COLUMNS = [
    "date", "time", "ts", "minute", "msec", "sec", "min", "src_ip", "src_port", "infer_name",
    "name", "tld", "sld", "ld3", "ld4", "ld5", "ntype", "qtype", "param", "ns_ip",
]


def with_tokens(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_tokens``, the line split on single spaces, as a column of its own.

    The split comes out of a generator (one row in, one row out), so the
    optimiser can't inline it into the checks that filter on it: a filter
    has no common-subexpression elimination and would split the line again
    for every token it reads.
    """
    return df.select("*", F.explode(F.array(split_tokens(F.col(line_col)))).alias("_tokens"))


def with_reason(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_tokens`` and ``reason`` (NULL for a well-formed line)."""
    return with_tokens(df, line_col).withColumn("reason", reject_reason(F.col("_tokens")))


def add_time_buckets(df: DataFrame, date_col: str = "date", time_col: str = "time") -> DataFrame:
    """Add ``ts``, ``minute``, ``msec``, ``sec`` and ``min`` from date and time text columns."""
    return df.withColumns(time_columns(F.col(date_col), F.col(time_col)))


def add_domain_levels(df: DataFrame, name_col: str = "name", only_under: str | None = None) -> DataFrame:
    """Add ``tld``, ``sld``, ``ld3``, ``ld4`` and ``ld5`` of a normalised name column."""
    lv = df.withColumn("_levels", fused_levels(reversed_labels(F.lower(F.col(name_col))), only_under))
    return lv.withColumns({n: level(F.col("_levels"), i + 1) for i, n in enumerate(LEVEL_NAMES)}).drop("_levels")


def parse_tokens(df: DataFrame, keep: list[str], only_under: str | None = None) -> DataFrame:
    """Typed fields, time buckets and domain levels of well-formed tokenised rows."""
    t = F.col("_tokens")
    cols = {**field_columns(t), **time_columns(tok(t, 0), tok(t, 1))}
    parsed = df.select(*keep, *[c.alias(n) for n, c in cols.items()])
    return add_domain_levels(parsed, "name", only_under).select(*keep, *QUERY_COLUMNS)


def split_malformed(df: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split rows into well-formed ones (with ``_tokens``) and rejects (with ``reason``)."""
    r = with_reason(df, line_col)
    return r.filter(F.col("reason").isNull()).drop("reason"), r.filter(F.col("reason").isNotNull()).drop("_tokens")


def parse_query_lines(
    lines: DataFrame, key: list[str] | None = None, line_col: str = "line", only_under: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse ``(key..., line)`` rows into ``(queries, rejects)``.

    ``queries`` has the key, then the fields of the query table;
    ``rejects`` has the key, the line and the first failing ``reason``.
    """
    key = list(LINE_KEY if key is None else key)
    good, bad = split_malformed(lines, line_col)
    return parse_tokens(good, key, only_under), bad.select(*key, line_col, "reason")


def distinct_lines(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key: a line read twice counts once.

    Rows equal in the key are exact copies, so a plain ``distinct`` over the
    projected columns (which must include the key) removes them with a hash
    aggregate. Deduplicate after parsing and projecting, so that only the
    columns a job needs are shuffled.
    """
    missing = [k for k in (LINE_KEY if key is None else key) if k not in df.columns]
    if missing:
        raise ValueError(f"deduplication needs the key columns {missing}")
    return df.distinct()


def parsed_queries(lines: DataFrame) -> DataFrame:
    """The query table of raw ``(log_file, line_no, line)`` rows, each key once."""
    queries, _ = parse_query_lines(lines)
    return distinct_lines(queries)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of raw ``(log_file, line_no, line)`` rows, each key once."""
    _, rejects = parse_query_lines(lines)
    return distinct_lines(rejects)


def add_query_id(df: DataFrame, line_col: str = "line") -> DataFrame:
    """A 64-bit id of the line text: equal text, equal id, in any run."""
    return df.withColumn("id", F.xxhash64(F.col(line_col)))
