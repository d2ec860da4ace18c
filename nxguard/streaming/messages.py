"""Unwrap, validate and parse messages; the same code serves streams and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nxguard.functions.logline import reject_reason
from nxguard.operators.ingest import QUERY_COLUMNS, parse_tokens, with_tokens
from nxguard.sources.messages import MESSAGE_KEY

MESSAGE_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_time"]

# A query counts in event-time results when it arrives at most this long after its time.
LATENESS_LIMIT_MINUTES = 10


def unwrap_envelope(value: Column) -> Column:
    """The log line of a message value.

    A JSON object yields its string member ``payload`` (decoded); a value
    that doesn't start with ``{`` after leading white space is a bare line;
    anything else (broken JSON, no string payload, NULL) gives NULL.
    """
    # The parser stops at the end of a value and would miss text behind it. So the value is parsed as
    # the first of two members: the second, its length, comes out right only if nothing stands between.
    size = F.length(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), size.cast("string"), F.lit("]")))
    payload = F.variant_get(parsed, "$[0].payload", "string")
    is_string = F.schema_of_variant(F.try_variant_get(parsed, "$[0].payload", "variant")) == F.lit("STRING")
    starts_object = F.regexp_replace(value, r"^\s+", "").startswith("{")
    alone = (F.try_variant_get(parsed, "$[1]", "int") == size) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        ~starts_object, value
    ).when(is_string & alone, payload)


def with_line(messages: DataFrame) -> DataFrame:
    return messages.withColumn("line", unwrap_envelope(F.col("value")))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantined)`` message rows.

    ``parsed``: the message key and arrival time, then the query-table
    fields of the line. ``quarantined``: key, arrival time, raw ``value`` and
    ``reason`` (``envelope`` when no line could be extracted, else the first
    failing line check).
    """
    lined = with_tokens(with_line(messages), "line")
    reason = F.when(F.col("line").isNull(), F.lit("envelope")).otherwise(reject_reason(F.col("_tokens")))
    reasoned = lined.withColumn("reason", reason)
    good = reasoned.where(F.col("reason").isNull())
    bad = reasoned.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "value", "reason")
    return parse_tokens(good, MESSAGE_COLUMNS), bad


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message table (batch)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def counted(parsed: DataFrame, limit_minutes: int = LATENESS_LIMIT_MINUTES) -> DataFrame:
    """Queries that arrived at most ``limit_minutes`` after their own time."""
    return parsed.where(F.col("msg_time") <= F.col("ts") + F.expr(f"INTERVAL {limit_minutes} MINUTES"))


PARSED_COLUMNS = [*MESSAGE_COLUMNS, *QUERY_COLUMNS]

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        *[
            T.StructField(c, {"ts": T.TimestampType(), "minute": T.LongType(), "msec": T.DoubleType(),
                              "sec": T.DoubleType(), "min": T.DoubleType(), "src_port": T.IntegerType()}.get(c, T.StringType()))
            for c in QUERY_COLUMNS
        ],
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
