"""The query-log message topic, as a stream or as a stored table.

Messages carry ``topic``, ``msg_partition``, ``msg_offset``, the arrival time
``msg_time`` and the string ``value``. From Kafka these come from the
source's own columns; from files they are read with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of messages from a folder or glob, with a fixed schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_message_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Subscribe to a Kafka topic from the latest offset and keep the string value.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "latest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )
