"""Resolver query-log text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nxguard.sources.store import folder_path, written_out


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder``: ``log_file``, ``line_no``, ``line``.

    ``log_file`` is the path relative to the folder and ``line_no`` the line's
    position from 1. A line ends at a line feed, a carriage return or both;
    empty lines count. As everywhere in Spark, files whose names start with
    ``_`` or ``.`` are left out.

    A large file is read in several splits. A first pass counts the lines of
    each split, and from these counts follows where the next one goes on.
    Row ids rise by one within a split, and are the same in both passes
    because both read one list of files.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    starts = written_out(splits.select("_file", "_start", (before + 1 - F.col("_first")).alias("_shift")))
    # Paths come as escaped URIs; a plus sign in them is no blank.
    path = F.url_decode(F.replace(F.regexp_replace("_file", r"^[^/:]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    log_file = F.substring(path, len(folder_path(spark, folder)) + 2, 1 << 20)
    return lines.join(starts, ["_file", "_start"]).select(
        log_file.alias("log_file"), (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )
