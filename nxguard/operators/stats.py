"""Per-minute domain and client statistics, and their attachment to queries.

Every statistic is a hash aggregate on plain keys, so Spark combines rows
map-side before the shuffle: a flooded domain with a third of all rows
shrinks to one partial row per task. Statistics go back onto queries with a
left equi-join on the group key; adaptive execution broadcasts the
statistics when they are small and splits skewed keys when they are not,
for which :func:`attach` writes them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nxguard.functions.features import log_count
from nxguard.sources.store import written_out


def _count(col: str, distinct: bool) -> Column:
    return F.count_distinct(F.col(col)) if distinct else F.count(F.col(col))


def domain_stats(
    df: DataFrame,
    keys: tuple[str, str] = ("minute", "sld"),
    distinct: bool = False,
    name_col: str = "name",
    ip_col: str = "src_ip",
    with_count: bool = False,
) -> DataFrame:
    """``gpm``, ``nsp`` and ``ipsp`` per minute and second-level domain.

    ``gpm`` is the log of the number of queries; ``nsp`` and ``ipsp`` the log
    of queries with a name and with an address, or with ``distinct=True``
    the log of distinct names and addresses.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("queries"),
        _count(name_col, distinct).alias("_names"),
        _count(ip_col, distinct).alias("_ips"),
    )
    out = agg.select(
        *keys,
        "queries",
        log_count(F.col("queries")).alias("gpm"),
        log_count(F.col("_names")).alias("nsp"),
        log_count(F.col("_ips")).alias("ipsp"),
    )
    return out if with_count else out.drop("queries")


def client_stats(df: DataFrame, keys: tuple[str, str] = ("minute", "src_ip"), with_count: bool = False) -> DataFrame:
    """``ipc``: log of the number of queries per minute and client address."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("queries")).withColumn("ipc", log_count(F.col("queries")))
    return out if with_count else out.drop("queries")


def query_volume(df: DataFrame, key: str = "minute") -> DataFrame:
    """Number of queries per minute."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("queries"))


def attach(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join per-group statistics onto every row; one row out per row in.

    The statistics are written out first. Read back, they are an ordinary join
    side, and adaptive execution can then split the rows of a hot key over
    several tasks. It can't while they are still an aggregate in the same plan.
    """
    return df.join(written_out(stats), on=keys, how="left")
