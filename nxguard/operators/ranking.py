"""Dense rank in sort order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nxguard.sources.store import shared_dir


def sorted_index(df: DataFrame, order_col: str, idx_col: str = "idx") -> DataFrame:
    """Add ``idx``, the 0-based position of each row in ascending byte order of ``order_col``.

    Rows are range-partitioned by the sort key plus a row id, so even a key
    repeated across a third of the rows is spread over many partitions, and
    written once to the shared checkpoint folder, which fixes the partitions.
    Each partition numbers its own rows; the only thing collected is one row
    count per partition, from which each partition's offset follows. Rows
    with equal keys get consecutive positions in an arbitrary order.
    """
    shared_dir(df.sparkSession)
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = keyed.orderBy(F.col(order_col), "_tie").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted((r["_pid"], r["count"]) for r in ordered.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, count in sizes:
        offsets += [F.lit(pid), F.lit(running)]
        running += count
    if not offsets:
        return ordered.drop("_pid", "_tie").withColumn(idx_col, F.lit(None).cast("long"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(order_col), "_tie")) - 1
    offset = F.element_at(F.create_map(*offsets), F.col("_pid"))
    return ordered.withColumn(idx_col, (offset + local).cast("long")).drop("_pid", "_tie")
