"""How far the distribution of each feature has moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nxguard.sources.store import written_out

DECIMALS = 6


def _long(rows: DataFrame, features: list[str], side: str) -> DataFrame:
    values = rows.select(*[F.col(f).cast("double").alias(f) for f in features])
    return values.unpivot([], features, "feature", "value").withColumn("side", F.lit(side))


def feature_drift(before: DataFrame, after: DataFrame, features: list[str], names: tuple[str, str]) -> DataFrame:
    """For each feature both means, and the largest distance between the cumulative shares of both tables.

    Values are counted first and then sorted in ranges over many partitions.
    Each partition adds up its own range; what lies below it comes from the
    sums of the partitions before, so no sort ends in one task. A table
    without rows has no mean, and the distance to it is null.
    """
    sides = [F.count_if(F.col("side") == n).alias(n) for n in names]
    rows = _long(before, features, names[0]).unionByName(_long(after, features, names[1]))
    counted = rows.where("value is not null").groupBy("feature", F.round("value", DECIMALS).alias("value"))
    ordered = counted.agg(*sides).repartitionByRange("feature", "value").withColumn("_part", F.spark_partition_id())
    counts = written_out(ordered)

    parts = counts.groupBy("feature", "_part").agg(*[F.sum(n).alias(f"_{n}") for n in names])
    whole = Window.partitionBy("feature")
    below = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "feature", "_part",
        *[F.coalesce(F.sum(f"_{n}").over(below), F.lit(0)).alias(f"{n}_below") for n in names],
        *[F.sum(f"_{n}").over(whole).alias(f"{n}_all") for n in names],
    )
    up_to = Window.partitionBy("feature", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = counts.select("feature", "_part", *[F.sum(n).over(up_to).alias(n) for n in names]).join(offsets, ["feature", "_part"])
    one, other = [F.try_divide(F.col(n) + F.col(f"{n}_below"), F.col(f"{n}_all")) for n in names]
    distance = shares.groupBy("feature").agg(F.max(F.abs(one - other)).alias("distance"))

    means = rows.groupBy("feature").agg(*[F.avg(F.when(F.col("side") == n, F.col("value"))).alias(f"{n}_mean") for n in names])
    wanted = before.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return wanted.join(means, "feature", "left").join(distance, "feature", "left").select(
        "feature", *[f"{n}_mean" for n in names], "distance"
    )
