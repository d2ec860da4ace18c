"""Joins that put statistics back on rows split a domain that holds half of them."""

import pytest
from pyspark.sql import functions as F

from nxguard.operators.namemodel import attach_log_score
from nxguard.operators.stats import attach, domain_stats

LOW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture()
def without_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for k, v in LOW.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_half_of_all_rows_under_one_domain_are_split(without_broadcast):
    spark = without_broadcast
    hot = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("d"), F.col("id") % 1000))
    rows = spark.range(0, 300_000, 1, 8).select((F.col("id") * 0).alias("minute"), hot.alias("sld"), hot.alias("name"), F.col("id").cast("string").alias("src_ip"))
    assert "skew=true" in final_plan(attach(rows, domain_stats(rows), ["minute", "sld"]))
    scores = rows.groupBy("name").agg(F.lit(1.0).alias("log_score"))
    assert "skew=true" in final_plan(attach_log_score(rows, scores))
