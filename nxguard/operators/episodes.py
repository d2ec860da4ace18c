"""Attacked domains over time: flagged minutes, and runs of them.

All start from one row per minute and domain, so their windows and joins see
groups and never the queries of a flooded domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nxguard.functions.features import (
    is_arpa, name_length, name_level, rule_tree, rule_tree_flag_count, rule_tree_group_counts,
)
from nxguard.operators.features import label_by_victims
from nxguard.operators.stats import attach


def domain_minutes(queries: DataFrame) -> DataFrame:
    """``flagged`` and ``total`` queries for each minute and ``sld``, by the published rule tree."""
    shape = name_length(F.col("name")), name_level(F.col("name")), is_arpa(F.col("sld"))
    groups = queries.groupBy("minute", "sld").agg(*rule_tree_group_counts(*shape))
    counts = [F.col(c) for c in ("_total", "_not_arpa", "_long_shallow", "_long_any")]
    return groups.select("minute", "sld", rule_tree_flag_count(*counts).alias("flagged"), F.col("_total").alias("total"))


def attack_episodes(queries: DataFrame) -> DataFrame:
    """Longest runs of consecutive minutes in which each minute has flagged queries of one domain.

    A minute belongs to the episode that its minute less its place among the
    domain's flagged minutes names. Names and clients count once for a whole
    episode; each distinct one is found where it hashes to, so a domain under
    attack all day is spread over all tasks.
    """
    flagged = domain_minutes(queries).where("flagged > 0")
    place = F.row_number().over(Window.partitionBy("sld").orderBy("minute"))
    numbered = flagged.withColumn("_run", F.col("minute") - place)
    first = F.min("minute").over(Window.partitionBy("sld", "_run"))
    minutes = numbered.select("minute", "sld", "flagged", "total", first.alias("first_minute"))
    rows = attach(queries.select("minute", "sld", "name", "src_ip"), minutes, ["minute", "sld"])
    hit = rule_tree(F.col("total"), name_length(F.col("name")), name_level(F.col("name")), is_arpa(F.col("sld"))) == 1.0
    involved = rows.where(F.col("first_minute").isNotNull() & hit).groupBy("sld", "first_minute").agg(
        F.count_distinct("name").alias("names"), F.count_distinct("src_ip").alias("clients")
    )
    episodes = minutes.groupBy("sld", "first_minute").agg(
        F.max("minute").alias("last_minute"),
        F.sum("flagged").alias("flagged"),
        F.sum("total").alias("total"),
        F.max_by("minute", F.struct("flagged", -F.col("minute"))).alias("peak_minute"),
    )
    return episodes.join(involved, ["sld", "first_minute"]).select(
        "sld", "first_minute", "last_minute", "flagged", "total", "names", "clients", "peak_minute"
    )


def suppression_replay(minutes: DataFrame, victims: DataFrame) -> DataFrame:
    """What blocking a domain in the minute after each flagged one would have stopped and lost.

    ``minutes`` is the output of :func:`domain_minutes`. A label and a block
    hold for all queries of a minute and domain alike, so no query is read again.
    """
    blocked = minutes.where("flagged > 0").select((F.col("minute") + 1).alias("minute"), "sld", F.lit(True).alias("_blocked"))
    rows = label_by_victims(minutes.join(blocked, ["minute", "sld"], "left"), victims)

    def total(*conditions):
        return F.sum(F.when(F.expr(" and ".join(conditions)), F.col("total")).otherwise(0))

    return rows.groupBy("minute").agg(
        F.sum("total").alias("queries"),
        total("label = 1").alias("attacks"),
        total("label = 1", "_blocked").alias("stopped"),
        total("label = 0", "_blocked").alias("lost"),
    )


def victim_list_review(minutes: DataFrame, victim_domains: DataFrame) -> DataFrame:
    """Listed victims and flagged domains side by side, each domain once.

    ``status`` is ``confirmed`` for a listed domain with flagged queries,
    ``quiet`` for a listed one without and ``new`` for one that isn't listed.
    """
    seen = minutes.groupBy("sld").agg(
        F.min(F.when(F.col("flagged") > 0, F.col("minute"))).alias("first_flagged"),
        F.sum("flagged").alias("flagged"),
        F.sum("total").alias("queries"),
    )
    name = F.lower(F.regexp_replace("sld", r"^\s+|\s+$", ""))
    listed = victim_domains.groupBy(name.alias("sld")).agg(F.min("listed_at").alias("listed_at"), F.lit(True).alias("_listed"))
    both = seen.join(listed, "sld", "full").where((F.col("sld") != "") & (F.col("_listed") | (F.col("flagged") > 0)))
    status = F.when(F.col("_listed").isNull(), "new").when(F.col("flagged") > 0, "confirmed").otherwise("quiet")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("flagged", "queries")]
    return both.select("sld", status.alias("status"), "listed_at", "first_flagged", *counts)
