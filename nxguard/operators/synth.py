"""Seeded generator of labelled lab traffic.

Per millisecond tick there are three independent draws: an amplification
query (an ordinary name from one of a few spoofed addresses), an ordinary
query (an ordinary name from a random IPv4 address) and a random-subdomain
query (random labels under a victim domain). Every random value is a hash of
the seed, the tick and the draw's purpose, so the rows are the same for any
partitioning. Names are drawn from a corpus indexed in sorted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.functions.text import prepare_name
from nxguard.operators.ingest import add_domain_levels
from nxguard.operators.joins import broadcast_if_small
from nxguard.sources.labelled import LABELLED_COLUMNS

# Characters of random labels.
LABEL_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Chances, in 32nds, of 1, 2, 3 and 4 random labels.
LABEL_COUNT_WEIGHTS = (8, 12, 9, 3)

_TWO53 = float(1 << 53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from the seed, a purpose tag and keys."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *keys), F.lit(1 << 53)).cast("double") / F.lit(_TWO53)


def pick(u: Column, n: int | Column) -> Column:
    """An index in [0, n) from a uniform value."""
    return F.floor(u * n).cast("long")


def indexed_names(names: DataFrame, name_col: str = "name") -> tuple[DataFrame, int]:
    """Prepared non-empty names with a dense index in sorted order, and their count."""
    from nxguard.operators.ranking import sorted_index

    prepared = names.select(prepare_name(F.col(name_col)).alias("name")).where(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    indexed = sorted_index(prepared, "name").select("name", "idx")
    return indexed, indexed.count()


def random_label(seed: int, tick: Column, i: Column) -> Column:
    """One random label of 1 to 10 characters from :data:`LABEL_ALPHABET`."""
    length = pick(uniform(seed, "label_len", tick, i), 10) + 1
    chars = F.transform(
        F.sequence(F.lit(1), length),
        lambda j: F.substring(F.lit(LABEL_ALPHABET), (pick(uniform(seed, "char", tick, i, j), len(LABEL_ALPHABET)) + 1).cast("int"), 1),
    )
    return F.array_join(chars, "")


def label_count(u: Column) -> Column:
    total = sum(LABEL_COUNT_WEIGHTS)
    c1 = LABEL_COUNT_WEIGHTS[0] / total
    c2 = c1 + LABEL_COUNT_WEIGHTS[1] / total
    c3 = c2 + LABEL_COUNT_WEIGHTS[2] / total
    return F.when(u < c1, 1).when(u < c2, 2).when(u < c3, 3).otherwise(4)


def random_ipv4(seed: int, tick: Column) -> Column:
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit("ipv4"), tick), F.lit(1 << 32))
    return F.concat_ws(".", *[F.shiftright(bits, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])


def synth_amplification(ticks: DataFrame, corpus: DataFrame, n_names: int, addresses: list[str], rate: float, seed: int) -> DataFrame:
    """Amplification rows: a drawn corpus name from one of a few spoofed addresses."""
    t = F.col("tick")
    draws = ticks.where(uniform(seed, "amp", t) < rate).select(
        "tick",
        pick(uniform(seed, "amp_name", t), n_names).alias("idx"),
        F.element_at(
            F.array(*[F.lit(a) for a in addresses]), (pick(uniform(seed, "amp_addr", t), len(addresses)) + 1).cast("int")
        ).alias("src_ip"),
        F.lit("amp").alias("kind"),
    )
    return draws.join(broadcast_if_small(corpus), on="idx", how="inner").drop("idx")


def synth_benign(ticks: DataFrame, corpus: DataFrame, n_names: int, rate: float, seed: int) -> DataFrame:
    """Ordinary rows: a drawn corpus name from a random IPv4 address."""
    t = F.col("tick")
    draws = ticks.where(uniform(seed, "ordinary", t) < rate).select(
        "tick",
        pick(uniform(seed, "ordinary_name", t), n_names).alias("idx"),
        random_ipv4(seed, t).alias("src_ip"),
        F.lit("ordinary").alias("kind"),
    )
    return draws.join(broadcast_if_small(corpus), on="idx", how="inner").drop("idx")


def synth_random_subdomain(ticks: DataFrame, victims: list[str], rate: float, seed: int) -> DataFrame:
    """Flood rows: 1 to 4 random labels under a victim domain, from a random address."""
    t = F.col("tick")
    k = label_count(uniform(seed, "label_count", t))
    labels = F.transform(F.sequence(F.lit(1), k), lambda i: random_label(seed, t, i))
    victim = F.element_at(F.array(*[F.lit(v) for v in victims]), (pick(uniform(seed, "victim", t), len(victims)) + 1).cast("int"))
    return ticks.where(uniform(seed, "random", t) < rate).select(
        "tick",
        F.concat(F.array_join(labels, "."), F.lit("."), victim, F.lit(".cn")).alias("name"),
        random_ipv4(seed + 1, t).alias("src_ip"),
        F.lit("random").alias("kind"),
    )


def generate_training_set(
    spark: SparkSession,
    names: DataFrame,
    victims: list[str],
    amp_addresses: list[str],
    listed: list[str],
    minutes: int = 60,
    amp_rate: float = 0.5,
    random_rate: float = 0.5,
    seed: int = 7,
    start_ms: int = 1710925200000,
) -> DataFrame:
    """Labelled rows with the nine-column schema, ordered by nothing.

    Per millisecond tick: an amplification row with chance ``amp_rate``, an
    ordinary row with chance ``min(1, 1 - amp_rate + random_rate)`` and a
    random-subdomain row with chance ``random_rate``, independently.
    """
    corpus, n_names = indexed_names(names)
    if n_names == 0:
        raise ValueError("the name corpus has no usable names")
    ticks = spark.range(minutes * 60_000).select(F.col("id").alias("tick"))
    ordinary_rate = min(1.0, 1.0 - amp_rate + random_rate)
    rows = (
        synth_amplification(ticks, corpus, n_names, amp_addresses, amp_rate, seed)
        .unionByName(synth_benign(ticks, corpus, n_names, ordinary_rate, seed))
        .unionByName(synth_random_subdomain(ticks, victims, random_rate, seed))
    )
    t = F.col("tick")
    ms = F.lit(start_ms) + t
    leveled = add_domain_levels(rows.withColumn("_lname", F.lower("name")), "_lname")
    label = F.when(F.col("kind") != "ordinary", 1.0).when(F.col("sld").isin(listed), 1.0).otherwise(0.0)
    out = leveled.select(
        (ms + pick(uniform(seed, "id", t, F.col("kind")), 1000)).alias("id"),
        F.floor(ms / 60000).cast("double").alias("min"),
        F.floor(ms / 1000).cast("long").alias("sec"),
        "name",
        F.col("ld3").alias("thirdld"),
        "sld",
        "tld",
        "src_ip",
        label.alias("label"),
    )
    return out.select(*LABELLED_COLUMNS)
