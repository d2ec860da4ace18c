"""Character-bigram model of ordinary host names, and name scores.

The model weighs each overlapping two-character pair of a corpus of
ordinary names. A name made of common pairs scores as ordinary; the random
labels of a subdomain flood hit rare or unseen pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.functions.text import prepare_name
from nxguard.operators.joins import BROADCAST_MAX_ROWS
from nxguard.sources.store import shared_dir, written_out

# Weight of a pair missing from the model.
UNSEEN_PAIR_WEIGHT = 1e-11


def name_bigrams(df: DataFrame, name_col: str = "name", n: int = 2, prepare: bool = True) -> DataFrame:
    """One row per name row and position: ``name``, ``pos`` (1-based) and ``pair``.

    A name of ``L`` characters (code points) gives ``L - n + 1`` rows; shorter
    names give none. Dots, digits and slashes count like letters.
    """
    name = prepare_name(F.col(name_col)) if prepare else F.col(name_col)
    named = df.select(name.alias("name"))
    length = F.length("name")
    positions = F.when(length >= n, F.sequence(F.lit(1), length - (n - 1)))
    return named.select("name", F.explode(positions).alias("pos")).select(
        "name", F.col("pos").cast("int").alias("pos"), F.substring("name", F.col("pos"), n).alias("pair")
    )


def count_bigrams(bigrams: DataFrame) -> DataFrame:
    """``pair`` and ``cnt``, its occurrences; repeated names count again."""
    return bigrams.groupBy("pair").agg(F.count(F.lit(1)).alias("cnt"))


def fit_bigram_model(names: DataFrame, name_col: str = "name", denominator: str = "distinct") -> DataFrame:
    """``pair`` and ``possibility`` from a name corpus.

    ``denominator="distinct"`` divides each count by the number of distinct
    pairs, the default weighting, which can exceed 1. ``"total"`` divides by
    all pair occurrences, giving probabilities. The denominator is one
    scalar computed by Spark; only that number reaches the driver. The pair
    counts (one row per distinct pair) are checkpointed, so the corpus is
    read once. The model comes back marked for broadcast when its number of
    pairs, known from that pass, is under the broadcast bound.
    """
    shared_dir(names.sparkSession)
    counts = count_bigrams(name_bigrams(names, name_col)).checkpoint(eager=True)
    n_pairs = counts.count()
    if denominator == "distinct":
        total = n_pairs
    elif denominator == "total":
        total = counts.agg(F.sum("cnt")).first()[0] or 0
    else:
        raise ValueError(f"unknown denominator {denominator!r}")
    model = counts.select("pair", (F.col("cnt") / F.lit(float(max(total, 1)))).alias("possibility"))
    return F.broadcast(model) if n_pairs <= BROADCAST_MAX_ROWS else model


def save_bigram_model(model: DataFrame, store, name: str = "bigram_model") -> DataFrame:
    """Store a model, replacing any earlier one; returns the stored rows."""
    return store.replace(model.select("pair", "possibility"), name)


def load_bigram_model(store, name: str = "bigram_model") -> DataFrame:
    return store.read(name).select("pair", "possibility")


def cap_corpus(names: DataFrame, limit: int, name_col: str = "name") -> DataFrame:
    """The first ``limit`` prepared names in ascending byte order.

    Equal names are interchangeable, so the choice is repeatable. Names are
    ranked by a range-partitioned sort (see
    :func:`nxguard.operators.ranking.sorted_index`), so a large cap never
    funnels every task's candidates through one task.
    """
    from nxguard.operators.ranking import sorted_index

    prepared = names.select(prepare_name(F.col(name_col)).alias(name_col))
    return sorted_index(prepared, name_col).where(F.col("idx") < limit).drop("idx")


def _bigram_factors(names: DataFrame, model: DataFrame, floor: float) -> DataFrame:
    """Per distinct name, one row per bigram with its log weight ``f`` (NULL: no bigram)."""
    length = F.length("name")
    exploded = names.select(
        "name", F.explode_outer(F.when(length >= 2, F.sequence(F.lit(1), length - 1))).alias("pos")
    ).withColumn("pair", F.substring("name", F.col("pos"), 2))
    # A fitted model carries a broadcast mark when it is small; a model read
    # from storage is left to adaptive execution's size check.
    joined = exploded.join(model.select("pair", "possibility"), on="pair", how="left")
    factor = F.when(F.col("pos").isNotNull(), F.log(F.coalesce(F.col("possibility"), F.lit(floor))))
    return joined.select("name", factor.alias("f"))


def score_names(
    names: DataFrame,
    model: DataFrame,
    name_col: str = "name",
    method: str = "product",
    floor: float = UNSEEN_PAIR_WEIGHT,
) -> DataFrame:
    """Score each distinct prepared name: ``name``, ``score``, and ``log_score``.

    ``method="product"``: the product of ``ln(weight)`` over the name's
    bigrams, in order and with repeats; an unseen pair weighs ``floor``; a
    name without bigrams scores 0. ``log_score`` is ``ln(score)`` computed
    from the sign and the sum of ``ln|factor|``, so it stays finite where the
    product overflows, and is 0 unless the product is positive.
    ``method="mean_log"``: the mean of the log weights instead.
    Names are prepared (trimmed, lower-cased, trailing dots stripped); NULL
    names are skipped.
    """
    distinct = (
        names.select(prepare_name(F.col(name_col)).alias("name")).where(F.col("name").isNotNull()).distinct()
    )
    factors = _bigram_factors(distinct, model, floor)
    f = F.col("f")
    agg = factors.groupBy("name").agg(
        F.count(f).alias("_n"),
        F.product(f).alias("_prod"),
        F.avg(f).alias("_mean"),
        F.count_if(f < 0).alias("_neg"),
        F.count_if(f == 0).alias("_zero"),
        F.sum(F.log(F.abs(f))).alias("_logabs"),
    )
    if method == "product":
        # A factor of exactly 0 makes the product 0, also after an overflow.
        score = F.when((F.col("_n") == 0) | (F.col("_zero") > 0), F.lit(0.0)).otherwise(F.col("_prod"))
    elif method == "mean_log":
        score = F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(F.col("_mean"))
    else:
        raise ValueError(f"unknown method {method!r}")
    positive = (F.col("_n") > 0) & (F.col("_zero") == 0) & (F.col("_neg") % 2 == 0)
    log_score = F.when(positive, F.col("_logabs")).otherwise(F.lit(0.0))
    return agg.select("name", score.alias("score"), log_score.alias("log_score"))


def score_per_occurrence(names: DataFrame, scores: DataFrame, name_col: str = "name") -> DataFrame:
    """``name``, ``occurrences`` and ``score`` raised to the number of occurrences.

    This is what scoring every input row and multiplying the repeats of a
    name together gives. Overflow gives plus or minus infinity by sign.
    """
    occ = (
        names.select(prepare_name(F.col(name_col)).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    joined = occ.join(scores.select("name", F.col("score").alias("_p")), on="name", how="left")
    return joined.select("name", "occurrences", F.pow(F.col("_p"), F.col("occurrences").cast("double")).alias("score"))


def attach_log_score(df: DataFrame, scores: DataFrame, name_col: str = "name") -> DataFrame:
    """Put ``score`` (the logged bigram score) on every row; a name without a score gets 0.0."""
    s = written_out(scores.select(F.col("name").alias("_score_name"), F.col("log_score").alias("score")))
    joined = df.join(s, on=F.col(name_col) == F.col("_score_name"), how="left").drop("_score_name")
    return joined.withColumn("score", F.coalesce(F.col("score"), F.lit(0.0)))
