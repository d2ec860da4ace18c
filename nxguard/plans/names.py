"""Jobs over the name corpus (``name_list``): the bigram model and name scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.operators.namemodel import (
    cap_corpus,
    count_bigrams,
    fit_bigram_model,
    name_bigrams as name_bigrams_of,
    score_names,
    score_per_occurrence,
)
from nxguard.plans.common import bigram_model
from nxguard.sources.store import TableStore
from nxguard.sources.tables import LABELLED_QUERIES, NAME_LIST, read_table

NAMES_TABLE = "names"
MODEL_TABLE = "bigram_model"
SCORES_TABLE = "name_scores"

# Corpus cap of the capped model.
CORPUS_CAP = 100_000


def ingest_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus as given, one row per line, replacing the names table."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(read_table(spark, data_dir, NAME_LIST).select("name"), NAMES_TABLE)


def name_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping two-character pairs of every corpus name, with position."""
    return name_bigrams_of(read_table(spark, data_dir, NAME_LIST))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each pair over the corpus."""
    return count_bigrams(name_bigrams_of(read_table(spark, data_dir, NAME_LIST)))


def train_bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model (count over distinct pairs) and store it, replacing the old one."""
    from nxguard.operators.namemodel import load_bigram_model, save_bigram_model

    store = TableStore.for_dataset(spark, data_dir)
    save_bigram_model(bigram_model(spark, data_dir), store, MODEL_TABLE)
    return load_bigram_model(store, MODEL_TABLE)


def bigram_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with true probabilities: count over all pair occurrences."""
    return fit_bigram_model(read_table(spark, data_dir, NAME_LIST), denominator="total")


def bigram_model_capped_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model fitted on the first 100,000 prepared names in byte order."""
    corpus = cap_corpus(read_table(spark, data_dir, NAME_LIST), CORPUS_CAP)
    return fit_bigram_model(corpus)


def _labelled_scores(spark: SparkSession, data_dir: str, method: str = "product") -> DataFrame:
    return score_names(read_table(spark, data_dir, LABELLED_QUERIES), bigram_model(spark, data_dir), method=method)


def score_query_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct labelled query name and store the scores."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(_labelled_scores(spark, data_dir).select("name", "score"), SCORES_TABLE)


def name_scores_per_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores raised to the number of times each name occurs."""
    labelled = read_table(spark, data_dir, LABELLED_QUERIES)
    return score_per_occurrence(labelled, _labelled_scores(spark, data_dir))


def name_scores_mean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log weight of each distinct name's bigrams."""
    return _labelled_scores(spark, data_dir, method="mean_log").select("name", "score")


def log_name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scores and the score feature: ln of a positive raw score, else 0."""
    s = _labelled_scores(spark, data_dir)
    return s.select("name", F.col("score").alias("raw_score"), F.col("log_score").alias("score"))
