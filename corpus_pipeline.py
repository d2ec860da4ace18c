"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns their vocabulary pieces. Between
stages the documents are written as Parquet, so a lost executor or a failed
stage repeats one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.llm.language import UNDETERMINED, identify_languages, train_language_model
from nxguard.llm.lines import dedup_lines
from nxguard.llm.mixing import mix_sources
from nxguard.llm.overlap import link_documents
from nxguard.llm.pieces import decode_pieces, encode_pieces
from nxguard.llm.queries import PIECE_MODEL, vocabulary_path
from nxguard.sources.store import shared_dir
from nxguard.sources.tables import read_table


def others(docs: DataFrame, *changed: str) -> list[str]:
    """Columns that a stage hands on as they are, beside ``doc_id``."""
    return [name for name in docs.columns if name not in ("doc_id", *changed)]


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart that share a ``doc_id`` or have none. The first stage leaves no two equal rows."""
    return F.xxhash64(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and repeated rows, and set ``lang`` to the one found.

    Languages are learned from ``lang``. Where no row has one, none can be told
    from another: only texts without a letter go, and ``lang`` stays null.
    """
    model = train_language_model(docs)
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}")).distinct()
    found = identify_languages(docs, model, carry=others(docs, "lang")).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns).distinct()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document has, and documents of which nothing is left."""
    left = dedup_lines(docs, carry=others(docs, "text", "n_chars")).where("lines_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    keyed = docs.withColumn("_row", row_key(docs))
    linked = link_documents(keyed.select(F.col("_row").alias("doc_id"), "text"), length=5, percent=80)
    groups = linked.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    return keyed.join(first.select("_row"), "_row", "left_semi").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    keyed = docs.withColumn("_row", row_key(docs))
    copies = mix_sources(keyed.select(F.col("_row").alias("doc_id"), "text", "source")).where("copies > 0")
    repeated = keyed.join(copies.select(F.col("doc_id").alias("_row"), "copies"), "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of each document, and the text they decode to."""
    return decode_pieces(encode_pieces(docs, vocabulary_path(PIECE_MODEL)), vocabulary_path(PIECE_MODEL))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("source mix", mix_to_targets),
    ("pieces", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
