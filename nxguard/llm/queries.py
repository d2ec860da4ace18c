"""The operators applied to the tables of a data folder, with their production parameters.

Every function takes a session and the folder, works on whole tables and whole
texts, and returns one row for each document or vector it reports on.
Vocabulary files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nxguard.llm.bytepairs import decode_byte_pairs, encode_byte_pairs
from nxguard.llm.divergence import audit_sources
from nxguard.llm.importance import resample_documents
from nxguard.llm.language import identify_languages, train_language_model
from nxguard.llm.lines import dedup_lines
from nxguard.llm.mixing import mix_sources
from nxguard.llm.overlap import link_documents
from nxguard.llm.pieces import decode_pieces, encode_pieces
from nxguard.llm.tokenfile import token_file_index, write_token_blocks
from nxguard.llm.toxicity import fit_toxicity, score_toxicity
from nxguard.llm.vectors import nearest_vectors
from nxguard.sources.store import shared_dir
from nxguard.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85% common runs of four words."""
    return link_documents(read_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good, as large a share as is good among the labelled."""
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(0.0))).first()[0]
    return resample_documents(read_table(spark, data_dir, "documents"), labels.where("quality = 1").select("doc_id"), share)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document in a mix with weights 5, 2 and 1 for the sources in turn."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary pieces of each document, and the text decoded from them."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL))
    return decode_pieces(encoded, vocabulary_path(PIECE_MODEL))


def neighbouring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files in the shared folder, and read each document's place and checksum back."""
    path = f"{shared_dir(spark)}/token-blocks-{uuid.uuid4().hex}"
    write_token_blocks(read_table(spark, data_dir, "documents"), path, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT)
    return token_file_index(spark, path)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one, exactly or but for one edit."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of each document's byte-pair ids, and checksum of the text decoded from them."""
    path = vocabulary_path(BYTE_VOCABULARY)
    decoded = decode_byte_pairs(encode_byte_pairs(read_table(spark, data_dir, "documents"), path), path)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each source of a language differs from every other, and the words that set it apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
