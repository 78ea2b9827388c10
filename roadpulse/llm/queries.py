"""Whole-table jobs over the corpus tables of a folder: one function for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.fingerprints import edited_fingerprints
from roadpulse.llm.jaccard_join import similar_documents
from roadpulse.llm.lexical_search import search
from roadpulse.llm.licences import licences
from roadpulse.llm.line_quality import quality_report
from roadpulse.llm.mixing import mix_report
from roadpulse.llm.personal_data import personal_data_report
from roadpulse.llm.secrets import secrets_report
from roadpulse.llm.tokens import token_digests
from roadpulse.llm.toxicity import score_toxicity
from roadpulse.llm.vector_search import nearest_neighbours
from roadpulse.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: doc_id, n_shingles and component_id."""
    return similar_documents(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mix_report(read_table(spark, tables_dir, "documents"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets_report(read_table(spark, tables_dir, "documents"))


def tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    return token_digests(read_table(spark, tables_dir, "documents"), ranks_path())


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels."""
    return quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity probabilities for every document, learned from the labels."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited copy and of the next document."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licences(read_table(spark, tables_dir, "documents"))


def lexical_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
