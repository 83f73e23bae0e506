"""Runnable jobs: each takes a session and the folder of source tables and returns its result.

Tokenizer files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import byte_bpe, merkle, minhash, packing, pitman_yor, secret_scan, simhash, token_alignment, url_filter, vector_search
from lodgeflow.llm.quality_classifier import QualityClassifier
from lodgeflow.llm.quality_rules import QualityRules
from lodgeflow.session import stage_table
from lodgeflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fifth() -> Column:
    """A number from 0 to 4 that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return secret_scan.scan(read_table(spark, folder, "documents"))


def trusted_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are spelled like those labelled as good."""
    docs = read_table(spark, folder, "documents")
    return QualityClassifier.fit(docs, read_table(spark, folder, "labels")).judge(docs)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and the perplexity band of every document."""
    rules, measures = QualityRules.fit(read_table(spark, folder, "documents"))
    return rules.judge(measures)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents by a model that has not seen one fifth of them."""
    return pitman_yor.score(read_table(spark, folder, "documents"), _fifth() == 1)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs may be used."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return packing.pack(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def tamper_proof_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle root over all documents, tried on a copy of the table in which a fifth of the texts lost their capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = ("doc_id", "source", "lang", "n_chars")
    original, altered = merkle.record_hash(*fields, "text"), merkle.record_hash(*fields, F.translate("text", capitals, capitals.lower()))
    docs = read_table(spark, folder, "documents")
    records = docs.select("doc_id", "source", original.alias("leaf"), F.when(_fifth() == 0, altered).otherwise(original).alias("received"))
    return merkle.prove(records, "source", "doc_id") \
        .select("doc_id", "leaf", "subroot", "root", merkle.siblings_hash().alias("proof_sha256"), merkle.folded("received").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    aligned = token_alignment.align(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = ("n_a", "n_b", "n_groups", "n_links")
    stored = stage_table(aligned.select("doc_id", *counts, "links", "times", digest), "aligned-tokens")
    return token_alignment.with_link_scores(stored).select("doc_id", *counts, "n_best", "count_sum", "groups_sha256")
