"""Corpus jobs of ``(spark, data_dir)`` over the tables ``documents``, ``labels``, ``pages``, ``embeddings``
and ``conversations``.  Each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.llm import (
    chat, embedding_links, filter_audit, language_id, language_model, packing, quality, sharding, simhash, source_mix, top_k, url_templates,
)
from fjordlens.llm.vectors import usable


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, so that some labels can be held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def train_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn quality from the good labels of folds 0 and 2 of 3 and the texts of the same folds."""
    return quality.train(docs.where(_fold(3) != 1), labels.where((_fold(3) != 1) & (F.col("quality") == 1)))


def train_language(docs: DataFrame) -> language_id.LanguageModel:
    """Learn languages from all labelled documents but those of fold 2 of 4."""
    return language_id.train(docs.where(_fold(4) != 2))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 for good)."""
    docs = _table(spark, data_dir, "documents")
    model = train_quality(docs, _table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``."""
    docs = _table(spark, data_dir, "documents")
    model = train_language(docs)
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources by weight takes."""
    return source_mix.mix_documents(_table(spark, data_dir, "documents"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product of 8-bit fractions."""
    rows = _table(spark, data_dir, "embeddings").where(usable("embedding"))
    scaled = rows.select(F.col("vec_id").alias("id"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return (top_k.top_k(scaled.where(F.col("id") % 50 == 0), scaled, k=5)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return embedding_links.near_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


ALLOWED_SITES = ("com/", "www.example.com/en/")
BLOCKED_SITES = ("example.com/en/", "net/es/", "net/fr/")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL, from site rules and the templates learned from them."""
    return url_templates.judge(_table(spark, data_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MB of text."""
    return sharding.shard_rows(_table(spark, data_dir, "documents"), limit=64 << 20)


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each of its speakers."""
    return chat.rotate_perspectives(_table(spark, data_dir, "conversations"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of applying them, by source."""
    return filter_audit.audit_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model and under word counts, both learned from folds 1 to 9 of 10."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"), "text")
    model = language_model.train(docs.where(~F.col("held_out")))
    return model.score(docs).withColumn("train_tokens", F.lit(model.total).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
