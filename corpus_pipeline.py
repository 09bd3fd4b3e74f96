"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.llm import packing, queries, simhash, source_mix
from fjordlens.operators.materialize import materialize, release


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those without a letter and ambiguous ones."""
    found = queries.train_language(docs).predict(F.col("text"))
    return docs.where((found["lang_pred"] != "und") & ~found["ambiguous"])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = queries.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return source_mix.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result before the next reads it."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        kept = materialize(stage(spark, docs, sf_dir))
        if before is not None:
            release(before)
        docs = before = kept
    return STAGES[-1][1](spark, docs, sf_dir)
