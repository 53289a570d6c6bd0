"""Prepare a training corpus from the ``documents`` table.

Each stage takes the documents that the previous one kept. Its result is written
to the session's shared folder and read again, so a lost executor or a later
failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.llm import bpe_codec, exact_dedup, jobs, mixing, ngram_join, quality
from returnlens.sources.store import materialize
from returnlens.sources.tables import Tables


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, jobs.quality_models(spark, docs, tables_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates (five-word shingles, similarity 0.8)."""
    return ngram_join.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encoded_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe_codec.encode_decode(docs, jobs.vocabulary("word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_sources),
    ("token encoding", encoded_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the encoded corpus."""
    docs = Tables(spark, tables_dir)["documents"]
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
