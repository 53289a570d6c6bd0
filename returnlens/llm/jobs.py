"""The corpus operators applied to whole tables: each job takes ``(spark, tables_dir)``.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality, toxic). Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm import (
    bpe_codec, exact_dedup, language, main_text, mixing, ngram_join, quality, quality_rules, ranked_search, repeated_runs,
    token_counts, url_filter, warc,
)
from returnlens.sources.tables import Tables

TOKEN_LIMIT = 1024
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_dedup.exact_duplicates(Tables(spark, tables_dir)["documents"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 of their four-word shingles."""
    return ngram_join.near_duplicates(Tables(spark, tables_dir)["documents"], size=4, percent=85)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = bpe_codec.encode_decode(Tables(spark, tables_dir)["documents"], vocabulary("word_bpe_49k.json"))
    return found.drop("ids", "decoded")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives with repeated payloads stored once, then read back."""
    return warc.read_archives(spark, warc.write_archives(Tables(spark, tables_dir)["pages"]))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages' URLs are allowed, by rule or by their likeness to decided ones."""
    return url_filter.filter_urls(Tables(spark, tables_dir)["pages"], URL_RULES)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context length."""
    return token_counts.token_counts(Tables(spark, tables_dir)["documents"], vocabulary("byte_bpe_50k.json"), TOKEN_LIMIT)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and the current policy's verdict."""
    entries = quality_rules.ledger(Tables(spark, tables_dir)["documents"])
    return entries.withColumns({"base_failed": ~quality_rules.passes("base"), "kept": quality_rules.passes("v1")})


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many copies of each document the mix of all sources takes."""
    return mixing.mix_sources(Tables(spark, tables_dir)["documents"])


def quality_models(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """Quality classifiers learned from the ``labels`` table and ``docs``."""
    labels = Tables(spark, tables_dir)["labels"].select("doc_id", F.col("quality").alias("good"))
    return quality.fit_quality(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by content, by page and by both, and whether it is good enough to keep."""
    docs = quality.stored_views(Tables(spark, tables_dir)["documents"])
    scored = quality.score_quality(docs, quality_models(spark, docs, tables_dir))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents; the others show how right it is."""
    docs = Tables(spark, tables_dir)["documents"]
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_languages(docs.filter(~held_out))
    return language.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked or related texts."""
    t = Tables(spark, tables_dir)
    return ranked_search.search(t["documents"], t["benchmark"])


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: its most repeated run, and digests of all runs and of the text without repeats."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return repeated_runs.periodic_runs(docs).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli",
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text, without menus, adverts and other boilerplate."""
    pages = Tables(spark, tables_dir)["pages"]
    return main_text.extract_main_text(pages, main_text.fit_costs(pages))
