"""Exact duplicates found by comparing chunk recipes instead of whole texts.

Every text is cut at places that its own content determines. Distinct chunks
get an identifier that is verified against the chunk's characters, and a text
becomes the ordered list of its chunks' identifiers, its recipe. Two texts are
equal exactly when their recipes are. Each distinct chunk crosses the network
once; afterwards only recipes move, however long the documents are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.rows import free_name, with_row_key
from returnlens.sources.store import materialize

# A chunk ends at the first line end after 256 characters, or after 4096 characters without one.
CHUNK_PATTERN = r"(?s).{256,4095}?\n|.{1,4096}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def _shared_fingerprints(chunks: DataFrame) -> DataFrame:
    """Names for chunks whose fingerprint also belongs to another chunk text: print, chunk, variant."""
    texts_per_print = chunks.groupBy("print", "chunk").agg(F.lit(1).alias("one")).groupBy("print").count()
    shared = materialize(texts_per_print.filter("count > 1").select("print"), "shared_fingerprints")
    variants = chunks.join(shared, "print", "left_semi").distinct()
    order = Window.partitionBy("print").orderBy("chunk")
    return materialize(variants.withColumn("variant", F.row_number().over(order)), "chunk_variants")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their characters are; a null text counts as empty.
    Of equal texts the row with the largest id stays (null ids rank lowest); of
    rows that repeat both id and text exactly one stays. ``fingerprint`` maps a
    chunk to a number; a weak one costs time, never correctness.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = source.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
    variants = _shared_fingerprints(chunks.select(fingerprint(F.col("chunk")).alias("print"), "chunk"))

    parts = (source.withColumn("row", F.monotonically_increasing_id())
             .select("row", "id", F.sha2("text", 256).alias("text_sha256"),
                     F.posexplode_outer(_chunks(F.col("text"))).alias("pos", "chunk"))
             .withColumn("print", fingerprint(F.col("chunk")))
             .join(variants, ["print", "chunk"], "left"))
    part = F.when(F.col("pos").isNotNull(),
                  F.struct("pos", "print", F.coalesce("variant", F.lit(0)).alias("variant")))
    recipes = materialize(
        parts.groupBy("row", "id", "text_sha256").agg(F.sort_array(F.collect_list(part)).alias("recipe")), "recipes")

    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every distinct text, the one with the largest id; all columns stay."""
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    ranked = keyed.select(F.struct(F.col(id_col), F.col(key).alias("key")).alias("id"), F.col(text_col).alias("text"))
    kept = exact_duplicates(ranked, "id", "text").filter("kept").select(F.col("id.key").alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)
