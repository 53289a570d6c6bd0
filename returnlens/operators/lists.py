"""Per-visit collapse of diagnoses: ordered code lists, distinct lists, priority code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.operators.joins import lookup

LIST_SEP = "; "
_NULL_LAST = 2 ** 62


def _joined_or_null(arr):
    return F.when(F.size(arr) > 0, F.array_join(arr, LIST_SEP))


def code_lists(clean_codes: DataFrame, reasons: DataFrame) -> DataFrame:
    """icd_all / icd_block_all ordered by priority (descending, null last, then code),
    dsc_all distinct sorted descriptions, reason_all distinct sorted reasons.

    ``clean_codes`` holds diagnoses (with diagnosis_dsc; exact copies allowed);
    ``reasons`` holds (encounter_id, reason). Both feed one grouped
    aggregation per visit: codes are collected as a set of structs that carry
    the diagnosis id, so copies collapse while distinct diagnoses with equal
    codes are all kept. A visit present in only one input still gets a row.
    """
    seq_key = F.coalesce(-F.col("priority_seq").cast("long"), F.lit(_NULL_LAST))
    item = F.struct(seq_key.alias("k"), F.col("icd_code").alias("code"), F.col("icd_block").alias("block"),
                    F.col("diagnosis_id").alias("id"))
    none = F.lit(None).cast("string")
    rows = (clean_codes.select("encounter_id", item.alias("item"), F.col("diagnosis_dsc").alias("dsc"),
                               none.alias("reason"))
            .unionByName(reasons.filter(F.col("reason").isNotNull())
                                .select("encounter_id", F.lit(None).cast(item_type(clean_codes)).alias("item"),
                                        none.alias("dsc"), F.col("reason").cast("string").alias("reason"))))
    g = rows.groupBy("encounter_id").agg(F.sort_array(F.collect_set("item")).alias("items"),
                                         F.sort_array(F.collect_set("dsc")).alias("dscs"),
                                         F.sort_array(F.collect_set("reason")).alias("rs"))
    return g.select("encounter_id",
                    _joined_or_null(F.transform("items", lambda x: x["code"])).alias("icd_all"),
                    _joined_or_null(F.transform("items", lambda x: x["block"])).alias("icd_block_all"),
                    _joined_or_null(F.col("dscs")).alias("dsc_all"),
                    _joined_or_null(F.col("rs")).alias("reason_all"))


def item_type(clean_codes: DataFrame) -> str:
    """DDL type of the per-diagnosis struct collected by ``code_lists``."""
    t = clean_codes.schema
    return (f"struct<k:bigint,code:{t['icd_code'].dataType.simpleString()},"
            f"block:{t['icd_block'].dataType.simpleString()},id:{t['diagnosis_id'].dataType.simpleString()}>")


def priority_codes(clean_codes: DataFrame, icd_dictionary: DataFrame) -> DataFrame:
    """The first-priority code per visit (smallest sequence, null last; then code, then id)
    with its dictionary chapter ('Missing' when absent) and short description."""
    seq_key = F.coalesce(F.col("priority_seq").cast("long"), F.lit(_NULL_LAST))
    best = F.min(F.struct(seq_key.alias("k"), F.col("icd_code").alias("icd_code"),
                          F.col("diagnosis_id").alias("id"), F.col("icd_block").alias("icd_block")))
    p = (clean_codes.groupBy("encounter_id").agg(best.alias("b"))
         .select("encounter_id", "b.icd_code", "b.icd_block"))
    dic = lookup(icd_dictionary.select(F.col("code").alias("icd_code"), "short_desc", "chapter"))
    return (p.join(dic, on="icd_code", how="left")
             .select("encounter_id", "icd_code", "icd_block", "short_desc",
                     F.coalesce(F.col("chapter"), F.lit("Missing")).alias("chapter_level")))
