"""Every report table for both return outcomes in one run.

The labelled visits are built and stored once, with geography, distances and
look-back features. All tables are then computed from them, first for a return
anywhere, then for a return to the target units.
"""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.operators import prediction as P
from returnlens.operators import returns as R
from returnlens.operators.scoring import balanced_split
from returnlens.plans import extracts, modeling, report
from returnlens.plans.clean import clean_home_addresses, code_lists, priority_codes
from returnlens.plans.features import labelled_visits
from returnlens.sources.store import materialize, output_path, write_table
from returnlens.sources.tables import Tables

OUTCOMES = {"any": "returned_anywhere", "target": "return_in_14_sdc"}
# Report tables with their key columns.
REPORT_TABLES = {
    "descriptive_table": (partial(report.descriptive_table, numeric=(
        "median_income_2018", "median_home_value_2018", "days_to_return", "dist_sdc", "dist_return"),
        categorical=("rucc_2013", "po_box", "building")), ["variable", "level", "grp"]),
    "chisq_demographics": (report.chisq_demographics, ["variable", "level", "outcome"]),
    "chisq_code_screen": (report.chisq_code_screen, ["rank"]),
    "chisq_code_chapter": (report.chisq_code_chapter, ["level", "outcome"]),
    "chisq_frequent_visitor": (report.chisq_frequent_visitor, ["frequent", "outcome"]),
    "univariate_logistic_screen": (modeling.univariate_logistic_screen, ["feature"]),
    "priority_code_return_rate": (report.priority_code_return_rate, []),
    "visit_age_linear_fit": (report.visit_age_linear_fit, ["any_return"]),
    "visits_returns_fit": (report.visits_returns_fit, []),
    "group_difference_tests": (report.group_difference_tests, ["grouping", "variable"]),
}
MODEL_CATEGORICAL = ["sex", "race", "language", "marital_status", "religion_binary", "tribal_affil", "nurse_unit"]
MODEL_NUMERIC = ["age", "median_income_2018", "rucc_2013", "dist_sdc", "days_since_last", "visits_prior_365"]


def report_visits(t: Tables) -> DataFrame:
    """One stored row per labelled visit with everything that the report tables need."""
    gaps = R.days_since_last(t["encounter"]).select("encounter_id", "days_since_last", "visits_prior_365")
    boxes = clean_home_addresses(t).select("person_id", "po_box")
    visits = labelled_visits(t, codes=False).join(gaps, "encounter_id", "left").join(boxes, "person_id", "left")
    return materialize(visits.withColumnRenamed("admit_age", "age").withColumnRenamed("return_in_14", "returned_anywhere"), "report_visits")


def long_form(table: DataFrame, keys: list[str], outcome: str, name: str) -> DataFrame:
    """One row per row and non-key column of a report table, with its number or text."""
    def measure(field: T.StructField):
        number = isinstance(field.dataType, T.NumericType)
        empty = F.lit(None)
        return F.struct(F.lit(field.name).alias("measure"), (F.col(field.name) if number else empty).cast("double").alias("value"),
                        (empty if number else F.col(field.name)).cast("string").alias("text"))

    items = [(F.col(keys[k]) if k < len(keys) else F.lit(None)).cast("string").alias(f"item{k + 1}") for k in range(3)]
    measures = F.explode(F.array(*(measure(f) for f in table.schema.fields if f.name not in keys))).alias("m")
    return table.select(F.lit(outcome).alias("outcome"), F.lit(name).alias("report_table"), *items, measures).select(
        "outcome", "report_table", "item1", "item2", "item3", "m.*")


def return_model_quality(visits: DataFrame) -> DataFrame:
    """Fit a return model on a balanced sample of ``visits``; its quality on that sample and on all other visits."""
    split = balanced_split(visits.select("encounter_id", "return_in_14"), "encounter_id", "return_in_14").select("encounter_id", "split")
    rows = P.with_inputs(visits.join(split, "encounter_id"), MODEL_CATEGORICAL, MODEL_NUMERIC)
    rows = materialize(rows.select("split", "return_in_14", *MODEL_CATEGORICAL, *MODEL_NUMERIC, *(f"{c}__missing" for c in MODEL_NUMERIC)),
                       "report_model_rows")
    train = rows.filter("split = 'train'")
    if train.select("return_in_14").distinct().count() < 2:
        return rows.sparkSession.createDataFrame([], "split string, n bigint, auc double, best_accuracy double")
    scored = P.chances(P.fit_chances(train, MODEL_CATEGORICAL, MODEL_NUMERIC, "return_in_14"), rows)
    return reduce(DataFrame.unionByName, (P.quality(scored.filter(F.col("split") == s), "return_in_14", s) for s in ("train", "test")))


def descriptive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report tables for both outcomes in long form: outcome, report_table, item1 to item3, measure, value, text.

    Every table is also written under its own name, as is the quality of a return
    model fitted for each outcome.
    """
    t = Tables.of(spark, tables_dir)
    base = output_path(spark, "descriptive_report")

    def stored(table: DataFrame, outcome: str, name: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(write_table(table, os.path.join(base, outcome, name)))

    visits = report_visits(t)
    codes = {"priority_codes": materialize(priority_codes(t), "priority_codes", grows=True),
             "code_lists": materialize(code_lists(t), "code_lists", grows=True)}
    parts = [long_form(stored(extracts.complete_case_counts(spark, t.base), "none", "complete_case_counts"), ["column_set"],
                       "none", "complete_case_counts")]
    for outcome, column in OUTCOMES.items():
        known = Tables(spark, t.base)
        rows = visits.withColumn("return_in_14", F.col(column))
        for name, result in {**codes, **dict.fromkeys(("labels", "labelled_persons", "numeric_features"), rows)}.items():
            known.put(name, result)
        for name, (job, keys) in REPORT_TABLES.items():
            parts.append(long_form(stored(job(spark, known), outcome, name), keys, outcome, name))
        stored(return_model_quality(rows), outcome, "return_model_quality")
    return reduce(DataFrame.unionByName, parts)
