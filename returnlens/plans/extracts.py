"""Extract jobs: the visit-by-diagnosis cohort and the no-show appointment extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.nulls import safe_divide
from returnlens.operators import cohort as K
from returnlens.sources.store import output_path, write_table
from returnlens.sources.tables import Tables

TRAIN_START, TRAIN_END = "2016-01-01 00:00:00", "2018-12-31 00:00:00"
VALIDATION_START, VALIDATION_END = "2019-01-01 00:00:00", "2019-12-31 00:00:00"


def cohort_rows(t: Tables) -> DataFrame:
    return K.cohort_extract(t["encounter"], t["appointment"], t["person"], t["diagnosis"],
                            t["street_address"])


def cohort_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit-by-diagnosis extract, written sorted by person, time and encounter, read back."""
    rows = cohort_rows(Tables(spark, tables_dir)).orderBy("person_id", "dts", "encounter_id")
    path = write_table(rows, output_path(spark, "cohort_extract"))
    return spark.read.parquet(path).select(*K.EXTRACT_COLUMNS)


def noshow_rows(t: Tables, start: str, end: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    return K.noshow_extract(t["appointment"], t["sched_resource"], t["person"], t["encounter_plan"],
                            start, end, as_of).select(*K.NOSHOW_COLUMNS)


def noshow_extract_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-side appointments of 2016-2018 for no-show modelling."""
    return noshow_rows(Tables(spark, tables_dir), TRAIN_START, TRAIN_END)


def noshow_extract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-side appointments of 2019 (validation year)."""
    return noshow_rows(Tables(spark, tables_dir), VALIDATION_START, VALIDATION_END)


def _no_show_share(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col("appt_status") == "NO SHOW").alias("no_shows"))
    return g.select(*keys, "n", "no_shows", safe_divide(F.col("no_shows"), F.col("n")).alias("rate"))


def noshow_rate_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-show share per day of the week over the training years."""
    x = noshow_extract_train(spark, tables_dir)
    once = x.select("schedule_appointment_id", "admit_day_of_week", "appt_status").dropDuplicates(
        ["schedule_appointment_id"])
    return _no_show_share(once, ["admit_day_of_week"])


def noshow_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-show share per hour of day over the training years."""
    x = noshow_extract_train(spark, tables_dir)
    once = x.select("schedule_appointment_id", "admit_hour", "appt_status").dropDuplicates(
        ["schedule_appointment_id", "admit_hour", "appt_status"])
    return _no_show_share(once, ["admit_hour"])


def noshow_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-show share per department and financial class over the training years."""
    x = noshow_extract_train(spark, tables_dir)
    once = x.select("schedule_appointment_id", "dept", "financial_class", "appt_status").dropDuplicates(
        ["schedule_appointment_id", "dept", "financial_class"])
    return _no_show_share(once, ["dept", "financial_class"])


def complete_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows and rows complete in the demographic, address and full column sets."""
    x = cohort_rows(Tables(spark, tables_dir))
    sets = {
        "demographics": ["admit_age", "language", "race", "marital_status", "sex", "religion"],
        "address": ["street", "city", "state", "zip_code", "country"],
        "all": K.EXTRACT_COLUMNS,
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, cols in enumerate(sets.values()):
        complete = None
        for c in cols:
            t = F.col(c).isNotNull()
            complete = t if complete is None else complete & t
        aggs.append(F.count_if(complete).alias(f"c{i}"))
    wide = x.agg(*aggs)
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(sets))
    long = wide.selectExpr("rows", f"stack({len(sets)}, {stack}) AS (column_set, complete)")
    return long.select("column_set", "rows", "complete",
                       F.round(safe_divide(F.col("complete") * 100, F.col("rows")), 2).alias("pct"))


def patient_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct visits and the largest rows-per-visit count of each person in the extract."""
    x = cohort_rows(Tables(spark, tables_dir))
    per_visit = x.groupBy("person_id", "encounter_id", "dts").agg(F.count(F.lit(1)).alias("n"))
    return per_visit.groupBy("person_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("visits"),
                                              F.max("n").alias("max_rows_per_visit"))
