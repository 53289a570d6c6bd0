"""Export jobs: the cohort extract as NULL-token CSV read back by position, and tables to CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.operators import cohort as K
from returnlens.plans.extracts import cohort_rows
from returnlens.sources.delimited import read_delimited, same_multiset, write_delimited
from returnlens.sources.store import output_path, write_table
from returnlens.sources.tables import Tables

# The extract's fixed layout: column names by position and declared types.
EXTRACT_SCHEMA = T.StructType([
    T.StructField("dts", T.TimestampNTZType()), T.StructField("person_id", T.LongType()),
    T.StructField("encounter_id", T.LongType()), T.StructField("appointment_id", T.LongType()),
    T.StructField("active_indicator", T.IntegerType()), T.StructField("admit_age", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in
      ["ethnicity", "language", "race", "marital_status", "sex", "religion", "street", "city", "state",
       "zip_code", "country", "building", "nurse_unit", "admit_type", "encounter_type", "reason_for_visit"]],
    T.StructField("diagnosis_priority_seq", T.IntegerType()), T.StructField("icd", T.StringType()),
    T.StructField("diagnosis_type", T.StringType()), T.StructField("diagnosis_dsc", T.StringType())])

NULL_TOKEN = "NULL"


def extract_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cohort extract as CSV (NULL token, header) and read it back with its fixed schema.

    Unparsable lines go to a quarantine table with their raw text; the counts
    of written, read and quarantined rows must add up. Rows are counted while
    the files are written and while the quarantine is, not in passes of their own.
    """
    rows = cohort_rows(Tables(spark, tables_dir)).select(*K.EXTRACT_COLUMNS)
    base = output_path(spark, "extract_csv")
    snapshot = spark.read.parquet(write_table(rows, os.path.join(base, "extract")))
    sent, parsed = Observation(), Observation()
    snapshot = snapshot.observe(sent, F.count(F.lit(1)).alias("rows"))
    path = write_delimited(snapshot, os.path.join(base, "csv"), null_token=NULL_TOKEN)
    good, bad = read_delimited(spark, path, EXTRACT_SCHEMA, null_token=NULL_TOKEN, counts=parsed)
    write_table(bad, os.path.join(base, "quarantine"))
    written, read, rejected = sent.get["rows"], parsed.get["good"], parsed.get["bad"]
    if written != read + rejected:
        raise RuntimeError(f"extract round trip lost rows: wrote {written}, read {read}, quarantined {rejected}")
    return good


def tables_to_csv(spark: SparkSession, tables_dir: str, names=("person", "icd_dictionary")) -> DataFrame:
    """Write each table as a folder of CSV files, read it back and compare as a multiset."""
    t = Tables(spark, tables_dir)
    base = output_path(spark, "tables_csv")
    out = []
    for name in names:
        src = t[name]
        path = write_delimited(src, os.path.join(base, name))
        back, _ = read_delimited(spark, path, src.schema, quarantine=False)
        written, read = src.count(), back.count()
        if not same_multiset(src, back):
            raise RuntimeError(f"{name}: rows read back differ from the source")
        out.append((name, written, read))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint")
