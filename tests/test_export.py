"""Delimited text export and import: exact round trips and quarantine of bad lines."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import types as T

from returnlens.plans import export
from returnlens.sources.delimited import read_delimited, same_multiset, write_delimited


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("token", ["NULL", ""])
def test_round_trip_of_awkward_strings(spark, token):
    # Made-up values: commas, quotes, tabs, line breaks, blanks, empty text and non-Latin text.
    rows = [(1, 'a, "quoted" value', dt.datetime(2018, 1, 1, 8, 30)),
            (2, "line one\nline two", dt.datetime(2018, 1, 1, 8, 30, 0, 250000)),
            (3, "  leading and trailing  ", None),
            (4, "", dt.datetime(2019, 12, 31)),
            (5, None, dt.datetime(2019, 12, 31)),
            (7, "\u0001", None),
            (6, "tab\there مرحبا 你好", dt.datetime(2017, 6, 1))]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType())])
    df = spark.createDataFrame(rows, schema)
    path = write_delimited(df, os.path.join(scratch(), "t"), null_token=token)
    good, bad = read_delimited(spark, path, schema, null_token=token)
    assert bad.count() == 0
    assert same_multiset(df, good)
    back = {r.id: r.s for r in good.collect()}
    assert back[4] == "" and back[5] is None


def test_unparsable_lines_go_to_quarantine(spark):
    folder = os.path.join(scratch(), "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,2018-01-01 00:00:00\nnot-a-number,2018-01-01 00:00:00\n3,NULL\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.TimestampNTZType())])
    good, bad = read_delimited(spark, folder, schema, null_token="NULL")
    assert sorted(r.a for r in good.collect()) == [1, 3]
    assert [r[0] for r in bad.collect()] == ["not-a-number,2018-01-01 00:00:00"]


def test_writing_the_quarantine_counts_all_rows(spark):
    folder = scratch()
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("a\n1\n1\nNULL\nnot-a-number\n")  # made up: a repeated row, a null and a line that does not parse
    counts = Observation()
    good, bad = read_delimited(spark, folder, T.StructType([T.StructField("a", T.LongType())]), null_token="NULL", counts=counts)
    bad.write.parquet(os.path.join(scratch(), "quarantine"))
    assert counts.get == {"good": 3, "bad": 1}
    assert [r.a for r in good.collect()] == [1, 1, None]


def test_extract_without_rows(spark, odd_dir):
    folder = scratch()
    for name in ("encounter", "appointment", "person", "diagnosis", "street_address"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert export.extract_csv_load(spark, folder).count() == 0


def test_tables_to_csv_counts_match(spark, sf001):
    got = {r.table_name: r for r in export.tables_to_csv(spark, sf001).collect()}
    for name in ("person", "icd_dictionary"):
        n = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()
        assert got[name].rows_written == got[name].rows_read == n
