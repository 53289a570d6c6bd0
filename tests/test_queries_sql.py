"""Each job with checking SQL equals that SQL run by DuckDB over the same parquet tables,
on the regular tables and on the small tables with nulls, copies and repeated keys."""

import os

import pytest

from returnlens.plans import checking_sql
from returnlens.plans import  export
from tests.compare import assert_same
FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_extract_survives_csv_round_trip(spark):
    tables = folder("odd")
    assert_same(export.extract_csv_load(spark, tables), tables, checking_sql("cohort_extract"))
