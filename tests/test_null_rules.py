"""Null and evaluation rules the jobs depend on, checked on literal rows."""

import datetime as dt

from pyspark.sql import functions as F

from returnlens.functions.nulls import concat_blank, in_set, pad_zeros, safe_divide
from returnlens.functions.timeparts import between_inclusive, micros_between, year_boundaries
from returnlens.operators.returns import round_days_half_up


def test_membership_is_never_unknown(spark):
    df = spark.createDataFrame([("a",), (None,), ("z",)], "x string")
    got = [r[0] for r in df.select(in_set(F.col("x"), ["a", "b"])).collect()]
    assert got == [True, False, False]
    got = [r[0] for r in df.select(in_set(F.col("x"), ["a"], null_matches=True)).collect()]
    assert got == [True, True, False]


def test_concat_keeps_separator_for_missing_parts(spark):
    # Made-up address parts.
    df = spark.createDataFrame([("1 MAIN", None), (None, "APT 2"), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(concat_blank(F.col("a"), F.col("b"))).collect()]
    assert got == ["1 MAIN ", " APT 2", " "]


def test_division_by_zero_or_null_gives_null(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, None)], "a int, b int")
    got = [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"))).collect()]
    assert got == [0.5, None, None]


def test_padding_never_cuts(spark):
    df = spark.createDataFrame([("7",), ("123",), ("12345",), (None,)], "x string")
    got = [r[0] for r in df.select(pad_zeros(F.col("x"), 3)).collect()]
    assert got == ["007", "123", "12345", None]


def test_upper_bound_is_midnight_of_last_day(spark):
    rows = [(dt.datetime(2019, 12, 31, 0, 0),), (dt.datetime(2019, 12, 31, 0, 0, 1),), (dt.datetime(2017, 1, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(between_inclusive(F.col("ts"), "2017-01-01 00:00:00",
                                                     "2019-12-31 00:00:00")).collect()]
    assert got == [True, False, True]


def test_age_counts_year_boundaries(spark):
    rows = [(dt.datetime(1990, 12, 31), dt.datetime(1991, 1, 1)), (None, dt.datetime(2000, 5, 5))]
    df = spark.createDataFrame(rows, "b timestamp_ntz, v timestamp_ntz")
    assert [r[0] for r in df.select(year_boundaries(F.col("b"), F.col("v"))).collect()] == [1, None]


def test_gap_rounding_is_half_up_on_exact_microseconds(spark):
    day = 86_400_000_000
    gaps = [day * 3 // 20, day // 20, 14 * day, 14 * day + 1_000_000]
    df = spark.createDataFrame([(g,) for g in gaps], "g long")
    got = [r[0] for r in df.select(round_days_half_up(F.col("g"))).collect()]
    assert got == [0.2, 0.1, 14.0, 14.0]


def test_gap_ignores_session_time_zone(spark):
    rows = [(dt.datetime(2019, 3, 10, 1, 0), dt.datetime(2019, 3, 10, 4, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        got = df.select(micros_between(F.col("a"), F.col("b"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 3 * 3600 * 1_000_000


def test_double_array_literal_is_exact(spark):
    from returnlens.functions.literals import double_array
    values = [0.1, 1 / 3, -2.5e-300, 1e300, float("inf"), 0.0]
    got = spark.range(1).select(double_array(values).alias("a")).collect()[0].a
    assert got == values
    assert spark.range(1).select(double_array([]).alias("a")).collect()[0].a == []
