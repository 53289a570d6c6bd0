"""Tests between two groups and rules for an outcome, against direct computation on made-up rows."""

import itertools
import random

import numpy as np
import pytest

from returnlens.operators.association import chi_square_summary, two_group_variance
from returnlens.operators.describe import visits_on_returns
from returnlens.operators.patterns import least_count, outcome_rules


def test_two_group_variance_equals_direct_sums(spark):
    rng = np.random.default_rng(1)
    rows = [(bool(g), float(x), 5.0, None, float(g)) for g, x in zip(rng.integers(0, 2, 80), rng.normal(3, 2, 80))]
    rows += [(True, None, 5.0, None, None), (None, 9.0, 5.0, None, None)]
    df = spark.createDataFrame(rows, "g boolean, x double, same double, missing double, fixed double")
    got = {r.variable: r for r in two_group_variance(df, ["x", "same", "missing", "fixed"], "g").collect()}
    a, b = (np.array([r[1] for r in rows if r[0] is g and r[1] is not None]) for g in (True, False))
    both = np.concatenate([a, b])
    between = sum(len(p) * (p.mean() - both.mean()) ** 2 for p in (a, b))
    within = sum(((p - p.mean()) ** 2).sum() for p in (a, b))
    assert got["x"].statistic == pytest.approx(between / (within / 78)) and (got["x"].n, got["x"].df) == (80, 78)
    assert (got["same"].n, got["same"].statistic, got["same"].df, got["same"].p_value) == (81, None, None, None)
    assert (got["missing"].n, got["missing"].p_value) == (0, None)
    assert got["fixed"].p_value is None  # no group varies within itself


def test_p_value_of_known_variance_ratio(spark):
    # Groups (1, 2, 3) and (4, 5, 6): F = 13.5 with 1 and 4 degrees of freedom, upper tail 0.021312.
    df = spark.createDataFrame([(k > 3, float(k)) for k in range(1, 7)], "g boolean, x double")
    row = two_group_variance(df, ["x"], "g").first()
    assert row.statistic == pytest.approx(13.5) and row.p_value == pytest.approx(0.021312, abs=1e-6)


def test_chi_square_summary_of_one_outcome_or_level_is_null(spark):
    df = spark.createDataFrame([("a", "z", True), ("b", "z", True), ("b", None, True)], "v string, w string, g boolean")
    assert {tuple(r) for r in chi_square_summary(df, ["v", "w"], "g").collect()} == {("v", 3, None, None, None), ("w", 2, None, None, None)}


def test_line_of_visits_against_returns(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (5, 2)], "visits long, returns long")
    assert tuple(visits_on_returns(df).first()) == pytest.approx((4, 1.727273, 1.454545, 0.937662), abs=1e-6)
    assert tuple(visits_on_returns(df.filter("returns = 0")).first()) == (2, None, None, None)
    assert tuple(visits_on_returns(df.limit(0)).first()) == (0, None, None, None)


def test_rules_equal_count_of_all_sets(spark):
    rng = random.Random(2)
    rows = [([c for c in "ABCDEF" if rng.random() < p] or None, rng.random() < 0.3) for p in (0.2, 0.5, 0.8) for _ in range(60)]
    rows += [(["G", "G"], False)] * 20
    got = {r["items"]: r for r in outcome_rules(spark.createDataFrame(rows, "items array<string>, hit boolean"), "items", "hit", 0.05).collect()}
    share, expected = sum(hit for _, hit in rows) / len(rows), {}
    for size in range(1, 8):
        for items in itertools.combinations("ABCDEFG", size):
            having = [hit for basket, hit in rows if set(items) <= set(basket or [])]
            if len(having) >= 0.05 * len(rows):
                expected["; ".join(items)] = (size, len(having), sum(having), len(having) / len(rows), sum(having) / len(having),
                                              sum(having) / len(having) / share)
    assert got.keys() == expected.keys() and len(expected) > 20
    for name, row in expected.items():
        assert tuple(got[name])[1:] == pytest.approx(row)
    assert got["G"].returns == 0


def test_least_count_is_exact():
    assert (least_count(0.07, 100), least_count(0.01, 701), least_count(0.7, 90)) == (7, 8, 63)
