"""Chi-square statistics, p values and the code screen against hand computation."""

import math

import pytest
from pyspark.sql import functions as F

from returnlens.functions.distributions import chi2_upper, normal_two_sided
from returnlens.operators import association as A


def test_p_values_of_known_quantiles():
    assert chi2_upper(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-8)
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-9)


def _rows(table):
    out = []
    for level, (no, yes) in table.items():
        out += [(level, False)] * no + [(level, True)] * yes
    return out


def pearson(table, yates):
    n = sum(a + b for a, b in table.values())
    cols = [sum(v[0] for v in table.values()), sum(v[1] for v in table.values())]
    stat = 0.0
    for no, yes in table.values():
        for j, o in enumerate((no, yes)):
            e = (no + yes) * cols[j] / n
            d = abs(o - e)
            if yates:
                d -= min(0.5, d)
            stat += d * d / e
    return stat


def test_two_by_two_uses_continuity_correction(spark):
    table = {"a": (30, 10), "b": (20, 25)}
    df = spark.createDataFrame(_rows(table) + [(None, True)], "v string, y boolean")
    got = A.chi_square(df, ["v"], "y").collect()
    assert len(got) == 4
    assert got[0].statistic == pytest.approx(pearson(table, yates=True))
    assert got[0].df == 1
    assert got[0].p_value == pytest.approx(math.erfc(math.sqrt(got[0].statistic / 2)))


def test_larger_table_contributions_sum_to_100(spark):
    table = {"a": (30, 10), "b": (20, 25), "c": (5, 9)}
    df = spark.createDataFrame(_rows(table), "v string, y boolean")
    got = A.chi_square(df, ["v"], "y")
    stat = got.select(F.first("statistic")).collect()[0][0]
    assert stat == pytest.approx(pearson(table, yates=False))
    assert got.agg(F.sum("contribution_pct")).collect()[0][0] == pytest.approx(100.0)
    cell = got.filter((F.col("level") == "a") & F.col("outcome")).collect()[0]
    e = 40 * 44 / 99
    assert cell.residual == pytest.approx((10 - e) / math.sqrt(e))


def test_single_level_variable_gives_no_rows(spark):
    df = spark.createDataFrame([("a", True), ("a", False)], "v string, y boolean")
    assert A.chi_square(df, ["v"], "y").count() == 0


def test_code_screen_matches_two_by_two(spark):
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(60)], "encounter_id long, return_in_14 boolean")
    codes = spark.createDataFrame([(i, "X1") for i in range(0, 60, 2)] + [(i, "Y2") for i in range(0, 60, 5)]
                                  + [(0, "X1")], "encounter_id long, icd_code string")
    dic = spark.createDataFrame([("X1", "x one")], "code string, short_desc string")
    got = {r.icd_code: r for r in A.code_screen(codes, labels, dic).collect()}
    with_x = {i for i in range(0, 60, 2)}
    a = sum(1 for i in with_x if i % 3 == 0)
    b = len(with_x) - a
    c = 20 - a
    d = 40 - b
    assert (got["X1"].returns, got["X1"].non_returns) == (a, b)
    assert got["X1"].statistic == pytest.approx(pearson({"x": (b, a), "o": (d, c)}, yates=True))
    assert got["X1"].short_desc == "x one" and got["Y2"].short_desc is None
    assert sorted(r.rank for r in got.values()) == [1, 2]


def test_priority_code_ranking_against_brute_force(spark, sf001):
    from returnlens.plans import clean, report, visits

    labels = {r.encounter_id: r.return_in_14 for r in visits.return_label(spark, sf001).collect()}
    codes = {r.encounter_id: r.icd_code for r in clean.priority_code(spark, sf001).collect()}
    n_ret = sum(labels.values())
    n_non = len(labels) - n_ret
    counts = {}
    for enc, ret in labels.items():
        if enc in codes:
            c = counts.setdefault(codes[enc], [0, 0])
            c[0 if ret else 1] += 1
    stats = {}
    for code, (a, b) in counts.items():
        table = {"with": (b, a), "without": (n_non - b, n_ret - a)}
        if min(a + b, n_ret + n_non - a - b) > 0 and n_ret > 0 and n_non > 0:
            stats[code] = pearson(table, yates=True)
    want = sorted(stats, key=lambda c: (-stats[c], c))[:50]
    got = report.priority_code_ranking(spark, sf001).collect()
    assert [r.icd_code for r in sorted(got, key=lambda r: r.rank)] == want
    for r in got:
        assert (r.returns, r.non_returns) == tuple(counts[r.icd_code])
        assert r.statistic == pytest.approx(stats[r.icd_code])
    ratios = [r.ratio for r in sorted(got, key=lambda r: r.ratio_rank)]
    assert [x for x in ratios if x is not None] == sorted([x for x in ratios if x is not None], reverse=True)
