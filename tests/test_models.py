"""Model operators against direct numpy computations and brute-force pattern counts."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlens.operators import models as M
from returnlens.operators import patterns as P


def logistic_newton(x, y, iters=50):
    """Maximum-likelihood logistic fit by Newton's method (intercept first)."""
    design = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(design.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-design @ b))
        w = p * (1 - p)
        h = design.T @ (design * w[:, None])
        b = b + np.linalg.solve(h, design.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


@pytest.fixture(scope="module")
def made_up_visits(spark):
    rng = np.random.default_rng(7)
    n = 800
    age = rng.normal(50, 15, n)
    dist = rng.exponential(1.0, n)
    noise = rng.normal(0, 1, n)
    logit = -1.0 + 0.04 * (age - 50) + 0.6 * dist
    y = rng.random(n) < 1 / (1 + np.exp(-logit))
    rows = [(i, float(age[i]), float(dist[i]), float(noise[i]), bool(y[i])) for i in range(n)]
    rows.append((n, None, 1.0, 0.0, True))
    df = spark.createDataFrame(rows, "id long, age double, dist double, noise double, y boolean")
    return df, age, dist, noise, y.astype(float)


def test_correlation_screen(made_up_visits):
    df, age, dist, noise, y = made_up_visits
    got = {r.feature: r for r in M.correlation_screen(df, ["age", "dist", "noise"], "y").collect()}
    # The last made-up row has no age but counts for the other two features.
    y_all = np.append(y, 1.0)
    for name, x, yy in (("age", age, y), ("dist", np.append(dist, 1.0), y_all), ("noise", np.append(noise, 0.0), y_all)):
        assert got[name].r == pytest.approx(np.corrcoef(x, yy)[0, 1], abs=1e-9)
        assert 0 <= got[name].p_value <= 1
    assert got["age"].n == 800 and got["dist"].n == 801


def test_univariate_logistic_matches_newton(made_up_visits):
    df, age, dist, noise, y = made_up_visits
    got = {r.feature: r for r in M.univariate_logistic(df, ["age", "dist", "noise"], "y", alpha=1.0).collect()}
    b, se = logistic_newton(age, y)
    bd, sed = logistic_newton(np.append(dist, 1.0), np.append(y, 1.0))
    assert got["dist"].coef == pytest.approx(bd[1], rel=1e-6)
    assert got["dist"].std_error == pytest.approx(sed[1], rel=1e-6)
    assert got["age"].coef == pytest.approx(b[1], rel=1e-6)
    assert got["age"].std_error == pytest.approx(se[1], rel=1e-6)
    assert got["age"].p_value == pytest.approx(math.erfc(abs(b[1] / se[1]) / math.sqrt(2)), rel=1e-6)


def test_multivariable_logistic_scores(made_up_visits):
    df, age, dist, noise, y = made_up_visits
    got = {r.id: r for r in M.multivariable_logistic(df, "id", "y", ["age", "dist"]).collect()}
    b, _ = logistic_newton(np.column_stack([age, dist]), y)
    for i in (0, 17, 799):
        want = b[0] + b[1] * age[i] + b[2] * dist[i]
        assert got[i].log_odds == pytest.approx(want, rel=1e-5, abs=1e-6)
        assert got[i].probability == pytest.approx(1 / (1 + math.exp(-want)), rel=1e-5)
    assert got[800].log_odds is None


def test_principal_components(made_up_visits):
    df, age, dist, noise, y = made_up_visits
    got = M.principal_components(df, ["age", "dist", "noise"]).collect()
    data = np.column_stack([age, dist, noise])
    vals = np.sort(np.linalg.eigvalsh(np.corrcoef(data, rowvar=False)))[::-1]
    explained = {r.component: r.explained for r in got}
    assert [explained[c] for c in (1, 2, 3)] == pytest.approx(list(vals / 3))
    for c in (1, 2, 3):
        vec = np.array([r.loading for r in got if r.component == c])
        assert np.linalg.norm(vec) == pytest.approx(1.0)


def test_frequent_itemsets_equal_brute_force(spark):
    rng = random.Random(11)
    codes = ["A", "B", "C", "D", "E"]
    baskets = [sorted(set(rng.sample(codes, rng.randrange(1, 4)))) for _ in range(120)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id long, items array<string>")
    got = {r["items"]: r["count"] for r in P.frequent_itemsets(df, "items", 0.1).collect()}
    want = {}
    for size in range(1, 6):
        for combo in itertools.combinations(codes, size):
            n = sum(1 for b in baskets if set(combo) <= set(b))
            if n >= 0.1 * len(baskets):
                want["; ".join(combo)] = n
    assert got == want


def test_numeric_columns_walk_the_schema(spark):
    from returnlens.operators.describe import numeric_columns
    df = spark.createDataFrame([(1, 2.0, "a", True, None, 3)],
                               "id long, x double, s string, b boolean, ts timestamp_ntz, n int")
    assert numeric_columns(df, exclude=("id",)) == ["x", "n"]


@pytest.mark.parametrize("min_support,length", [(0.3, 3), (0.1, 3), (0.2, 4), (0.05, 2)])
def test_visit_sequences_equal_prefixspan(spark, min_support, length):
    from pyspark.ml.fpm import PrefixSpan

    rng = random.Random(21)
    rows = []
    for person in range(40):
        n_visits = 30 if person < 3 else rng.randrange(1, 6)   # three very frequent visitors
        for k in range(n_visits):
            items = rng.sample(["a", "b", "c", "d"], rng.randrange(1, 3))
            # Same instant for some visits: the encounter id orders them.
            rows.append((person, k // 2, 1000 * person + k, items))
    visits = spark.createDataFrame(rows, "person long, ts long, enc long, items array<string>")
    got = {r.pattern: r.persons for r in P.frequent_visit_sequences(
        visits, "person", ["ts", "enc"], "items", min_support, length).collect()}
    seqs = (visits.groupBy("person").agg(F.sort_array(F.collect_list(F.struct("ts", "enc", F.array_sort("items").alias("i"))))
                                         .alias("v"))
                  .select(F.transform("v", lambda x: x["i"]).alias("sequence")))
    want = {}
    for r in PrefixSpan(minSupport=min_support, maxPatternLength=length).findFrequentSequentialPatterns(seqs).collect():
        want[" > ".join(",".join(sorted(s)) for s in r.sequence)] = r.freq
    assert got == want


def test_correlation_of_perfect_and_empty_features(spark):
    rows = [(float(i), -2.0 * i, None, 1.0, float(i)) for i in range(6)]
    df = spark.createDataFrame(rows, "same double, falling double, missing double, constant double, y double")
    got = {r.feature: (r.n, r.r, r.p_value) for r in
           M.correlation_screen(df, ["same", "falling", "missing", "constant"], "y").collect()}
    assert got["missing"] == (0, None, None) and got["constant"] == (6, None, None)
    for name, sign in (("same", 1), ("falling", -1)):
        assert got[name][1] == pytest.approx(sign) and got[name][2] == pytest.approx(0, abs=1e-12)
