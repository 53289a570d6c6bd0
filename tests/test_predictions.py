"""Odds ratios against a direct fit, rates by level without the row's own outcome, ranked groups, and the prediction jobs."""

import os

import numpy as np
import pytest

from returnlens.operators.odds import odds_ratios


def test_odds_ratios_equal_direct_fit(spark):
    rng = np.random.default_rng(4)
    n = 900
    age, group, flag = rng.integers(1, 90, n), rng.choice(list("abc"), n), rng.random(n) < 0.4
    y = rng.random(n) < 1 / (1 + np.exp(2 - age / 60 - 0.8 * (group == "c") + 0.5 * flag))
    rows = [(bool(v), int(a), str(g), bool(f)) for v, a, g, f in zip(y, age, group, flag)]
    rows += [(True, 5, "all", True)] * 4 + [(True, None, "a", True), (False, 7, None, False)]  # one outcome only; nulls
    found = {(r.term, r.level): r for r in odds_ratios(spark.createDataFrame(rows, "y boolean, age int, g string, f boolean"), "y", ["age"], ["g", "f"]).collect()}
    x = np.stack([np.ones(n), age, group == "b", group == "c", flag], 1).astype(float)
    beta = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x.T * (p * (1 - p))) @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    names = [("intercept", None), ("age", None), ("g", "b"), ("g", "c"), ("f", "true")]
    assert set(found) == {*names, ("g", "all")}
    for k, name in enumerate(names):
        assert found[name].coef == pytest.approx(beta[k], abs=1e-7)
        assert found[name].std_error == pytest.approx(np.sqrt(np.linalg.inv(information)[k, k]), rel=1e-5)
        assert found[name].odds_ratio == pytest.approx(np.exp(beta[k]))
    assert (found["g", "all"].n, found["g", "all"].coef) == (4, None)
    assert found["intercept", None].n == n + 4 and found["g", "c"].n == (group == "c").sum()
