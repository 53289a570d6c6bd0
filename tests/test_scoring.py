"""Exact AUC, best accuracy and the balanced split against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from returnlens.operators import scoring as S


def brute_auc_acc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    auc = pairs / (len(pos) * len(neg))
    cuts = sorted({s for s, _ in rows}) + [float("inf")]
    acc = max(sum(1 for s, y in rows if (s >= c) == y) for c in cuts) / len(rows)
    return auc, acc


@pytest.mark.parametrize("n_values", [3, 40, 5000])
def test_auc_and_accuracy_with_ties(spark, n_values):
    rng = random.Random(n_values)
    rows = [(float(rng.randrange(n_values)), rng.random() < 0.3) for _ in range(1500)]
    df = spark.createDataFrame(rows + [(None, True)], "s double, y boolean")
    got = S.auc_and_best_accuracy(df, "s", "y").collect()[0]
    auc, acc = brute_auc_acc(rows)
    assert got.n == 1500
    assert got.auc == pytest.approx(auc)
    assert got.best_accuracy == pytest.approx(acc)


def test_balanced_split(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(i, rng.random() < 0.2) for i in range(3000)], "id long, y boolean")
    out = S.balanced_split(df, "id", "y", seed=123, fraction=0.7)
    assert out.count() == 3000
    n_pos = df.filter("y").count()
    train = out.filter(F.col("split") == "train")
    assert train.filter("y").count() == int(n_pos * 0.7)
    assert train.filter("not y").count() == int(n_pos * 0.7)
    again = S.balanced_split(df.repartition(5), "id", "y", seed=123, fraction=0.7)
    assert out.exceptAll(again).count() == 0
