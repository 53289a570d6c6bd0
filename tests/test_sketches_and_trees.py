"""Approximate sketches against exact answers, and the boosted-tree pipeline on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlens.operators import models as M
from returnlens.operators import scoring as S
from returnlens.plans import modeling, report


def test_distinct_persons_sketch_is_close_to_exact(spark, sf001):
    approx = {r.nurse_unit: r for r in report.distinct_persons_by_unit_approx(spark, sf001).collect()}
    enc = spark.read.parquet(sf001 + "/encounter.parquet")
    exact = {r.nurse_unit: r for r in enc.groupBy("nurse_unit").agg(
        F.count_distinct("person_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx) == set(exact)
    for unit, r in exact.items():
        assert approx[unit].n_rows == r.rows
        assert abs(approx[unit].n_persons - r.n) <= max(2, 0.06 * r.n)


def test_frequent_quantile_sketch_is_close_to_exact(spark, sf001):
    approx = report.frequent_visitor_approx(spark, sf001).collect()[0].q95
    exact = report.frequent_visitor_flag(spark, sf001, rule="quantile").select(F.first("threshold")).collect()[0][0]
    ranks = report.frequent_visitor_flag(spark, sf001).select("n_visits").distinct().count()
    assert abs(approx - exact) <= 1.0 or ranks <= 2


def test_boosted_trees_learn_a_known_signal(spark):
    rng = np.random.default_rng(3)
    n = 3000
    group = rng.choice(["a", "b", "c"], n)
    x = rng.normal(0, 1, n)
    logit = 2.5 * x + np.where(group == "a", 1.5, -0.5)
    y = rng.random(n) < 1 / (1 + np.exp(-logit))
    rows = [(i, str(group[i]), float(x[i]) if i % 37 else None, float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, g string, x double, label double")
    df = df.withColumn("split", F.when(F.col("id") % 4 == 0, "test").otherwise("train"))
    data = M.prepare_tree_inputs(df, ["g"], ["x"]).withColumn("is_validation", F.lit(False))
    model = M.boosted_tree_pipeline(["g"], ["x"], "label", seed=1, max_rounds=20,
                                    validation_col=None).fit(data.filter("split = 'train'"))
    scored = M.positive_probability(model.transform(data.filter("split = 'test'")))
    got = S.auc_and_best_accuracy(scored, "p_return", "label").collect()[0]
    assert got.auc > 0.85
    assert got.best_accuracy > 0.75
    names = M.tree_feature_names(model, data, ["g"])
    imp = model.stages[-1].featureImportances.toArray()
    assert len(names) == len(imp) and sum(imp) == pytest.approx(1.0)
    assert names[int(np.argmax(imp))] == "x"
    assert names[:3] == ["g=a", "g=b", "g=c"] and names[3:5] == ["g=(unseen)", "g=(invalid)"]


def test_held_out_rows_choose_the_number_of_trees(spark):
    rng = np.random.default_rng(8)
    n = 2400
    x = rng.normal(0, 1, (n, 3))
    y = rng.random(n) < 1 / (1 + np.exp(-(0.9 * x[:, 0] - 0.7 * x[:, 1] + 0.5 * x[:, 2])))
    df = spark.createDataFrame([(i, "g", *map(float, x[i]), float(y[i])) for i in range(n)],
                               "id long, g string, a double, b double, c double, label double")
    train, held_out, test = (df.filter(f"id % 3 = {k}") for k in range(3))
    model = M.fit_boosted_trees(train, held_out, ["g"], ["a", "b", "c"], "label", seed=1, max_rounds=60, patience=15)
    one = M.boosted_tree_pipeline(["g"], ["a", "b", "c"], "label", 1, 1, None).fit(train)
    auc = [S.auc_and_best_accuracy(M.positive_probability(m.transform(test)), "p_return", "label").first().auc for m in (model, one)]
    assert model.stages[-1].getNumTrees > 10
    assert auc[0] > auc[1]


def test_auc_after_each_tree(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 1, (500, 2))
    y = rng.random(500) < 1 / (1 + np.exp(-2 * x[:, 0] + x[:, 1]))
    df = spark.createDataFrame([(str(i % 3), *map(float, x[i]), float(y[i])) for i in range(500)], "g string, a double, b double, label double")
    for rounds in (1, 4):
        model = M.boosted_tree_pipeline(["g"], ["a", "b"], "label", 1, rounds, None).fit(df)
        features = model.transform(df).select("features", "label")
        exact = S.auc_and_best_accuracy(M.positive_probability(model.transform(df)), "p_return", "label").first().auc
        staged = M.staged_auc(model.stages[-1], features, "label", steps=100_000)
        assert len(staged) == rounds and staged[-1] == pytest.approx(exact, abs=1e-4)


def test_patience_ends_the_search_for_rounds():
    assert M.best_round([1, 2, 3, 2, 2, 2, 4], patience=3) == (3, True)
    assert M.best_round([1, 2, 3, 2, 2, 4, 3], patience=3) == (6, False)


def test_return_model_may_take_a_thousand_rounds(spark, monkeypatch):
    columns = {c: "a" for c in modeling.TREE_CATEGORICAL} | {c: 1.0 for c in modeling.TREE_NUMERIC}
    visits = spark.range(40).select(F.col("id").alias("encounter_id"), (F.col("id") % 2 == 0).alias("return_in_14"),
                                    *(F.lit(v).alias(c) for c, v in columns.items()))
    asked = []
    monkeypatch.setattr(modeling, "model_table", lambda tables: visits)
    monkeypatch.setattr(M, "fit_boosted_trees", lambda *given: asked.append(given[-1]))
    modeling.train_return_model(spark, "unused")
    assert asked == [1000]


def test_first_trees_equal_a_shorter_fit(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from returnlens.operators.models import first_trees
    rows = [(float(i % 17), float(i * 7 % 23), float((i % 17 > 8) ^ (i % 5 == 0))) for i in range(400)]
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(rows, "a double, b double, label double"))
    trees = GBTClassifier(maxDepth=3, stepSize=0.1, seed=4)
    cut = first_trees(trees.copy({trees.maxIter: 6}).fit(data), 2)
    short = trees.copy({trees.maxIter: 2}).fit(data)
    assert cut.getNumTrees == 2 and cut.featureImportances == short.featureImportances
    chances = [[r.probability for r in m.transform(data).select("probability").collect()] for m in (cut, short)]
    assert chances[0] == chances[1]
