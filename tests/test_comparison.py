"""Models compared on unseen persons: what they learn, that no row is lost, and that no outcome reaches its own person."""

import random

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from returnlens.operators.comparison import fit_trees_on_counts, models, unseen_person_chances
from returnlens.operators.scoring import auc_and_best_accuracy


def chances(spark, rows):
    table = spark.createDataFrame(rows, "person long, visit long, back boolean, reason string, unit string, age double")
    return unseen_person_chances(table, "person", "visit", "back", "reason", ["unit"], ["age"], folds=2)


def test_unseen_person_chances(spark):
    spark.range(5).observe(Observation(), F.count(F.lit(1)).alias("n")).count()  # must not keep later models from scoring
    rng = random.Random(5)
    rows = []
    for visit in range(400):
        back = rng.random() < 0.5
        word = "wound check" if back == (rng.random() < 0.9) else "flu shot"
        rows.append((rng.randrange(80), visit, back, word if visit % 20 else None, rng.choice(["A", "B", None]), rng.choice([None, 30.0, 60.0])))
    scored = chances(spark, rows).toPandas()
    assert len(scored) == 6 * len(rows) and scored.probability.between(0, 1).all()
    person = {visit: person for person, visit, *_ in rows}
    assert scored.groupby(scored.visit.map(person)).fold.nunique().max() == 1
    auc = {key: auc_and_best_accuracy(spark.createDataFrame(part), "probability", "back").first().auc
           for key, part in scored.groupby(["feature_set", "model"])}
    assert all(value > 0.8 if features != "visit" else 0.35 < value < 0.65 for (features, _), value in auc.items())

    other = rows[0][0]
    flipped = chances(spark, [(p, v, back != (p == other), *rest) for p, v, back, *rest in rows]).toPandas()
    key = ["visit", "feature_set", "model"]
    both = scored.merge(flipped, on=key, suffixes=("", "_flipped"))
    own = both[both.visit.map(person) == other]
    assert own.probability_flipped.to_list() == pytest.approx(own.probability.to_list(), abs=1e-6)
    assert abs(both.probability - both.probability_flipped).max() > 1e-3


@pytest.mark.parametrize("size, words", [(3000, 6), (60, 1), (19, 3)])
def test_trees_on_counts_equal_trees_on_rows(spark, size, words):
    rng = random.Random(size)
    rows = []
    for _ in range(size):
        said = [w for w in range(words) if rng.random() < 0.4 / (w + 1)] or [0]
        rows.append(([f"word{w}" for w in said], float(rng.random() < 0.2 + 0.1 * len(said) + 0.3 * (1 in said))))
    table = spark.createDataFrame(rows, "_words array<string>, _label double")
    table = CountVectorizer(inputCol="_words", outputCol="_reason", binary=True).fit(table).transform(table).cache()
    trees = models(1)["trees"]
    chance = [[r[0] for r in model.transform(table).select(vector_to_array("probability")[1]).collect()]
              for model in (trees.copy({trees.featuresCol: "_reason"}).fit(table), fit_trees_on_counts(trees, table, "_reason"))]
    assert chance[1] == pytest.approx(chance[0], abs=1e-9)
    assert (len(set(chance[0])) > 4) == (size == 3000)
