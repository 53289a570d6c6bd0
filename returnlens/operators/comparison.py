"""Models and feature sets compared on persons that they never saw."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.operators.prediction import with_inputs, without_summary
from returnlens.operators.text import WORD_PATTERN
from returnlens.sources.store import materialize, output_path, write_table

MOST_WORDS = 1000  # the most frequent words of the training texts
ROWS_PER_TASK = 50_000
FEATURE_SETS = ("reason", "visit", "both")


def models(seed: int) -> dict:
    return {"logistic": LogisticRegression(labelCol="_label", regParam=0.01, maxIter=60),
            "trees": GBTClassifier(labelCol="_label", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=seed)}


def words_of(text: Column) -> Column:
    """Lower-case words of a text; a text without any has one word that says so."""
    found = F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("(none)")))


def feature_steps(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """Vectors ``_reason``, ``_visit`` and ``_both`` from ``_words`` and the columns of ``with_inputs``."""
    visit = [*(f"{c}__levels" for c in categorical), *numeric, *(f"{c}__missing" for c in numeric)]
    return Pipeline(stages=[
        CountVectorizer(inputCol="_words", outputCol="_reason", vocabSize=MOST_WORDS, binary=True),
        StringIndexer(inputCols=list(categorical), outputCols=[f"{c}__index" for c in categorical], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}__index" for c in categorical], outputCols=[f"{c}__levels" for c in categorical]),
        VectorAssembler(inputCols=visit, outputCol="_visit"), VectorAssembler(inputCols=["_reason", "_visit"], outputCol="_both")])


def fit_trees_on_counts(trees: GBTClassifier, rows: DataFrame, features: str) -> GBTClassificationModel:
    """``trees`` learned from each distinct pair of ``features`` and label once, weighted by its number of rows.

    The trees are those that all rows give, as a node still needs as many rows.
    It pays where few vectors are distinct, as with the words of short texts.
    """
    pairs = rows.groupBy(features, "_label").agg(F.count(F.lit(1)).cast("double").alias("_rows"))
    pairs = materialize(pairs, "comparison_pairs")
    distinct, total = pairs.agg(F.count(F.lit(1)), F.sum("_rows")).first()
    least = trees.getMinInstancesPerNode()
    counted = trees.copy({trees.featuresCol: features, trees.weightCol: "_rows", trees.minInstancesPerNode: 1})
    if total < 2 * least:
        counted.setMaxDepth(0)  # no two nodes could have enough rows
    else:
        counted.setMinWeightFractionPerNode((least - 0.5) / total)
    return counted.fit(pairs.coalesce(distinct // ROWS_PER_TASK + 1))


def unseen_person_chances(rows: DataFrame, person: str, key: str, label: str, text: str, categorical: Sequence[str],
                          numeric: Sequence[str], folds: int = 5, seed: int = 1, at_once: int = 6) -> DataFrame:
    """fold, ``key``, ``label``, feature_set, model and probability of each row, from models that never saw its person.

    Persons fall into ``folds`` by a seeded hash. For each fold, the word list, the
    levels and all models are learned from the other folds, which must hold rows;
    then the fold's own rows are scored and written. Null features and empty texts
    count as values of their own, so no row is dropped. ``at_once`` models are fitted
    at the same time.
    """
    spark = rows.sparkSession
    fold = F.pmod(F.xxhash64(person, F.lit(seed)), F.lit(folds)).cast("int")
    ready = with_inputs(rows.withColumns({"fold": fold, "_label": F.col(label).cast("double"), "_words": words_of(F.col(text))}),
                        categorical, numeric)
    ready = materialize(ready.select("fold", key, label, "_label", "_words", *categorical, *numeric, *(f"{c}__missing" for c in numeric)),
                        "comparison_rows")
    base = output_path(spark, "unseen_person_chances")
    sizes = {r.fold: r["count"] for r in ready.groupBy("fold").count().collect()}  # one row per fold
    for held_out in sorted(sizes):
        others = F.col("fold") != held_out
        steps = feature_steps(categorical, numeric).fit(ready.filter(others))
        inputs = materialize(steps.transform(ready).select("fold", key, label, "_label", *(f"_{f}" for f in FEATURE_SETS)), "comparison_inputs")
        # Tree fits run many short jobs: few rows need few tasks.
        train = inputs.filter(others).coalesce((sum(sizes.values()) - sizes[held_out]) // ROWS_PER_TASK + 1)
        candidates = [(features, name, model) for name, model in models(seed).items() for features in FEATURE_SETS]

        def fit(candidate):
            features, name, model = candidate
            if (features, name) == ("reason", "trees"):
                return fit_trees_on_counts(model, train, "_reason")
            return model.copy({model.featuresCol: f"_{features}"}).fit(train)

        with ThreadPoolExecutor(at_once) as pool:
            fitted = list(pool.map(inheritable_thread_target(spark)(fit), candidates))
        scored, found = inputs.filter(~others), []
        for (features, name, _), model in zip(candidates, fitted):
            if name == "logistic":
                without_summary(model)
            chance = f"_{features}_{name}"
            scored = model.transform(scored).withColumn(chance, vector_to_array("probability")[1]).drop(
                "rawPrediction", "probability", "prediction")
            found.append(F.struct(F.lit(features).alias("feature_set"), F.lit(name).alias("model"), F.col(chance).alias("probability")))
        write_table(scored.select("fold", key, label, F.inline(F.array(*found))), os.path.join(base, f"part={held_out}"))
    return spark.read.parquet(*(os.path.join(base, f"part={k}") for k in sorted(sizes)))
