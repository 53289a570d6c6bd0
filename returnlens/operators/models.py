"""Association screens and predictive models of the return outcome.

* ``correlation_screen`` - Pearson r of each numeric feature with the 0/1
  outcome and its t-test, all features in one grouped aggregation.
* ``univariate_logistic`` - one-variable logistic regressions for every
  feature at once: Newton-Raphson (IRLS) where each step is one grouped
  aggregation over the unpivoted rows; only the 2x2 systems per feature
  (a few numbers) come back to the driver between steps.
* ``multivariable_logistic`` - Spark ML RFormula + GeneralizedLinearRegression
  (binomial, logit), reference level = alphabetically first category.
* ``principal_components`` - eigenvectors of the correlation matrix, which is
  aggregated in one pass (the k x k matrix is the only thing collected).
* ``fit_boosted_trees`` - Spark ML gradient-boosted trees on one-hot encoded
  categoricals (every level kept, null as its own level).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, RFormula, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.functions.distributions import nan_to_null, normal_two_sided, t_p_value
from returnlens.sources.store import materialize


def unpivot_numeric(df: DataFrame, features: Sequence[str], outcome: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    return (df.select(F.explode(pairs).alias("p"), F.col(outcome).cast("double").alias("y"))
              .select("p.feature", "p.x", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def correlation_screen(df: DataFrame, features: Sequence[str], outcome: str, top: int = 50) -> DataFrame:
    """Correlation of each feature with the outcome; fewer than 3 complete rows or no variance give null r and p."""
    long = unpivot_numeric(df, features, outcome)
    g = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("r"),
                                    F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    ok = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    named = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    g = named.join(g, "feature", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    g = g.withColumn("r", F.when(ok, nan_to_null(F.try_divide("r", F.sqrt(F.col("vx") * F.col("vy"))))))
    unexplained = 1 - F.col("r") * F.col("r")
    t = F.when(unexplained > 0, F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, unexplained))).otherwise(F.lit(float("inf")))
    g = g.withColumn("p_value", F.when(F.col("r").isNotNull(),
                                        nan_to_null(t_p_value(t, (F.col("n") - 2).cast("double")))))
    return g.select("feature", "n", "r", "p_value").orderBy(F.asc_nulls_last("p_value"), "feature").limit(top)


def univariate_logistic(df: DataFrame, features: Sequence[str], outcome: str, max_iter: int = 25,
                        tol: float = 1e-10, alpha: float = 0.05) -> DataFrame:
    """Logistic regression of ``outcome`` on intercept + feature, for each feature.

    Each feature is centred and scaled first (the Wald test of the slope does
    not depend on the scale; the slope and its error are scaled back), which
    keeps Newton's method well conditioned. Every step is one grouped
    aggregation over the unpivoted rows, written once to the shared folder.
    Returns feature, n, coef, std_error, p_value for converged fits with
    p <= ``alpha``; separated or singular fits give no row.
    """
    spark = df.sparkSession
    long = materialize(unpivot_numeric(df, features, outcome), "logistic_inputs")
    moments = {r.feature: (r.n, r.mean, r.sd) for r in long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd")).collect()}
    usable = [f for f, (n, _, sd) in moments.items() if n and n >= 3 and sd and sd > 0]
    params = {f: (0.0, 0.0) for f in usable}
    done: dict[str, tuple | None] = {}
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("b0", T.DoubleType()),
                           T.StructField("b1", T.DoubleType()), T.StructField("mu", T.DoubleType()),
                           T.StructField("sd", T.DoubleType())])
    for _ in range(max_iter):
        active = [(f, float(b0), float(b1), float(moments[f][1]), float(moments[f][2]))
                  for f, (b0, b1) in params.items() if f not in done]
        if not active:
            break
        coef = F.broadcast(spark.createDataFrame(active, schema))
        z = (F.col("x") - F.col("mu")) / F.col("sd")
        p = 1.0 / (1.0 + F.exp(-(F.col("b0") + F.col("b1") * z)))
        w = p * (1 - p)
        stats = (long.join(coef, on="feature", how="inner")
                 .groupBy("feature").agg(F.sum(w).alias("h00"), F.sum(w * z).alias("h01"),
                                         F.sum(w * z * z).alias("h11"), F.sum(F.col("y") - p).alias("g0"),
                                         F.sum((F.col("y") - p) * z).alias("g1"))
                 .collect())
        for s in stats:
            h = np.array([[s.h00, s.h01], [s.h01, s.h11]], dtype=float)
            g = np.array([s.g0, s.g1], dtype=float)
            b0, b1 = params[s.feature]
            try:
                step = np.linalg.solve(h, g)
                cov = np.linalg.inv(h)
            except np.linalg.LinAlgError:
                done[s.feature] = None
                continue
            nb0, nb1 = b0 + step[0], b1 + step[1]
            params[s.feature] = (nb0, nb1)
            if max(abs(step[0]), abs(step[1])) < tol * (1 + max(abs(nb0), abs(nb1))) or \
                    max(abs(step[0]), abs(step[1])) < 1e-12:
                done[s.feature] = (nb1, math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan"))
    rows = []
    for f, res in done.items():
        if not res:
            continue
        b1z, sez = res
        if not math.isfinite(sez) or sez == 0:
            continue
        n, _, sd = moments[f]
        pval = normal_two_sided(b1z / sez)
        if pval <= alpha:
            rows.append((f, int(n), float(b1z / sd), float(sez / sd), float(pval)))
    out = T.StructType([T.StructField("feature", T.StringType()), T.StructField("n", T.LongType()),
                        T.StructField("coef", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
                        T.StructField("p_value", T.DoubleType())])
    return spark.createDataFrame(rows, out)


def multivariable_logistic(df: DataFrame, key: str, outcome: str, terms: Sequence[str]) -> DataFrame:
    """Fit outcome ~ terms (maximum likelihood) on complete rows; score every row.

    Rows with a null term are not fitted and get null scores. Categorical terms
    use the alphabetically first level as reference.
    """
    complete = df
    for c in [*terms, outcome]:
        complete = complete.filter(F.col(c).isNotNull())
    formula = RFormula(formula=f"label ~ {' + '.join(terms)}", featuresCol="features", labelCol="label",
                       stringIndexerOrderType="alphabetDesc")
    data = complete.withColumn("label", F.col(outcome).cast("double"))
    for c in terms:
        if isinstance(df.schema[c].dataType, T.BooleanType):
            data = data.withColumn(c, F.col(c).cast("double"))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=25, regParam=0.0,
                                      linkPredictionCol="log_odds")
    model = Pipeline(stages=[formula, glr]).fit(data)
    scored = model.transform(data).select(key, "log_odds")
    out = df.select(key).join(scored, on=key, how="left")
    return out.select(key, "log_odds", (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("probability"))


def principal_components(df: DataFrame, features: Sequence[str], k: int | None = None) -> DataFrame:
    """Components of the correlation matrix of ``features`` (complete rows only).

    One aggregation pass yields all pairwise correlations; the k x k matrix
    is decomposed on the driver. Loadings have unit length, the sign makes the
    largest-magnitude loading positive; explained = eigenvalue / number of features.
    """
    spark = df.sparkSession
    feats = list(features)
    k = k or len(feats)
    d = df.select(*[F.col(f).cast("double").alias(f) for f in feats]).dropna()
    aggs = [F.corr(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(feats) for j, b in enumerate(feats) if i < j]
    row = d.agg(*aggs).collect()[0]
    m = np.eye(len(feats))
    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            v = row[f"c_{i}_{j}"]
            m[i, j] = m[j, i] = float("nan") if v is None else v
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1][:k]
    rows = []
    for comp, idx in enumerate(order, start=1):
        vec = vecs[:, idx]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        for f, loading in zip(feats, vec):
            rows.append((comp, f, float(loading), float(vals[idx] / len(feats))))
    schema = "component int, feature string, loading double, explained double"
    return spark.createDataFrame(rows, schema)


NULL_LEVEL = "null"
MISSING_NUMBER = -1.0e12


def boosted_tree_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str, seed: int,
                          max_rounds: int, validation_col: str | None) -> Pipeline:
    """One-hot (all levels, unseen kept) + numeric columns -> gradient-boosted trees."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                        outputCols=[f"{c}__vec" for c in categorical], dropLast=False, handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}__vec" for c in categorical] + list(numeric), outputCol="features")
    extra = {"validationIndicatorCol": validation_col, "validationTol": 0.0} if validation_col else {}
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxDepth=5, stepSize=0.05, maxIter=max_rounds,
                        minInstancesPerNode=10, seed=seed, lossType="logistic", **extra)
    return Pipeline(stages=[*idx, ohe, asm, gbt])


def best_round(scores: Sequence[float], patience: int) -> tuple[int, bool]:
    """The round with the highest score so far once ``patience`` rounds brought no higher one, and whether that happened."""
    best = 0
    for at, score in enumerate(scores):
        if score > scores[best]:
            best = at
        elif at - best >= patience:
            return best + 1, True
    return best + 1, False


def staged_auc(model, rows: DataFrame, label: str, steps: int = 1024) -> list[float]:
    """AUC on ``rows`` (features, label) after each tree of a boosted-tree ``model``, from one scoring pass.

    Spark gives each row's leaf in every tree; running sums of the leaves' values are
    the scores after each tree. They are counted in ``steps`` bins of the probability.
    """
    values = [[float(v) for v in re.findall(r"Predict: (\S+)", tree.toDebugString)] for tree in model.trees]
    table = np.zeros((len(values), max(map(len, values))))
    for row, leaves, weight in zip(table, values, model.treeWeights):
        row[:len(leaves)] = np.array(leaves) * weight

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, counts = np.arange(len(table)), np.zeros((2, len(table), steps), np.int64)
        for batch in batches:
            leaves = np.stack(batch["leaves"].to_numpy()).astype(int)
            chance = 1 / (1 + np.exp(-2 * np.cumsum(table[trees, leaves], 1)))
            bins = np.minimum((chance * steps).astype(int), steps - 1)
            np.add.at(counts, (batch["label"].to_numpy().astype(int)[:, None], trees, bins), 1)
        tree, place = np.nonzero(counts.sum(0))
        yield pd.DataFrame({"tree": tree, "bin": place, "neg": counts[0, tree, place], "pos": counts[1, tree, place]})

    scored = model.copy().setLeafCol("leaves").transform(rows).select(vector_to_array("leaves").alias("leaves"), F.col(label).alias("label"))
    bins = scored.mapInPandas(count, "tree int, bin int, neg long, pos long").groupBy("tree", "bin").agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos"))
    below = Window.partitionBy("tree").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = bins.withColumn("won", F.col("pos") * (F.coalesce(F.sum("neg").over(below), F.lit(0)) + F.col("neg") / 2))
    auc = pairs.groupBy("tree").agg(F.coalesce(F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")), F.lit(0.5)).alias("auc"))
    return [r.auc for r in auc.orderBy("tree").collect()] or [0.5] * len(table)


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """``model`` with its first ``n`` trees, which is the model that ``n`` rounds give: no tree depends on later ones."""
    gateway, fitted = SparkSession.active().sparkContext._gateway, model._java_obj
    jvm, every_tree, every_weight = gateway.jvm, fitted.trees(), fitted.treeWeights()
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(jvm.double, n)
    for at in range(n):
        trees[at], weights[at] = every_tree[at], every_weight[at]
    return GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        fitted.uid(), trees, weights, fitted.numFeatures(), fitted.numClasses()))


def fit_boosted_trees(data: DataFrame, held_out: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                      label: str, seed: int, max_rounds: int = 1000, patience: int = 50):
    """Boosted trees with as many rounds as serve ``held_out`` best.

    The number of rounds is doubled until ``patience`` further rounds bring no
    higher AUC on the held-out rows; the model then keeps the best number of trees.
    All fits read the same stored features.
    """
    *steps, trees = boosted_tree_pipeline(categorical, numeric, label, seed, max_rounds, None).getStages()
    prepared = Pipeline(stages=steps).fit(data)
    train, watched = (materialize(prepared.transform(d).select("features", label), "tree_inputs") for d in (data, held_out))
    rounds = min(max_rounds, 2 * patience)
    while True:
        model = trees.copy({trees.maxIter: rounds}).fit(train)
        best, settled = best_round(staged_auc(model, watched, label), patience)
        if settled or rounds == max_rounds:
            break
        rounds = min(max_rounds, 2 * rounds)
    return PipelineModel([*prepared.stages, first_trees(model, best)])


def prepare_tree_inputs(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Null categorical -> its own level; null number -> a value below any real one."""
    d = df
    for c in categorical:
        d = d.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL)))
    for c in numeric:
        d = d.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)))
    return d


def tree_feature_names(model, data: DataFrame, categorical: Sequence[str]) -> list[str]:
    """Names of the assembled features, read from the vector's ML attribute metadata:
    'variable=level' per one-hot slot ('(unseen)' for levels not met in training,
    '(invalid)' for the encoder's own spare slot), numeric columns by name."""
    meta = model.transform(data).schema["features"].metadata["ml_attr"]
    slots = {a["idx"]: a["name"] for group in meta["attrs"].values() for a in group}
    names = []
    for i in range(meta["num_attrs"]):
        name = slots[i]
        for c in categorical:
            prefix = f"{c}__vec_"
            if name.startswith(prefix):
                level = name[len(prefix):]
                level = {"__unknown": "(unseen)", "invalidValues": "(invalid)"}.get(level, level)
                name = f"{c}={level}"
                break
        names.append(name)
    return names


def positive_probability(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn("p_return", vector_to_array(F.col(col))[1])
