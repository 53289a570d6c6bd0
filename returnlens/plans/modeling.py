"""Modelling jobs: feature tables, screens, logistic and boosted-tree models, PCA, topics, patterns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import clean as C
from returnlens.operators import describe as D
from returnlens.operators import models as M
from returnlens.operators import patterns as P
from returnlens.operators import returns as R
from returnlens.operators import scoring as S
from returnlens.operators import text as X
from returnlens.operators import topics as TP
from returnlens.plans.features import POST_VISIT_COLUMNS, labelled_visits, leakage_safe
from returnlens.plans.report import labelled_persons
from returnlens.sources.store import materialize, output_path, write_table
from returnlens.sources.tables import Tables

NUMERIC_FEATURES = ["age", "median_income_2018", "median_home_value_2018", "rucc_2013", "dist_sdc",
                    "days_since_last", "visits_prior_365"]
PCA_FEATURES = ["admit_age", "median_income_2018", "median_home_value_2018", "rucc_2013", "dist_sdc"]
TREE_CATEGORICAL = ["language", "race", "marital_status", "sex", "admit_type", "encounter_type",
                    "religion_binary", "tribal_affil", "chapter_level", "topic"]
TREE_NUMERIC = ["admit_age", "median_income_2018", "median_home_value_2018", "rucc_2013", "dist_sdc"]
TREE_ROWS_PER_TASK = 50_000
DEFAULT_ASSIGNMENT_TOPICS = 97


def leakage_safe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs known at the visit, plus the label; post-visit columns are refused."""
    return leakage_safe(labelled_visits(Tables(spark, tables_dir)))


def numeric_visit_features(t: Tables) -> DataFrame:
    if t.known("numeric_features"):
        return t.known("numeric_features")
    v = labelled_visits(t, codes=False).withColumnRenamed("admit_age", "age")
    gaps = R.days_since_last(t["encounter"]).select("encounter_id", "days_since_last", "visits_prior_365")
    return v.join(gaps, on="encounter_id", how="left")


def feature_outcome_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each numeric visit feature with return, ordered by p value."""
    v = numeric_visit_features(Tables.of(spark, tables_dir))
    return M.correlation_screen(v, NUMERIC_FEATURES, "return_in_14")


def univariate_logistic_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-variable logistic fits of return on each numeric feature; significant slopes kept.

    The candidates are the numeric columns of the feature table, identifiers
    and dates excluded."""
    v = numeric_visit_features(Tables.of(spark, tables_dir)).select(
        "person_id", "encounter_id", "begin_ts", *NUMERIC_FEATURES, "return_in_14")
    features = D.numeric_columns(v, exclude=("person_id", "encounter_id"))
    return M.univariate_logistic(v, features, "return_in_14")


def multivariable_logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-odds and probability of return from demographics, age and the frequent flag."""
    t = Tables(spark, tables_dir)
    v = labelled_persons(t)
    flag = D.frequent_visitors(R.label_returns(t["encounter"]), rule="count").select("person_id", "frequent")
    v = (v.join(flag, on="person_id", how="left")
          .withColumn("caucasian", F.when(F.col("race").isNotNull(), F.col("race") == "White")))
    terms = ["age", "sex", "religion_binary", "tribal_affil", "fed_ethnicity", "caucasian", "frequent"]
    return M.multivariable_logistic(v, "encounter_id", "return_in_14", terms)


def score_auc_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC and best cut-off accuracy of age as a score for return."""
    v = labelled_persons(Tables(spark, tables_dir))
    return S.auc_and_best_accuracy(v, "age", "return_in_14")


def balanced_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 123,
                              fraction: float = 0.7) -> DataFrame:
    """Balanced training sample (seeded) and a test set of every other labelled visit."""
    labels = R.label_returns(Tables(spark, tables_dir)["encounter"]).select("encounter_id", "return_in_14")
    return S.balanced_split(labels, "encounter_id", "return_in_14", seed, fraction).select(
        "encounter_id", "return_in_14", "split")


def visit_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal components of the standardised numeric visit features."""
    return M.principal_components(labelled_visits(Tables(spark, tables_dir), codes=False), PCA_FEATURES, k=5)


# ---- topics ---------------------------------------------------------------------------------------------

def visit_reasons(t: Tables) -> DataFrame:
    """encounter_id and reason of every visit with a reason; several texts of one visit stand on a line each."""
    texts = F.array_join(F.array_sort(F.collect_set("reason_for_visit")), "\n")
    rows = t["encounter"].filter(F.col("reason_for_visit").isNotNull())
    return materialize(rows.groupBy("encounter_id").agg(texts.alias("reason")), "visit_reasons", grows=True)


def reason_vectors(visits: DataFrame):
    """Count vectors of the distinct reasons with their numbers of visits, and the vocabulary."""
    reasons = materialize(visits.groupBy("reason").agg(F.count(F.lit(1)).alias("documents")), "reasons", grows=True)
    return TP.document_vectors(X.term_counts(reasons, "reason", "reason"), "reason", reasons)


def topic_model_sweep(spark: SparkSession, tables_dir: str, counts=TP.DEFAULT_TOPIC_COUNTS,
                      max_iter: int = 10) -> DataFrame:
    """Log perplexity per topic count; the lowest is marked and its model and vocabulary saved."""
    vectors, vocab_model = reason_vectors(visit_reasons(Tables(spark, tables_dir)))
    results, best = TP.sweep(vectors, counts, TP.DEFAULT_SEED, max_iter)
    best_k = min(results, key=lambda r: (r[1], r[0]))[0]
    base = output_path(spark, "topic_model")
    best.write().save(os.path.join(base, f"lda_k{best_k}"))
    vocab_model.write().save(os.path.join(base, "vocabulary"))
    rows = [(k, lp, k == best_k) for k, lp in results]
    return spark.createDataFrame(rows, "k int, log_perplexity double, is_best boolean")


def reason_topics(visits: DataFrame, k: int = DEFAULT_ASSIGNMENT_TOPICS, max_iter: int = 10):
    vectors, vocab_model = reason_vectors(visits)
    vectors = materialize(vectors, "reason_vectors", grows=True)
    return vectors, vocab_model, TP.fit_topics(vectors, k, TP.DEFAULT_SEED, max_iter)


def visit_topic_weights(t: Tables, k: int = DEFAULT_ASSIGNMENT_TOPICS) -> DataFrame:
    """encounter_id and the weights of all topics for every visit whose reason has a term."""
    visits = visit_reasons(t)
    vectors, _, model = reason_topics(visits, k)
    return visits.join(TP.topic_weights(vectors, model, "reason"), "reason").select("encounter_id", "weights")


def visit_topic_assignment(spark: SparkSession, tables_dir: str, k: int = DEFAULT_ASSIGNMENT_TOPICS) -> DataFrame:
    """Most probable reason topic per visit; document-topic weights written as a table."""
    path = write_table(visit_topic_weights(Tables(spark, tables_dir), k), output_path(spark, "document_topic_weights"))
    return TP.heaviest_topic(spark.read.parquet(path), "encounter_id")


def topic_top_terms(spark: SparkSession, tables_dir: str, n: int = 10,
                    k: int = DEFAULT_ASSIGNMENT_TOPICS) -> DataFrame:
    """The n highest-weight stems of every topic."""
    _, vocab_model, model = reason_topics(visit_reasons(Tables(spark, tables_dir)), k)
    return TP.top_terms(model, list(vocab_model.vocabulary), n)


# ---- boosted trees --------------------------------------------------------------------------------------

def model_table(t: Tables, k: int = DEFAULT_ASSIGNMENT_TOPICS) -> DataFrame:
    feats = leakage_safe(labelled_visits(t))
    visits = visit_reasons(t)
    vectors, _, lda = reason_topics(visits, k)
    topics = materialize(TP.best_topic(vectors, lda, "reason").select("reason", F.col("topic").cast("string")), "reason_topics")
    topic = visits.join(topics, "reason").select("encounter_id", "topic")
    return feats.join(topic, on="encounter_id", how="left")


def train_return_model(spark: SparkSession, tables_dir: str, seed: int = 123, max_rounds: int = 1000):
    t = Tables(spark, tables_dir)
    data = materialize(model_table(t), "model_rows", grows=True)  # the split reads the rows several times
    split = S.balanced_split(data.select("encounter_id", "return_in_14"), "encounter_id", "return_in_14", seed)
    data = (data.join(split.select("encounter_id", "split"), on="encounter_id")
                .withColumn("label", F.col("return_in_14").cast("double")))
    data = M.prepare_tree_inputs(data, TREE_CATEGORICAL, TREE_NUMERIC)
    # A seeded fifth of the training rows watches for over-fitting (early stop).
    data = data.withColumn("is_validation",
                           (F.col("split") == "train") & (F.pmod(S.seeded_order(F.col("encounter_id"), seed + 1), F.lit(5)) == 0))
    data = data.persist()
    # Every round runs several short jobs: few rows need few tasks.
    train = data.filter(F.col("split") == "train")
    train = train.coalesce(train.count() // TREE_ROWS_PER_TASK + 1)
    model = M.fit_boosted_trees(train.filter(~F.col("is_validation")), train.filter("is_validation"),
                                TREE_CATEGORICAL, TREE_NUMERIC, "label", seed, max_rounds)
    return data, model


def return_gbt_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees for return within 14 days; AUC and best accuracy on train and test."""
    data, model = train_return_model(spark, tables_dir)
    model.write().save(output_path(spark, "return_gbt_model"))
    scored = M.positive_probability(model.transform(data)).select("encounter_id", "split", "return_in_14", "p_return")
    path = write_table(scored, output_path(spark, "return_gbt_scores"))
    scored = spark.read.parquet(path)
    parts = [S.auc_and_best_accuracy(scored.filter(F.col("split") == s), "p_return", "return_in_14")
             .select(F.lit(s).alias("split"), "n", "auc", "best_accuracy") for s in ("train", "test")]
    return parts[0].unionByName(parts[1])


def gbt_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total gain of each one-hot or numeric input of the boosted-tree model."""
    data, model = train_return_model(spark, tables_dir)
    names = M.tree_feature_names(model, data, TREE_CATEGORICAL)
    leaky = sorted({n.split("=")[0] for n in names} & set(POST_VISIT_COLUMNS))
    if leaky:
        raise ValueError(f"post-visit columns among model inputs: {leaky}")
    imp = model.stages[-1].featureImportances.toArray()
    if len(imp) != len(names):
        raise ValueError(f"{len(names)} feature names for {len(imp)} importances")
    rows = sorted(((names[i], float(imp[i])) for i in range(len(names))), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


# ---- frequent patterns ----------------------------------------------------------------------------------

def code_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Frequent sets of diagnosis codes per visit (FP-growth)."""
    codes = C.clean_diagnosis_codes(Tables(spark, tables_dir)["diagnosis"], collapse_copies=False)
    baskets = codes.groupBy("encounter_id").agg(F.collect_set("icd_code").alias("items"))
    return P.frequent_itemsets(baskets, "items", min_support)


def return_association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Combinations of diagnosis blocks in a labelled visit, with the share of such visits that a return follows."""
    t = Tables(spark, tables_dir)
    labels = R.label_returns(t["encounter"]).select("encounter_id", "return_in_14")
    blocks = (C.clean_diagnosis_codes(t["diagnosis"], collapse_copies=False).groupBy("encounter_id")
              .agg(F.collect_set("icd_block").alias("blocks")))
    return P.outcome_rules(labels.join(blocks, "encounter_id", "left"), "blocks", "return_in_14", min_support)


def code_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.02,
                   max_length: int = 3) -> DataFrame:
    """Frequent ordered sequences of code blocks over each person's visits."""
    t = Tables(spark, tables_dir)
    codes = C.clean_diagnosis_codes(t["diagnosis"], collapse_copies=False).select("encounter_id", "icd_block")
    visits = R.distinct_visits(t["encounter"], None, None, ["person_id", "begin_ts"])
    per_visit = (codes.groupBy("encounter_id").agg(F.array_sort(F.collect_set("icd_block")).alias("blocks"))
                 .join(visits, on="encounter_id", how="inner"))
    return P.frequent_visit_sequences(per_visit, "person_id", ["begin_ts", "encounter_id"], "blocks",
                                      min_support, max_length)
