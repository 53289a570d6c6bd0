"""Report jobs on the labelled visits: association tests, distributions, descriptive tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.functions.nulls import safe_divide
from returnlens.functions.timeparts import year_boundaries
from returnlens.operators import association as A
from returnlens.operators import clean as C
from returnlens.operators import describe as D
from returnlens.operators import returns as R
from returnlens.plans.clean import code_lists, priority_codes
from returnlens.sources.store import materialize
from returnlens.sources.tables import Tables

DEMOGRAPHIC_VARIABLES = ["sex", "race", "language", "marital_status", "religion_binary", "tribal_affil",
                         "fed_ethnicity"]
# Person characteristics compared between frequent and other visitors.
FREQUENT_COMPARISON_VARIABLES = ["bc_ethnicity", "language", "race", "marital_status", "sex", "religion"]


def labels_of(t: Tables, extra=()) -> DataFrame:
    """Labelled visits, as stored in ``t`` or computed."""
    return t.known("labels") or R.label_returns(t["encounter"], extra=extra)


def labelled_persons(t: Tables) -> DataFrame:
    """Labelled visits with recoded demographics and age (calendar-year difference)."""
    if t.known("labelled_persons"):
        return t.known("labelled_persons")
    labels = labels_of(t)
    persons = C.recode_demographics(t["person"]).select(
        "person_id", "birth_ts", "sex", "language", "marital_status", "race", "religion", "religion_binary",
        "tribal_affil", "fed_ethnicity", "bc_ethnicity")
    v = labels.join(persons, on="person_id", how="left")
    return v.withColumn("age", year_boundaries(F.col("birth_ts"), F.col("begin_ts")))


def stored_outcomes(t: Tables) -> DataFrame:
    """(encounter_id, return_in_14) of the labelled visits, written once to shared storage;
    the code screens read it twice (totals and per-code counts)."""
    return materialize(labels_of(t).select("encounter_id", "return_in_14"), "return_outcomes")


def chisq_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square of each demographic variable against return, with residuals and contributions."""
    return A.chi_square(labelled_persons(Tables.of(spark, tables_dir)), DEMOGRAPHIC_VARIABLES, "return_in_14")


def chisq_frequent_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square of the frequent-visitor flag (95th percentile rule) against return."""
    labels = labels_of(Tables.of(spark, tables_dir))
    flag = D.frequent_visitors(labels, rule="quantile").select("person_id", "frequent")
    cells = A.chi_square(labels.join(flag, on="person_id", how="inner"), ["frequent"], "return_in_14")
    return cells.select(F.col("level").cast("boolean").alias("frequent"), "outcome", "observed", "expected",
                        "statistic", "p_value", "residual")


def chisq_code_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square of the priority code's chapter against return; rows only when p < 0.05."""
    t = Tables.of(spark, tables_dir)
    labels = labels_of(t)
    pc = priority_codes(t).select("encounter_id", "chapter_level")
    v = labels.join(pc, on="encounter_id", how="left").withColumn(
        "chapter", F.coalesce(F.col("chapter_level"), F.lit("Missing")))
    cells = A.chi_square(v, ["chapter"], "return_in_14").filter(F.col("p_value") < 0.05)
    return cells.drop("variable")


def chisq_code_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 diagnosis codes by association with return (2x2 chi-square per code)."""
    t = Tables.of(spark, tables_dir)
    labels = stored_outcomes(t)
    codes = C.clean_diagnosis_codes(t["diagnosis"], collapse_copies=False).select("encounter_id", "icd_code")
    return A.code_screen(codes, labels, t["icd_dictionary"])


def frequent_visitor_flag(spark: SparkSession, tables_dir: str, rule: str = "count") -> DataFrame:
    """Persons with a labelled visit, their visit count, the threshold used and the flag."""
    return D.frequent_visitors(labels_of(Tables.of(spark, tables_dir)), rule=rule)


def frequent_visitor_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 95th percentile of visits per person over visit rows."""
    return D.frequent_quantile_approx(labels_of(Tables.of(spark, tables_dir)))


def distinct_persons_by_unit_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct persons and exact rows per nurse unit over all encounter rows."""
    return D.distinct_persons_approx(Tables.of(spark, tables_dir)["encounter"])


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled visits per one-year age bin by sex and return class."""
    v = R.return_class(labelled_persons(Tables.of(spark, tables_dir))).filter(F.col("age").isNotNull())
    return D.count_histogram(v, ["sex", "return_class"], F.col("age")).select(
        "sex", "return_class", F.col("bin").cast("int"), "count", "log10_count")


def days_to_return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to the next visit in 36 equal bins by return class."""
    v = R.return_class(labels_of(Tables.of(spark, tables_dir)))
    return D.equal_width_histogram(v, "days_to_return", ["return_class"], bins=36).select(
        "return_class", "bin", "bin_start", "count")


def descriptive_table(spark: SparkSession, tables_dir: str, numeric=(), categorical=()) -> DataFrame:
    """Patient characteristics by return outcome with an overall column; further columns on request."""
    v = labelled_persons(Tables.of(spark, tables_dir))
    return D.descriptive_table(v, "return_in_14", ["age", *numeric], [*DEMOGRAPHIC_VARIABLES, "nurse_unit", *categorical])


def visit_age_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10(visits per person) against age at the first labelled visit, per return group."""
    v = labelled_persons(Tables.of(spark, tables_dir))
    first = F.min(F.struct("begin_ts", "encounter_id", "age"))
    per = v.groupBy("person_id").agg(F.count(F.lit(1)).alias("visits"), F.bool_or("return_in_14").alias("any_return"),
                                     first.alias("first"))
    per = per.select("any_return", F.log10(F.col("visits").cast("double")).alias("y"),
                     F.col("first.age").cast("double").alias("x")).filter(F.col("x").isNotNull())
    return D.least_squares_by_group(per, "any_return", "x", "y")


def priority_code_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of returns whose priority code reappears among the return visit's codes."""
    t = Tables.of(spark, tables_dir)
    labels = labels_of(t, extra=("return_encounter_id",)).filter(
        F.col("return_in_14") & F.col("return_encounter_id").isNotNull())
    pc = priority_codes(t).select("encounter_id", "icd_code")
    nxt = code_lists(t).select(F.col("encounter_id").alias("return_encounter_id"),
                               F.split(F.col("icd_all"), "; ").alias("return_codes"))
    v = (labels.join(pc, on="encounter_id", how="left").join(nxt, on="return_encounter_id", how="left"))
    repeat = F.coalesce(F.array_contains(F.col("return_codes"), F.col("icd_code")), F.lit(False))
    g = v.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("icd_code").isNotNull() & repeat).alias("n_repeat"))
    return g.select("n", "n_repeat", safe_divide(F.col("n_repeat"), F.col("n")).alias("pct"))


def frequent_visitor_persons(t: Tables) -> DataFrame:
    """One row per person with a labelled visit: visits, returns, age at the first labelled
    visit, the frequent flag (five or more labelled visits) and recoded demographics."""
    v = labelled_persons(t)
    first = F.min(F.struct("begin_ts", "encounter_id", "age"))
    per = v.groupBy("person_id").agg(F.count(F.lit(1)).alias("visits"), F.count_if("return_in_14").alias("returns"),
                                     first.alias("first"))
    flag = D.frequent_visitors(v, rule="count").select("person_id", "frequent")
    demo = C.recode_demographics(t["person"]).select("person_id", *FREQUENT_COMPARISON_VARIABLES)
    return (per.select("person_id", "visits", "returns", F.col("first.age").alias("age"))
               .join(flag, on="person_id", how="inner").join(demo, on="person_id", how="left"))


def chisq_demographics_by_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square of each person characteristic against the frequent-visitor flag (one row
    per person); cells of variables with p < 0.05."""
    persons = frequent_visitor_persons(Tables.of(spark, tables_dir))
    return A.chi_square(persons, FREQUENT_COMPARISON_VARIABLES, "frequent").filter(F.col("p_value") < 0.05)


def frequent_visitor_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characteristics of frequent and other visitors (one row per person), with an overall column."""
    persons = frequent_visitor_persons(Tables.of(spark, tables_dir))
    return D.descriptive_table(persons, "frequent", ["age", "returns"], FREQUENT_COMPARISON_VARIABLES)


def priority_code_ranking(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """Top priority codes by the 2x2 chi-square of having that priority code against return,
    with returns, non-returns, ratio, share of returns, dictionary groups, and the rank of
    each listed code by ratio (the order the ranking report shows)."""
    t = Tables.of(spark, tables_dir)
    labels = stored_outcomes(t)
    codes = priority_codes(t).select("encounter_id", "icd_code")
    ranked = A.code_screen(codes, labels, t["icd_dictionary"], top=top)
    dic = t["icd_dictionary"].select(F.col("code").alias("icd_code"), "major", "sub_chapter", "chapter")
    share = safe_divide(F.col("returns"), F.col("returns") + F.col("non_returns"))
    by_ratio = Window.orderBy(F.desc_nulls_last("ratio"), F.asc("icd_code"))
    return (ranked.join(dic, on="icd_code", how="left")
                  .withColumn("share", share)
                  .withColumn("ratio_rank", F.row_number().over(by_ratio).cast("int"))
                  .select("rank", "ratio_rank", "icd_code", "returns", "non_returns", "ratio", "share", "statistic",
                          "p_value", "short_desc", "major", "sub_chapter", "chapter"))


def visits_returns_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of visits against returns per person."""
    return D.visits_on_returns(R.visits_per_person(labels_of(Tables.of(spark, tables_dir))))


def group_difference_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each characteristic differs between returning and other visits or persons, and frequent and other visitors."""
    visits = materialize(labelled_persons(Tables.of(spark, tables_dir)), "labelled_persons")
    first = F.min(F.struct("begin_ts", "encounter_id", "age"))["age"]
    # A person's demographics are the same on each of their visits.
    persons = materialize(visits.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("return_in_14").alias("returns"), F.bool_or("return_in_14").alias("any_return"),
        first.alias("age"), *(F.max(v).alias(v) for v in DEMOGRAPHIC_VARIABLES))
        .withColumn("frequent", F.col("visits") >= D.FREQUENT_VISITS), "labelled_person_summary")
    parts = []
    for name, rows, group, numeric in (("visit_return", visits, "return_in_14", ["age"]),
                                       ("person_return", persons, "any_return", ["age", "visits", "returns"]),
                                       ("person_frequent", persons, "frequent", ["age", "visits", "returns"])):
        for tests in (A.two_group_variance(rows, numeric, group), A.chi_square_summary(rows, DEMOGRAPHIC_VARIABLES, group)):
            parts.append(tests.select(F.lit(name).alias("grouping"), "variable", "n", "statistic", F.col("df").cast("long").alias("df"), "p_value"))
    return reduce(DataFrame.unionByName, parts)
