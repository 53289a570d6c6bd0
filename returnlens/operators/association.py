"""Chi-square tests of categorical variables against a binary outcome.

All variables are tested in one pass: the rows are unpivoted to
(variable, level, outcome), counted with one grouped aggregation (partial
counts map-side), and the small cell table is completed to the full
levels x {false, true} grid. Expected counts, statistics, residuals and
contributions are window sums over that cell table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.distributions import chi2_p_value, nan_to_null, t_p_value
from returnlens.functions.nulls import safe_divide
from returnlens.operators.joins import lookup
from returnlens.sources.store import materialize

CELL_COLUMNS = ["variable", "level", "outcome", "observed", "expected", "statistic", "df", "p_value",
                "residual", "contribution_pct", "significant"]


def unpivot(df: DataFrame, variables: Sequence[str], outcome: str) -> DataFrame:
    """(variable, level, outcome) rows, levels cast to string; null levels and outcomes dropped."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"))
                      for v in variables])
    long = df.select(F.explode(pairs).alias("x"), F.col(outcome).cast("boolean").alias("outcome"))
    return (long.select("x.variable", "x.level", "outcome")
                .filter(F.col("level").isNotNull() & F.col("outcome").isNotNull()))


def chi_square_cells(cells: DataFrame) -> DataFrame:
    """Complete a (variable, level, outcome, observed) table and test each variable.

    A two-level table gets the continuity correction min(0.5, |O-E|); residuals
    are uncorrected. Variables with fewer than two levels give no rows.
    """
    levels = cells.select("variable", "level").distinct()
    grid = levels.withColumn("outcome", F.explode(F.array(F.lit(False), F.lit(True))))
    t = (grid.join(cells, on=["variable", "level", "outcome"], how="left")
             .withColumn("observed", F.coalesce(F.col("observed"), F.lit(0)).cast("long")))
    by_var = Window.partitionBy("variable")
    t = (t.withColumn("row_total", F.sum("observed").over(Window.partitionBy("variable", "level")))
          .withColumn("col_total", F.sum("observed").over(Window.partitionBy("variable", "outcome")))
          .withColumn("n", F.sum("observed").over(by_var))
          .withColumn("n_levels", (F.count(F.lit(1)).over(by_var) / 2).cast("int"))  # two cells per level
          .filter(F.col("n_levels") >= 2))
    o, e = F.col("observed").cast("double"), F.col("row_total") * F.col("col_total") / F.col("n")
    t = t.withColumn("expected", e)
    dev = F.abs(o - F.col("expected"))
    corrected = F.when(F.col("n_levels") == 2, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    t = t.withColumn("_term", safe_divide(corrected * corrected, F.col("expected")))
    t = (t.withColumn("statistic", F.sum("_term").over(by_var))
          .withColumn("df", (F.col("n_levels") - 1).cast("int"))
          .withColumn("residual", safe_divide(o - F.col("expected"), F.sqrt(F.col("expected")))))
    t = t.withColumn("p_value", nan_to_null(chi2_p_value(F.col("statistic"), F.col("df"))))
    t = t.withColumn("contribution_pct",
                     safe_divide(F.col("residual") * F.col("residual") * 100, F.col("statistic")))
    t = t.withColumn("significant", F.abs(F.col("contribution_pct")) > 1.96)
    return t.select(*CELL_COLUMNS)


def chi_square(df: DataFrame, variables: Sequence[str], outcome: str) -> DataFrame:
    """Chi-square test of each variable in ``variables`` against boolean ``outcome``."""
    cells = unpivot(df, variables, outcome).groupBy("variable", "level", "outcome").agg(
        F.count(F.lit(1)).alias("observed"))
    return chi_square_cells(cells)


def chi_square_summary(df: DataFrame, variables: Sequence[str], outcome: str) -> DataFrame:
    """One row per variable: n (rows with a level and an outcome), statistic, df and p_value.

    These three are null where only one level or one outcome is left.
    """
    cells = materialize(unpivot(df, variables, outcome).groupBy("variable", "level", "outcome").agg(
        F.count(F.lit(1)).alias("observed")), "level_counts")
    names = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    sizes = cells.groupBy("variable").agg(F.sum("observed").alias("n"), (F.min("outcome") != F.max("outcome")).alias("both"))
    tests = chi_square_cells(cells).groupBy("variable").agg(*(F.max(c).alias(c) for c in ("statistic", "df", "p_value")))
    found = names.join(sizes, "variable", "left").join(tests, "variable", "left")
    return found.select("variable", F.coalesce("n", F.lit(0)).alias("n"),
                        *(F.when(F.col("both"), F.col(c)).alias(c) for c in ("statistic", "df", "p_value")))


def two_group_variance(df: DataFrame, variables: Sequence[str], group: str) -> DataFrame:
    """One-way analysis of variance of numeric variables between the two values of boolean ``group``.

    One row per variable: n, statistic (F), df (n - 2) and p_value. With two groups
    the upper tail of F is the two-sided tail of Student's t at its square root.
    The last three are null with one group or value only, and where no group varies.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables)))
    rows = df.select(F.col(group).alias("g"), pairs.alias("p")).select("g", "p.*").filter("g is not null and x is not null")
    parts = rows.groupBy("variable", "g").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance"),
                                              (F.min("x") != F.max("x")).alias("varies"))
    gap = F.max(F.when(F.col("g"), F.col("mean"))) - F.max(F.when(~F.col("g"), F.col("mean")))
    found = parts.groupBy("variable").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.bool_or("varies").alias("varies"), gap.alias("gap"),
        F.sum(F.col("n") * F.col("variance")).alias("within"), F.sum(1 / F.col("n")).alias("spread"))
    usable = (F.col("groups") == 2) & F.col("varies")
    freedom = F.when(usable, F.col("n") - 2)
    # Between two groups the sum of squares is gap^2 / (1/n1 + 1/n2).
    statistic = F.when(usable, F.col("gap") * F.col("gap") / F.col("spread") * freedom / F.col("within"))
    names = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    return names.join(found, "variable", "left").select(
        "variable", F.coalesce("n", F.lit(0)).alias("n"), statistic.alias("statistic"), freedom.alias("df"),
        nan_to_null(t_p_value(F.sqrt(statistic), freedom.cast("double"))).alias("p_value"))


def two_by_two(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Corrected chi-square statistic of the table [[a, b], [c, d]] (rows x columns)."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    terms = []
    for o, rt, ct in ((a, r1, c1), (b, r1, c2), (c, r2, c1), (d, r2, c2)):
        e = rt * ct / n
        dev = F.abs(o - e)
        adj = dev - F.least(F.lit(0.5), dev)
        terms.append(adj * adj / e)
    stat = terms[0] + terms[1] + terms[2] + terms[3]
    return F.when((r1 > 0) & (r2 > 0) & (c1 > 0) & (c2 > 0), stat)


def code_screen(visit_codes: DataFrame, labels: DataFrame, icd_dictionary: DataFrame,
                top: int = 50) -> DataFrame:
    """Rank codes by the 2x2 chi-square of has-code x return over all labelled visits.

    ``visit_codes`` holds (encounter_id, icd_code); ``labels`` (encounter_id,
    return_in_14). Per-code counts come from one grouped aggregation; the two
    totals come from one more one-row aggregate, read once and used as
    literals (the statistic refers to them many times). The top list is the
    feature (``top`` codes).
    """
    r = F.col("return_in_14")
    lab = labels.select("encounter_id", "return_in_14")
    totals = lab.agg(F.count_if(r).alias("n_ret"), F.count_if(~r).alias("n_non")).first()
    n_ret, n_non = F.lit(totals["n_ret"]), F.lit(totals["n_non"])
    per_code = (visit_codes.select("encounter_id", "icd_code").distinct()
                .join(lab, on="encounter_id", how="inner")
                .groupBy("icd_code").agg(F.count_if(r).alias("returns"), F.count_if(~r).alias("non_returns")))
    stat = two_by_two(F.col("returns"), F.col("non_returns"), n_ret - F.col("returns"),
                      n_non - F.col("non_returns"))
    scored = (per_code.withColumn("statistic", stat).filter(F.col("statistic").isNotNull())
              .withColumn("p_value", nan_to_null(chi2_p_value(F.col("statistic"), F.lit(1.0))))
              .withColumn("ratio", safe_divide(F.col("returns"), F.col("non_returns"))))
    best = scored.orderBy(F.desc("statistic"), F.asc("icd_code")).limit(top)
    dic = lookup(icd_dictionary.select(F.col("code").alias("icd_code"), "short_desc"))
    ranked = best.join(dic, on="icd_code", how="left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("statistic"), F.asc("icd_code"))).cast("int"))
    return ranked.select("rank", "icd_code", "returns", "non_returns", "ratio", "statistic", "p_value",
                         "short_desc")
