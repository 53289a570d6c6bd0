"""Descriptive summaries: frequent visitors, quantiles, histograms, descriptive tables, fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.functions.nulls import safe_divide


# Labelled visits from which on a person counts as a frequent visitor.
FREQUENT_VISITS = 5


def visits_per_person_rows(labels: DataFrame) -> DataFrame:
    return labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_visits"))


def weighted_quantile(values: DataFrame, value: str, weight: str, p: float) -> Column:
    """Exact continuous quantile (linear interpolation between order statistics) of a
    multiset given as (value, weight = multiplicity) rows, as a scalar subquery column.

    Works on the distinct-value histogram, so it never gathers the raw
    multiset in one task.
    """
    hist = values.groupBy(value).agg(F.sum(weight).alias("w"))
    order = Window.orderBy(value)
    hist = hist.withColumn("upto", F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    hist = hist.withColumn("before", F.col("upto") - F.col("w"))
    total = F.sum("w").over(Window.partitionBy())
    h = (total - 1) * F.lit(p)
    lo_idx, hi_idx = F.floor(h), F.ceil(h)
    picked = hist.select(
        F.col(value).cast("double").alias("v"), F.col("before"), F.col("upto"),
        lo_idx.alias("lo_idx"), hi_idx.alias("hi_idx"), (h - F.floor(h)).alias("frac"))
    at_lo = (F.col("before") <= F.col("lo_idx")) & (F.col("lo_idx") < F.col("upto"))
    at_hi = (F.col("before") <= F.col("hi_idx")) & (F.col("hi_idx") < F.col("upto"))
    q = picked.agg((F.max(F.when(at_lo, F.col("v"))) + F.max("frac")
                    * (F.max(F.when(at_hi, F.col("v"))) - F.max(F.when(at_lo, F.col("v"))))).alias("q"))
    return q.scalar()


def frequent_visitors(labels: DataFrame, rule: str = "count", threshold: float = FREQUENT_VISITS,
                      p: float = 0.95) -> DataFrame:
    """Flag persons with many labelled visits, by a fixed count or by the ``p`` quantile of
    visits per person taken over visit rows (each person's count once per visit)."""
    per = visits_per_person_rows(labels)
    if rule == "count":
        thr = F.lit(float(threshold))
    elif rule == "quantile":
        thr = weighted_quantile(per.select("n_visits", F.col("n_visits").alias("wt")), "n_visits", "wt", p)
    else:
        raise ValueError("rule must be 'count' or 'quantile'")
    return per.select("person_id", "n_visits", thr.cast("double").alias("threshold")).withColumn(
        "frequent", F.col("n_visits") >= F.col("threshold"))


def frequent_quantile_approx(labels: DataFrame, p: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``p`` quantile of visits per person over visit rows (mergeable sketch)."""
    per = visits_per_person_rows(labels)
    rows = labels.select("person_id").join(per, on="person_id", how="inner")
    return rows.agg(F.percentile_approx("n_visits", p, accuracy).cast("double").alias("q95"),
                    F.count(F.lit(1)).alias("n"))


def count_histogram(df: DataFrame, keys: Sequence[str], bin_col: Column) -> DataFrame:
    """Counts per (keys, bin) with log10 of the count, empty bins absent."""
    return (df.groupBy(*keys, bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
              .withColumn("log10_count", F.log10(F.col("count").cast("double"))))


def equal_width_histogram(df: DataFrame, value: str, keys: Sequence[str], bins: int = 36) -> DataFrame:
    """``bins`` equal-width bins between the min and max of ``value`` (max in the last bin)."""
    x = df.filter(F.col(value).isNotNull())
    lo = x.select(F.min(value)).scalar()
    hi = x.select(F.max(value)).scalar()
    width = (hi - lo) / F.lit(bins)
    raw = F.floor(F.try_divide(F.col(value) - lo, width))
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    return (x.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
              .withColumn("bin_start", (lo + F.col("bin") * F.when(hi == lo, F.lit(0.0)).otherwise(width))
                          .cast("double")))


def descriptive_table(df: DataFrame, group: str, numeric: Sequence[str], categorical: Sequence[str],
                      max_levels: int = 50) -> DataFrame:
    """Table one: numeric mean / sample sd / n and categorical n / pct per group and overall.

    Each row is counted in its own group and in 'overall'; all categorical
    variables are counted in one grouped aggregation over the unpivoted rows.
    """
    grp = F.explode(F.array(F.col(group).cast("string"), F.lit("overall"))).alias("grp")
    rows = df.select(grp, *[F.col(c) for c in dict.fromkeys([*numeric, *categorical])])
    parts = []
    if categorical:
        pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"))
                          for v in categorical])
        long = rows.select("grp", F.explode(pairs).alias("x")).select("grp", "x.variable", "x.level")
        cnt = long.groupBy("variable", "level", "grp").agg(F.count(F.lit(1)).alias("n"))
        by_var = Window.partitionBy("variable")
        cnt = (cnt.withColumn("group_rows", F.sum("n").over(Window.partitionBy("variable", "grp")))
                  .withColumn("n_levels", F.count_if(F.col("grp") == "overall").over(by_var))
                  .filter(F.col("n_levels") <= max_levels))
        parts.append(cnt.select("variable", "level", "grp", "n",
                                (F.col("n") * 100.0 / F.col("group_rows")).alias("pct"),
                                F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd")))
    for v in numeric:
        x = F.col(v).cast("double")
        parts.append(rows.groupBy("grp").agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                                             F.stddev_samp(x).alias("sd"))
                     .select(F.lit(v).alias("variable"), F.lit(None).cast("string").alias("level"), "grp", "n",
                             F.lit(None).cast("double").alias("pct"), "mean", "sd"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def least_squares_by_group(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """y = intercept + slope * x per group; null fit when x has fewer than two distinct values."""
    g = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    varies = F.col("_lo") != F.col("_hi")
    return g.select(group, "n", F.when(varies, F.col("slope")).alias("slope"),
                    F.when(varies, F.col("intercept")).alias("intercept"))


def visits_on_returns(persons: DataFrame) -> DataFrame:
    """One row: n, and the least-squares line of visits against returns over ``persons``, with its share of the variance."""
    y, x = F.col("visits"), F.col("returns")
    fit = persons.agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"), (F.min(x) != F.max(x)).alias("x_varies"), (F.min(y) != F.max(y)).alias("y_varies"))
    varies = F.col("x_varies")
    return fit.select("n", F.when(varies, F.col("slope")).alias("slope"), F.when(varies, F.col("intercept")).alias("intercept"),
                      F.when(varies & F.col("y_varies"), F.col("r_squared")).alias("r_squared"))


def distinct_persons_approx(encounter: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct persons (HyperLogLog++) and exact row count per nurse unit."""
    return encounter.groupBy("nurse_unit").agg(
        F.approx_count_distinct("person_id", rsd).alias("n_persons"), F.count(F.lit(1)).alias("n_rows"))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    test = F.lit(True)
    for c in columns:
        test = test & F.col(c).isNotNull()
    return test


def share(num: Column, den: Column) -> Column:
    return safe_divide(num, den)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order, minus ``exclude``.

    Booleans, strings and dates/timestamps are not numeric.
    """
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]
