"""Weekly disease counts per area, compared with the weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monday_of(ts: Column) -> Column:
    """The Monday on or before a time."""
    return F.trunc(F.to_date(ts), "week")


def weekly_signals(cases: DataFrame, first_week: Column, area: str, disease: str, person: str, week: str,
                   weeks_before: int = 8, min_cases: int = 3, spreads: float = 3.0) -> DataFrame:
    """Distinct persons per area, disease and week, what the weeks before lead to expect, and whether this is a signal.

    ``cases`` may repeat rows. Weeks without cases count as 0 in the mean and
    the sample standard deviation; both come from sums over the weeks that have
    cases, so no empty weeks are generated. The first ``weeks_before`` weeks
    from ``first_week`` on only serve as history.
    """
    if weeks_before < 2:
        raise ValueError("weeks_before must be at least 2")
    counted = cases.groupBy(area, disease, week).agg(F.count_distinct(person).alias("cases"))
    counted = counted.withColumn("_week", F.floor(F.datediff(week, first_week) / 7))
    history = Window.partitionBy(area, disease).orderBy("_week").rangeBetween(-weeks_before, -1)
    total = F.coalesce(F.sum("cases").over(history), F.lit(0))
    squares = F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(history), F.lit(0))
    n = weeks_before
    out = counted.withColumns({"expected": total / n, "spread": F.sqrt((squares * n - total * total) / (n * (n - 1)))})
    signal = (F.col("cases") >= min_cases) & (F.col("cases") > F.col("expected") + F.col("spread") * spreads)
    return out.filter(F.col("_week") >= n).select(area, disease, week, "cases", "expected", "spread", signal.alias("signal"))
