"""Errors of a yes-or-no decision in each group of persons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.nulls import safe_divide


def error_rates(rows: DataFrame, variables: Sequence[str], flagged: str, outcome: str, probability: str) -> DataFrame:
    """Per variable and level (null is one): rows, outcomes, flagged rows, rate of false alarms and of missed outcomes.

    ``flagged`` and ``outcome`` are never null. A rate without a case to judge is null.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level")) for v in variables)))
    flag, hit = F.col(flagged), F.col(outcome)
    counts = rows.select(flagged, outcome, probability, cells.alias("c")).groupBy("c.variable", "c.level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("returns"), F.count_if(flag).alias("flagged"),
        F.count_if(flag & ~hit).alias("_false"), F.count_if(~flag & hit).alias("_missed"), F.avg(probability).alias("mean_probability"))
    return counts.select("variable", "level", "n", "returns", "flagged",
                         safe_divide(F.col("_false"), F.col("n") - F.col("returns")).alias("false_alarm_rate"),
                         safe_divide(F.col("_missed"), F.col("returns")).alias("missed_rate"), "mean_probability")
