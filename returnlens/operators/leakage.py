"""How well single columns predict a later outcome, to find those that give it away."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.nulls import safe_divide
from returnlens.sources.store import materialize

_COUNTS = ("early", "early_hits", "late", "late_hits")


def _sums():
    return [F.sum(c).alias(c) for c in _COUNTS]


def _hundredths(values: DataFrame) -> DataFrame:
    """Counts per column and hundredth of its non-null rows, by rising value.

    Values are sorted in ranges on many tasks. The rows up to a value are those
    of its range so far plus all of the column in the ranges before.
    """
    n = F.col("early") + F.col("late")
    ranges = materialize(values.repartitionByRange("column_name", "number").withColumn("_range", F.spark_partition_id()), "value_ranges")
    sizes = ranges.groupBy("column_name", "_range").agg(F.sum(n).alias("_size"))
    whole = Window.partitionBy("column_name")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("column_name", "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                         F.sum("_size").over(whole).alias("_all"))
    so_far = Window.partitionBy("column_name", "_range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranges.withColumn("_upto", F.sum(n).over(so_far)).join(sizes, ["column_name", "_range"])
    hundredth = F.expr("(100 * (_before + _upto) + _all - 1) div _all").cast("string")
    return ranked.groupBy("column_name", hundredth.alias("level")).agg(*_sums())


def single_column_auc(rows: DataFrame, texts: Sequence[str], numbers: Sequence[str], label: str, early: Column) -> DataFrame:
    """column_name, n and auc: how well each column's values, scored on ``early`` rows, rank the other rows by ``label``.

    A text value is a group of its own, numbers are grouped by hundredths, nulls
    form one group. A group's score is the share of ``label`` among its early
    rows, or among all early rows if it has none. Ties count one half. ``auc`` is
    null without early rows or with one outcome only. Everything after the
    first aggregation works on counts per value.
    """
    nothing = F.lit(None)
    cells = F.explode(F.array(*(
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), nothing.cast("double").alias("number")) for c in texts]
        + [F.struct(F.lit(c).alias("column_name"), nothing.cast("string").alias("text"), F.col(c).cast("double").alias("number"))
           for c in numbers])))
    hit = F.col(label)
    values = rows.select(early.alias("_early"), hit.alias("_hit"), cells.alias("c")).groupBy("c.column_name", "c.text", "c.number").agg(
        F.count_if("_early").alias("early"), F.count_if(F.col("_early") & F.col("_hit")).alias("early_hits"),
        F.count_if(~F.col("_early")).alias("late"), F.count_if(~F.col("_early") & F.col("_hit")).alias("late_hits"))
    values = materialize(values, "column_values")
    # Numbers were told from texts above; a null of either kind is a group of its own.
    plain = values.filter("number is null").select("column_name", F.col("text").alias("level"), *_COUNTS)
    groups = plain.unionByName(_hundredths(values.filter("number is not null")))
    overall = values.groupBy("column_name").agg(safe_divide(F.sum("early_hits"), F.sum("early")).alias("overall"))
    scored = groups.join(overall, "column_name").withColumn(
        "score", F.coalesce(safe_divide(F.col("early_hits"), F.col("early")), F.col("overall")))
    by_score = scored.groupBy("column_name", "score").agg(*_sums()).withColumn("misses", F.col("late") - F.col("late_hits"))
    lower = Window.partitionBy("column_name").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    by_score = by_score.withColumn("below", F.coalesce(F.sum("misses").over(lower), F.lit(0)))
    won = F.sum(F.col("late_hits") * (F.col("below") + F.col("misses") * 0.5))
    pairs = F.sum("late_hits").cast("double") * F.sum("misses")
    auc = by_score.groupBy("column_name").agg(F.sum("late").alias("n"), safe_divide(won, pairs).alias("auc"), F.sum("early").alias("early"))
    listed = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, [*texts, *numbers]))).alias("column_name"))
    return listed.join(auc, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), F.when(F.col("early") > 0, F.col("auc")).alias("auc"))
