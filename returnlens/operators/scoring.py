"""Score evaluation and sampling: exact AUC, best accuracy, balanced split.

Exact AUC and the accuracy of every cut-off need prefix sums over the
scores in order. They are computed on the distinct-score histogram, cut
into ranges at approximate quantiles of the score: a running sum inside
each range plus the totals of all lower ranges (a few hundred rows). No
task ever sees all scores.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.literals import double_array
from returnlens.functions.nulls import safe_divide
from returnlens.sources.store import materialize

SCORE_RANGES = 256
_HASH_BITS = 16


def _range_id(score: Column, cuts: Column) -> Column:
    """Index of the range holding ``score``: number of cut points strictly below it."""
    return F.size(F.filter(cuts, lambda c: c < score))


def score_histogram(df: DataFrame, score: str, label: str, ranges: int = SCORE_RANGES) -> DataFrame:
    """Per distinct score: positives, negatives, and counts of all lower scores."""
    d = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("boolean").alias("y")).filter(
        F.col("s").isNotNull() & F.col("y").isNotNull())
    hist = d.groupBy("s").agg(F.count_if("y").alias("pos"), F.count_if(~F.col("y")).alias("neg"))
    # The histogram is written once to shared storage: the cut points and the prefix
    # sums below both read it, so the scores are not computed twice.
    hist = materialize(hist, "score_histogram")
    probs = [i / ranges for i in range(1, ranges)]
    # At most ``ranges - 1`` cut points: a bounded summary, brought to the driver as a literal.
    cuts = hist.select(F.array_distinct(F.percentile_approx("s", double_array(probs), 1000)).alias("c")
                       ).collect()[0]["c"] or []
    hist = hist.withColumn("r", _range_id(F.col("s"), double_array(cuts)))
    totals = hist.groupBy("r").agg(F.sum("pos").alias("rp"), F.sum("neg").alias("rn"))
    lower = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("r", F.coalesce(F.sum("rp").over(lower), F.lit(0)).alias("base_pos"),
                           F.coalesce(F.sum("rn").over(lower), F.lit(0)).alias("base_neg"))
    inside = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("in_pos", F.coalesce(F.sum("pos").over(inside), F.lit(0)))
                .withColumn("in_neg", F.coalesce(F.sum("neg").over(inside), F.lit(0))))
    return (hist.join(totals, on="r", how="inner")
                .select("s", "pos", "neg", (F.col("base_pos") + F.col("in_pos")).alias("pos_below"),
                        (F.col("base_neg") + F.col("in_neg")).alias("neg_below")))


def auc_and_best_accuracy(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: n, n_pos, exact AUC (ties count one half) and best accuracy over all cut-offs.

    Cut-off c predicts positive when score >= c; the cut-off above the maximum
    (everything negative) is included.
    """
    h = score_histogram(df, score, label)
    agg = h.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("pairs"),
                F.max(F.col("neg_below") - F.col("pos_below")).alias("best_gain"))
    n = F.col("n_pos") + F.col("n_neg")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("pairs") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    # correct(c) = positives at or above c + negatives below c = n_pos + (neg_below - pos_below)
    best = F.greatest(F.col("n_pos") + F.coalesce(F.col("best_gain"), F.lit(0)), F.col("n_neg"))
    return agg.select(n.cast("long").alias("n"), F.col("n_pos").cast("long").alias("n_pos"),
                      auc.alias("auc"), safe_divide(best, n).alias("best_accuracy"))


def seeded_order(key: Column, seed: int) -> Column:
    """Deterministic pseudo-random order key from a row key and a seed."""
    return F.xxhash64(key, F.lit(seed))


def balanced_split(df: DataFrame, key: str, label: str, seed: int = 123, fraction: float = 0.7) -> DataFrame:
    """Mark rows 'train' or 'test': n1 = floor(fraction * positives) positives and n1
    negatives (all if fewer), each the first in a seeded random order.

    The n1-th row of each class is found without sorting a class in one task:
    rows fall into 2^16 hash buckets (uniform by construction); bucket counts
    locate the bucket holding the n1-th row, and only inside buckets are rows
    ranked.
    """
    d = df.withColumn("_h", seeded_order(F.col(key), seed)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - _HASH_BITS))
    y = F.col(label).cast("boolean")
    n_pos = d.select(F.count_if(y)).scalar()
    n1 = F.floor(n_pos * F.lit(Decimal(str(fraction)))).cast("long")  # 0.7 of 90 is 63, whatever its binary rounding
    counts = d.groupBy(y.alias("_y"), "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_y").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    inside = Window.partitionBy(y, "_b").orderBy("_h", key)
    d = d.withColumn("_rank", F.row_number().over(inside))
    d = d.join(counts.withColumnRenamed("_y", "_yy"), (y == F.col("_yy")) & (d["_b"] == counts["_b"]), "inner") \
         .drop(counts["_b"]).drop("_yy")
    train = (F.col("_before") + F.col("_rank")) <= n1
    return d.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop(
        "_h", "_b", "_rank", "_n", "_before")
