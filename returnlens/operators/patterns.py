"""Frequent code sets per visit, rules for an outcome, and frequent ordered code sequences per person.

Sets come from Spark ML's distributed FP-growth over one basket per visit.
Sequences are grown by joins on persons and sets, alike for persons with few and
with very many visits. Results are rendered as readable text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.sources.store import materialize

ITEM_SEP = "; "


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """Item sets present in at least ``min_support`` of the baskets (each basket a set).

    Returns items (sorted, joined by '; '), size, count and support.
    """
    b = baskets.select(F.array_distinct(F.col(items)).alias("items")).filter(F.size("items") > 0)
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(b)
    return model.freqItemsets.select(F.array_join(F.array_sort("items"), ITEM_SEP).alias("items"),
                                     F.size("items").cast("int").alias("size"), F.col("freq").alias("count"),
                                     (F.col("freq") / F.lit(n)).alias("support"))


def least_count(min_support: float, n: int) -> int:
    """The smallest count that is at least ``min_support`` of ``n``; 0.07 of 100 is 7, whatever its binary rounding."""
    return math.ceil(Decimal(str(min_support)) * n)


def outcome_rules(baskets: DataFrame, items: str, outcome: str, min_support: float) -> DataFrame:
    """Item sets found in at least ``min_support`` of all ``baskets``, as rules that predict boolean ``outcome``.

    FP-growth finds the sets. Their outcomes are counted over the distinct baskets
    that had the outcome: a basket's sets are grown item by item along the sets
    found, so a set that is rare among them is counted too. Baskets may be empty.
    """
    b = baskets.select(F.array_sort(F.array_distinct(F.coalesce(F.col(items), F.array().cast("array<string>")))).alias("items"),
                       F.col(outcome).alias("hit"))
    b = materialize(b, "baskets")
    n, hits = b.agg(F.count(F.lit(1)), F.count_if("hit")).first()
    if not n:
        return b.select(F.lit("").alias("items"), F.lit(0).alias("size"), *(F.lit(0).cast("long").alias(c) for c in ("visits", "returns")),
                        *(F.lit(0.0).alias(c) for c in ("support", "confidence", "lift"))).limit(0)
    found = FPGrowth(itemsCol="items", minSupport=(max(least_count(min_support, n), 1) - 0.5) / n).fit(b)
    sets = materialize(found.freqItemsets.select(F.array_sort("items").alias("set"), "freq"), "frequent_sets")
    single = sets.filter("size(set) = 1").select(F.col("set")[0].alias("item"))
    known = single.agg(F.collect_set("item")).scalar()  # at most 1 / min_support times the longest basket
    grown = (b.filter("hit").select(F.array_intersect("items", known).alias("items")).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
             .select("items", "n", F.explode("items").alias("item")).select("items", "n", F.array("item").alias("set")))
    counts = []
    for size in range(1, (sets.agg(F.max(F.size("set"))).first()[0] or 0) + 1):
        grown = materialize(grown, "grown_sets")
        counts.append(grown.groupBy("set").agg(F.sum("n").alias("returns")))
        longer = sets.filter(F.size("set") == size + 1).select(F.slice("set", 1, size).alias("set"), F.col("set").alias("longer"))
        grown = grown.join(longer, "set").filter(F.array_contains("items", F.element_at("longer", -1))).select("items", "n", F.col("longer").alias("set"))
    returns = reduce(DataFrame.unionByName, counts) if counts else sets.select("set", F.lit(0).alias("returns"))
    confidence = F.col("returns") / F.col("freq")
    return (sets.join(returns, "set", "left").withColumn("returns", F.coalesce("returns", F.lit(0)).cast("long"))
            .select(F.array_join("set", ITEM_SEP).alias("items"), F.size("set").alias("size"), F.col("freq").alias("visits"), "returns",
                    (F.col("freq") / F.lit(n)).alias("support"), confidence.alias("confidence"),
                    (confidence / F.lit(hits / n) if hits else F.lit(None).cast("double")).alias("lift")))


def _grown_sets(items: DataFrame, least: int, max_length: int) -> DataFrame:
    """(person, at, set): where each person has each item set of up to ``max_length`` items that ``least`` persons have.

    ``items`` has a row per person, visit and item. A set of k items is a set of
    k - 1 with a further, larger item of the same visit, so rare sets are never extended.
    """
    def common(rows: DataFrame) -> DataFrame:
        rows = materialize(rows, "visit_sets")
        kept = rows.select("set", "person").distinct().groupBy("set").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
        return materialize(rows.join(kept.select("set"), "set", "left_semi"), "common_sets")

    levels = [common(items.select("person", "at", F.array("item").alias("set")))]
    single = levels[0].select("person", "at", F.col("set")[0].alias("item"))
    for _ in range(1, max_length):
        longer = levels[-1].join(single, ["person", "at"]).filter(F.col("item") > F.element_at("set", -1))
        levels.append(common(longer.select("person", "at", F.array_append("set", F.col("item")).alias("set"))))
        if levels[-1].isEmpty():
            break
    return reduce(DataFrame.unionByName, levels)


def frequent_visit_sequences(visits: DataFrame, person: str, order: Sequence[str], items: str,
                             min_support: float, max_length: int) -> DataFrame:
    """Frequent ordered patterns of item sets over each person's visits: pattern ('a,b > c'), n_items, persons, support.

    ``visits`` holds one row per visit: the person, the columns that order the
    visits (unique within a person) and an array of items. A person has a pattern
    if its sets occur in that order in their visits, gaps allowed.

    Patterns grow set by set. For each person and pattern only the earliest visit
    that completes it is kept. A further set follows if its last occurrence comes
    later, which takes one row per person and set, however many visits there are.
    Only patterns that may grow further look up the exact next visit. No history
    is ever gathered in one row.
    """
    v = visits.select(F.struct(person).alias("person"), F.struct(*order).alias("at"), F.explode(F.array_distinct(items)).alias("item"))
    v = materialize(v.filter("item is not null"), "visit_items")
    n = v.select("person").distinct().count()
    least = max(least_count(min_support, n), 1)
    places = _grown_sets(v, least, max_length)
    spans = materialize(places.groupBy("person", "set").agg(F.min("at").alias("first"), F.max("at").alias("last")), "set_spans")
    size = F.aggregate("pattern", F.lit(0), lambda total, x: total + F.size(x))
    ends = spans.select("person", F.array("set").alias("pattern"), F.col("first").alias("at"))
    found = [ends.groupBy("pattern").agg(F.count(F.lit(1)).alias("persons"))]
    for _ in range(1, max_length):
        open_ends = ends.filter(size < max_length)
        followed = open_ends.join(spans.select("person", "set", "last"), "person").filter(
            (F.col("at") < F.col("last")) & (size + F.size("set") <= max_length))
        kept = materialize(followed.groupBy("pattern", "set").agg(F.count(F.lit(1)).alias("persons"))
                           .filter(F.col("persons") >= least), "longer_patterns")
        found.append(kept.select(F.concat("pattern", F.array("set")).alias("pattern"), "persons"))
        growing = kept.filter(size + F.size("set") < max_length).select("pattern", "set")
        if growing.isEmpty():
            break
        later = places.withColumnRenamed("at", "next")
        ends = materialize(open_ends.join(growing, "pattern").join(later, ["person", "set"]).filter(F.col("next") > F.col("at"))
                           .groupBy("person", "pattern", "set").agg(F.min("next").alias("at"))
                           .select("person", F.concat("pattern", F.array("set")).alias("pattern"), "at"), "pattern_ends")
    text = F.array_join(F.transform("pattern", lambda x: F.array_join(x, ",")), " > ")
    return reduce(DataFrame.unionByName, found).select(
        text.alias("pattern"), size.cast("int").alias("n_items"), "persons", (F.col("persons") / F.lit(n)).alias("support"))
