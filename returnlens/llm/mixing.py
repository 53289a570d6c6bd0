"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target in words; its documents start with the same
fractional number of copies. Whole copies are certain, the fractions are rounded
together: two documents exchange mass, measured in words, until one of them is
taken or left, so a source's words stay at their target while each document
keeps its expected number of copies. Buckets of documents are rounded side by
side; the one undecided document of each goes up a reduction tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.rows import free_name, with_row_key
from returnlens.sources.store import materialize

BUCKET_ROWS = 20_000  # documents rounded by one task in a row
FAN_IN = 10_000  # undecided documents that meet in one place of the next level
MOST_TASKS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_copies: float) -> DataFrame:
    """``sizes`` (source, source_size) with a target for each source.

    Sources in code point order, null last, take the weights in turn. The total
    target is ``share`` times all sizes; a source gets at most ``most_copies``
    times its own size, and what it cannot take goes to the others by weight.
    Capped sources are those with the least room per weight, so running totals
    in that order show where the caps end.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    sources = sizes.withColumns({"place": place, "weight": weight, "room": F.col("source_size") * float(most_copies)})
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "place")
    so_far = by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = sources.withColumns({"turn": F.row_number().over(by_room), "level": (
        (F.sum("source_size").over(everyone) * share - F.sum("room").over(so_far) + F.col("room"))
        / (F.sum("weight").over(everyone) - F.sum("weight").over(so_far) + F.col("weight")))})
    uncapped = F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct("turn", "level"))
    level = F.coalesce(F.min(uncapped).over(everyone)["level"], F.lit(float("inf")))
    return sources.select("source", "source_size", "place", F.least("room", level * F.col("weight")).alias("target"))


def _draw(seed: int, *parts: int) -> float:
    return xxhash.xxh3_64_intdigest(repr(parts), seed) / 2**64


def exchange(left: tuple[int, float], right: tuple[int, float], draw: float) -> tuple[float, float]:
    """New fractions of two documents (size, fraction) after one exchange of words; one becomes 0 or 1.

    The words of both together and each one's expected fraction stay the same.
    """
    (a, p), (b, q) = left, right
    up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
    words = up if draw * (up + down) < down else -down
    whole = lambda x: round(x) if abs(x - round(x)) < 1e-9 else x
    return whole(p + words / a), whole(q - words / b)


def _round_buckets(seed: int, last: bool):
    """Rounds sorted rows of buckets; a bucket's undecided row keeps its fraction, or is drawn at the last level."""
    names = ["bucket", "row", "key", "size", "fraction"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None

        def leave() -> list[tuple]:
            if held is None or not last:
                return [held] if held else []
            return [(*held[:4], float(_draw(seed, held[2]) < held[4]))]

        for batch in batches:
            done = []
            for row in zip(*(batch[c].tolist() for c in names), strict=True):
                if held is None or held[0] != row[0]:
                    done += leave()
                    held = row
                    continue
                p, q = exchange(held[3:], row[3:], _draw(seed, held[2], row[2]))
                pair = [(*held[:4], p), (*row[:4], q)]
                done += [x for x in pair if x[4] in (0, 1)]
                held = next((x for x in pair if x[4] not in (0, 1)), None)
            yield pd.DataFrame(done, columns=names)
        yield pd.DataFrame(leave(), columns=names)
    return run


def _rounded(pending: DataFrame, width: int, tasks: int, seed: int) -> DataFrame:
    """(row, copies) for rows with a fraction: level by level until a source has one bucket."""
    results = []
    while True:
        ordered = (pending.repartition(tasks, "bucket")
                   .sortWithinPartitions("bucket", F.col("size").desc(), "key", "row"))
        level = materialize(ordered.mapInPandas(_round_buckets(seed, width == 1), pending.schema), "rounding_level")
        results.append(level.filter("fraction in (0, 1)").select("row", F.col("fraction").cast("int").alias("drawn")))
        if width == 1:
            return reduce(DataFrame.unionByName, results)
        width, tasks = -(-width // FAN_IN), -(-tasks // FAN_IN)
        index = F.floor(F.col("bucket").bitwiseAND(0xFFFFFFFF) / FAN_IN)
        pending = level.filter("fraction not in (0, 1)").withColumn(
            "bucket", F.shiftleft(F.shiftright("bucket", 32), 32) + index)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2,
                seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                drawn_by: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target, copies, taken.

    ``size`` is the number of words (null text: 0), ``taken`` is size times
    copies. A document gets at most ``most_copies`` copies. A null source is a
    source of its own. Draws depend on the seed and on ``drawn_by`` (the
    ids, unless given), so a rerun agrees.
    """
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.xxhash64(F.col(id_col) if drawn_by is None else drawn_by).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "document_sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most_copies)
    counts = sizes.select(F.col("source").alias("name"), F.ceil(F.col("documents") / BUCKET_ROWS).alias("buckets"))
    targets = materialize(targets.join(counts, F.col("source").eqNullSafe(F.col("name"))).drop("source"), "source_targets")
    width, buckets = targets.agg(F.max("buckets"), F.sum("buckets")).first()

    copies = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size"), 12)).otherwise(F.lit(0.0))
    rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("expected", copies).withColumn("sure", F.floor("expected")))
    pending = rows.filter("size > 0 and expected > sure").select(
        (F.shiftleft(F.col("place").cast("bigint"), 32) + F.expr("pmod(key, buckets)")).alias("bucket"),
        "row", "key", "size", (F.col("expected") - F.col("sure")).alias("fraction"))
    drawn = _rounded(pending, width or 1, min(buckets or 1, MOST_TASKS), seed)
    total = F.col("sure") + F.coalesce("drawn", F.lit(0))
    return rows.join(drawn, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", total.alias("copies"),
        (total * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; all columns stay.

    The draws follow the documents' ids and texts, not how the rows are partitioned.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    named = keyed.select(F.col(key).alias("key"), F.col(id_col).alias("name"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    mix = mix_sources(named, id_col="key", drawn_by=F.struct("name", "text"), **options)
    copies = mix.filter("copies > 0").select(F.col("key"), F.sequence(F.lit(1), F.col("copies")).alias("times"))
    times = free_name(keyed, "times")
    return keyed.join(copies.toDF(key, times), key).withColumn(times, F.explode(times)).drop(key, times)
