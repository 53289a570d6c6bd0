"""Neighbour lookups and look-back counts within a partition, split by time.

A plain ``lead`` over ``partitionBy(person)`` sends all rows of one person
to one task. A very frequent visitor (or a bad key that collects a large
share of all rows) then becomes one huge sorted partition. These helpers
cut every partition into time buckets, alike for all persons:

1. the neighbour is found inside ``(partition, bucket)``;
2. the first (last) row of each bucket is found by an aggregate, one row
   per bucket, and the bucket summaries are ordered per partition (one row
   per person and day with visits, whatever the number of visits);
3. rows at a bucket edge take their neighbour from the next (previous)
   non-empty bucket.

The result equals the unsplit window exactly, for any bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.timeparts import MICROS_PER_DAY, epoch_micros

DEFAULT_BUCKET_DAYS = 1


def time_bucket(partition: Sequence[str], micros: Column, bucket_days: int) -> Column:
    """Partition and bucket number as one struct, so that a join on it matches null to null."""
    return F.struct(*partition, F.floor(micros / F.lit(bucket_days * MICROS_PER_DAY)).alias("bucket"))


def _along(piece: str, partition: Sequence[str]):
    """Window over the buckets of a partition, in time order."""
    return Window.partitionBy(*(F.col(piece)[k] for k in partition)).orderBy(F.col(piece)["bucket"])


def neighbour(df: DataFrame, partition: Sequence[str], order: Sequence[str], carry: Sequence[str],
              out: str, direction: str = "next", bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Add struct column ``out`` with ``order + carry`` fields of the following (``next``)
    or preceding (``previous``) row of the same partition, ordered by ``order``.

    ``order[0]`` must be a non-null timestamp; ``order`` must be unique within a
    partition for a deterministic result. Rows without a neighbour get null.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    step, edge_row = (F.lead, F.min) if direction == "next" else (F.lag, F.max)
    rec = F.struct(*dict.fromkeys([*order, *carry]))
    piece, local, edge, cross = "_nb_piece", "_nb_local", "_nb_edge", "_nb_cross"
    rows = df.withColumn(piece, time_bucket(partition, epoch_micros(F.col(order[0])), bucket_days))
    edges = rows.groupBy(piece).agg(edge_row(rec).alias(edge))
    edges = edges.select(piece, step(edge).over(_along(piece, partition)).alias(cross))
    inside = rows.withColumn(local, step(rec).over(Window.partitionBy(piece).orderBy(*order)))
    return inside.join(edges, piece, "left").withColumn(out, F.coalesce(local, cross)).drop(piece, local, cross)


def count_in_lookback(df: DataFrame, partition: Sequence[str], key: str, ts: str, days: int,
                      out: str, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """One row per ``key`` with ``out`` = number of *other* rows of the same partition
    whose ``ts`` lies in ``[ts - days, ts]`` (same-instant rows count).

    The count is a difference of running counts, N(<= ts) - N(< ts - days). Each
    is a prefix over the partition's buckets plus a running count inside one
    bucket, so no task ever holds a whole partition.
    """
    t = epoch_micros(F.col(ts))
    real = df.select(*partition, key, t.alias("_t"), F.lit(1).alias("_real"))
    probe = df.select(*partition, key, (t - F.lit(days * MICROS_PER_DAY)).alias("_t"), F.lit(0).alias("_real"))
    events = real.unionByName(probe).withColumn("_piece", time_bucket(partition, F.col("_t"), bucket_days))

    before = _along("_piece", partition).rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("_piece").agg(F.sum("_real").alias("_n")).select(
        "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))

    inside = Window.partitionBy("_piece").orderBy("_t")
    upto = inside.rangeBetween(Window.unboundedPreceding, 0)
    below = inside.rangeBetween(Window.unboundedPreceding, -1)
    within = (F.when(F.col("_real") == 1, F.sum("_real").over(upto))
              .otherwise(F.coalesce(F.sum("_real").over(below), F.lit(0))))
    total = F.col("_base") + F.col("_within")
    return (events.withColumn("_within", within).join(earlier, "_piece")
            .groupBy(key).agg(F.sum(F.when(F.col("_real") == 1, total).otherwise(-total)).alias("_count"))
            .select(key, (F.col("_count") - 1).cast("long").alias(out)))
