"""Join helpers: null-safe keys and lookup joins.

Lookup tables are not broadcast by hint. Spark broadcasts a join side only
when its estimated size (from the parquet files, after pruning) is below
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
the real size at run time; above the threshold it keeps the shuffle join.
That is the size check, with the fallback, for every lookup join here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup(dim: DataFrame) -> DataFrame:
    """A lookup side, left to Spark's size-checked broadcast decision (see module doc)."""
    return dim


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (kept as a hashable join key)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
