"""Literal columns built as one SQL expression.

``F.lit`` of a Python list creates one JVM literal per element; for lists of
hundreds of numbers that dominates the time to build a query. These helpers
write the whole array as one expression instead, with every value exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Iterable[float]) -> Column:
    """A constant ``array<double>`` holding ``values`` exactly (shortest round-trip text)."""
    parts = [f"CAST('{float(v)!r}' AS DOUBLE)" for v in values]
    if not parts:
        return F.array().cast("array<double>")
    return F.expr(f"array({', '.join(parts)})")
