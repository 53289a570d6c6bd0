"""Null-aware column helpers.

The source data follows rules that Spark's defaults do not: a membership
test never yields unknown, concatenation treats a missing part as empty,
division by zero gives no value, and zero-padding never cuts a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_set(col: Column, values: Iterable, null_matches: bool = False) -> Column:
    """True/False membership; a null value is False unless ``null_matches``."""
    values = [v for v in values if v is not None]
    test = F.coalesce(col.isin(values), F.lit(False)) if values else F.lit(False)
    if null_matches:
        test = test | col.isNull()
    return test


def concat_blank(*cols: Column, sep: str = " ") -> Column:
    """Join parts with ``sep``; a null part counts as the empty string (the separator stays)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat(*parts)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as double; null when the denominator is null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def pad_zeros(col: Column, width: int) -> Column:
    """Left-pad with zeros up to ``width``; longer values stay unchanged (never cut)."""
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)
