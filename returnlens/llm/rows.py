"""Row keys for tables whose own ids may be null or repeated."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.sources.store import materialize


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (case ignored)."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number per row, stored so that later reads see the same numbers."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "keyed_rows")


def repeatable_id(id_col: str, text_col: str, key: str) -> Column:
    """A unique id whose order follows the document's own id and text; the row number only separates repeated rows."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.col(key).alias("key"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of ``rows`` rows, to bound what a task derives from texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
