"""Data-entry checks: every table is read once, its bad rows are set aside and counted on the way."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from returnlens.sources.store import write_table


def set_aside(rows: DataFrame, checks: Mapping[str, Column], folder: str) -> list[tuple[str, int, int]]:
    """Write the rows that fail a check to ``folder`` and return (check, rows checked, bad rows).

    ``checks`` maps names to conditions that are true for bad rows. The result has
    check_name and record, the row as JSON, so that rows of any table fit. The rows
    are counted while they are written, in one pass.
    """
    bad = {name: F.coalesce(condition, F.lit(False)) for name, condition in checks.items()}
    seen = Observation()
    marked = rows.select(F.to_json(F.struct(*rows.columns)).alias("record"), *(test.alias(name) for name, test in bad.items()))
    marked = marked.observe(seen, F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(name)).alias(name) for name in bad))
    failed = F.array_compact(F.array(*(F.when(F.col(name), F.lit(name)) for name in bad)))
    write_table(marked.select(F.explode(failed).alias("check_name"), "record"), folder)
    counts = seen.get
    return [(name, counts["rows"], counts[name]) for name in bad]
