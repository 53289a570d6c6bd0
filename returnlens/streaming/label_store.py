"""A return-label table kept up to date by merging batches of visits.

Layout under ``base`` (a folder on shared storage):

* ``visits/version=n``  the visits of the n-th merge, one row per encounter_id;
* ``labels/version=n``  the labels that this merge changed or confirmed.

Of all rows of an encounter_id the one with the highest version counts, so a
re-sent visit replaces its earlier row, also when its time, place or person has
changed. A merge appends the batch, then labels the visits of the persons that
the batch's visits belong to or belonged to; other persons' rows are not written
again. A visit that has no label (any more) gets a row without ``return_in_14``.

Nothing is ever overwritten: a merge that fails half way can simply be run again,
merging a batch twice changes no label, and a result that is being read stays
valid. ``compacted`` copies the current rows into a new store when many versions
have gathered.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.nulls import in_set
from returnlens.functions.timeparts import between_inclusive
from returnlens.operators import returns as R

# begin_ts comes first: of different rows of one visit in one batch, the one with the latest time counts.
VISIT_COLUMNS = ["begin_ts", "person_id", "nurse_unit", "building"]


def latest(rows: DataFrame) -> DataFrame:
    """The row with the highest version of every encounter_id."""
    rest = [c for c in rows.columns if c not in ("encounter_id", "version")]
    newest = rows.groupBy("encounter_id").agg(F.max(F.struct("version", *rest)).alias("row"))
    return newest.select("encounter_id", *(F.col("row")[c].alias(c) for c in rest))


class ReturnLabelStore:
    def __init__(self, spark: SparkSession, base: str, units: Sequence[str] = R.TARGET_UNITS,
                 start: str = R.STUDY_START, end: str = R.STUDY_END, within_days: int = R.RETURN_WINDOW_DAYS):
        self.spark = spark
        self.base = base
        self.units, self.start, self.end, self.within_days = tuple(units), start, end, within_days

    def _stored(self, part: str) -> DataFrame | None:
        """All versions of ``visits`` or ``labels``; None before the first merge."""
        try:
            return self.spark.read.parquet(os.path.join(self.base, part))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _append(self, rows: DataFrame, part: str, version: int) -> None:
        (rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version")
         .parquet(os.path.join(self.base, part)))

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of encounter rows (any order, copies allowed; encounter_id must not be null)."""
        stored = self._stored("visits")
        version = 0 if stored is None else (stored.agg(F.max("version")).first()[0] or 0) + 1
        self._append(latest(batch.select("encounter_id", *VISIT_COLUMNS, F.lit(version).alias("version"))),
                     "visits", version)
        visits = self._current_visits(version).persist()
        try:
            self._append(self._labels_of(visits), "labels", version)
        finally:
            visits.unpersist()

    def _current_visits(self, version: int) -> DataFrame:
        """The latest visits of all persons whom the visits of ``version`` belong to or belonged to."""
        visits = self._stored("visits").withColumn("person", F.struct("person_id"))  # a struct matches null to null
        sent = visits.filter(F.col("version") == version).select("encounter_id")
        persons = visits.join(sent, "encounter_id", "left_semi").select("person").distinct()
        theirs = visits.join(persons, "person", "left_semi").select("encounter_id").distinct()
        # A visit may have moved to another person since, so its latest row decides.
        current = latest(visits.join(theirs, "encounter_id", "left_semi"))
        return current.join(persons, "person", "left_semi").drop("person")

    def _labels_of(self, visits: DataFrame) -> DataFrame:
        """Label columns of every visit; ``return_in_14`` is null outside the period and the target units."""
        in_period = F.coalesce(between_inclusive(F.col("begin_ts"), self.start, self.end), F.lit(False))
        labelled = R.label_from_gap(R.with_next_visit(visits.filter(in_period)), self.within_days)
        labelled = labelled.withColumn("return_in_14", F.when(in_set(F.col("nurse_unit"), self.units), F.col("return_in_14")))
        return labelled.select(*R.LABEL_COLUMNS).unionByName(
            visits.filter(~in_period).select("encounter_id"), allowMissingColumns=True)

    def labels(self) -> DataFrame:
        """The current labels, one row per target-unit visit."""
        stored = self._stored("labels")
        if stored is None:
            return self.spark.createDataFrame([], R.LABEL_SCHEMA)
        return latest(stored).filter("return_in_14 IS NOT NULL").select(*R.LABEL_COLUMNS)

    def compacted(self, base: str) -> ReturnLabelStore:
        """A copy under the new folder ``base`` that holds every visit and label once."""
        copy = ReturnLabelStore(self.spark, base, self.units, self.start, self.end, self.within_days)
        for part in ("visits", "labels"):
            stored = self._stored(part)
            if stored is not None:
                copy._append(latest(stored), part, 0)
        return copy
