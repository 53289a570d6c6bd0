"""Access to the warehouse tables of one extract folder.

Each table is one parquet dataset named ``<name>.parquet`` under a base
folder. Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the number of visits.
FACT_TABLES = ("person", "encounter", "appointment", "diagnosis", "street_address",
               "geocode_ref", "encounter_plan")
# Fixed-size lookups; small enough to broadcast (sizes checked in operators.joins).
LOOKUP_TABLES = ("sched_resource", "facility_site", "tract_stats", "rural_urban", "icd_dictionary")


class Tables:
    """Lazy accessor: ``Tables(spark, base)["encounter"]`` reads ``base/encounter.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, tables: str | Tables) -> Tables:
        """``tables`` itself if it is an accessor, so that jobs can share results stored in it; else one for the folder."""
        return tables if isinstance(tables, Tables) else cls(spark, tables)

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def memo(self, name: str, build):
        """Build a derived DataFrame once per accessor (same plan object reused within a job)."""
        key = f"derived:{name}"
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def put(self, name: str, result: DataFrame) -> DataFrame:
        """Let ``memo`` and ``known`` use ``result`` from now on."""
        self._cache[f"derived:{name}"] = result
        return result

    def known(self, name: str) -> DataFrame | None:
        """A result stored by ``memo`` or ``put``."""
        return self._cache.get(f"derived:{name}")

    def __contains__(self, name: str) -> bool:
        return name in self._cache or os.path.exists(self.path(name))
