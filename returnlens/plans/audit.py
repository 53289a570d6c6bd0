"""Audit of how visits, addresses and diagnoses were entered."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import clean as C
from returnlens.operators.audit import set_aside
from returnlens.sources.store import output_path
from returnlens.sources.tables import Tables


def data_entry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and bad rows per data-entry check; the bad rows are written for correction."""
    t = Tables(spark, tables_dir)
    sites = t["facility_site"].select("building", F.lit(True).alias("known")).distinct()
    visits = t["encounter"].distinct().join(sites, "building", "left")
    units = (t["encounter"].filter("nurse_unit is not null").groupBy("nurse_unit")
             .agg(F.count_distinct("building").alias("buildings")))
    homes = C.latest_home_address(t["street_address"]).withColumn("entered_street", F.col("street"))
    # A diagnosis belongs to its person if some visit has both its encounter and its person.
    owners = t["encounter"].select("encounter_id", "person_id").distinct().withColumn("owned", F.lit(True))
    diagnoses = t["diagnosis"].distinct().join(owners, ["encounter_id", "person_id"], "left")
    parts = [
        (visits, {"zero_encounter_id": F.col("encounter_id") == 0, "unknown_building": F.col("known").isNull()}),
        (units, {"unit_in_many_buildings": F.col("buildings") > 1}),
        (C.clean_address(homes), {"po_box_as_home": F.col("po_box"),
                                  "care_of_as_street": F.upper("entered_street").rlike("C/O|ATTN")}),
        (diagnoses, {"other_patient": F.col("patient_id") != F.col("person_id"), "wrong_person": F.col("owned").isNull()}),
    ]
    base = output_path(spark, "data_entry_audit")
    found = [row for k, (rows, checks) in enumerate(parts) for row in set_aside(rows, checks, os.path.join(base, f"part={k}"))]
    counts = spark.createDataFrame(found, "check_name string, n_checked bigint, n_bad bigint")
    return counts.withColumn("pct", F.try_divide(F.col("n_bad") * 100.0, F.col("n_checked")))
