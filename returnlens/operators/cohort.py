"""Cohort and appointment extracts assembled from the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.nulls import in_set
from returnlens.functions.timeparts import between_inclusive, ts_literal, year_boundaries
from returnlens.operators.clean import latest_home_address
from returnlens.operators.joins import lookup
from returnlens.operators.returns import STUDY_END, STUDY_START, TARGET_UNITS

EXTRACT_COLUMNS = [
    "dts", "person_id", "encounter_id", "appointment_id", "active_indicator", "admit_age", "ethnicity",
    "language", "race", "marital_status", "sex", "religion", "street", "city", "state", "zip_code",
    "country", "building", "nurse_unit", "admit_type", "encounter_type", "reason_for_visit",
    "diagnosis_priority_seq", "icd", "diagnosis_type", "diagnosis_dsc"]

NOSHOW_COLUMNS = [
    "begin_ts", "admit_month", "admit_day", "admit_hour", "admit_day_of_week", "admit_age", "appt_status",
    "resource_dsc", "schedule_appointment_id", "active_indicator", "resource_type_flg", "dept",
    "appointment_location", "person_id", "financial_class", "ethnicity", "language", "marital_status",
    "race", "gender", "religion"]

# Appointment validity is judged against this instant unless another is given.
DEFAULT_AS_OF = "2020-04-01 00:00:00"


def cohort_extract(encounter: DataFrame, appointment: DataFrame, person: DataFrame, diagnosis: DataFrame,
                   street_address: DataFrame, units: Sequence[str] = TARGET_UNITS,
                   start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Visit-by-diagnosis rows of persons seen at the target units in the period.

    Persons: an encounter at a target unit in the period. Visits: their active
    patient-side appointments in the period, with demographics, the latest home
    address (visits without one are dropped), the encounter (if in the period)
    and its diagnoses. A diagnosis' code fields count only when the second
    source's patient id is the visit's person. Repeated copies of encounters and
    diagnoses are collapsed (map-side) before any join.
    """
    def in_period(c: str):
        return between_inclusive(F.col(c), start, end)

    cohort = (encounter.filter(in_set(F.col("nurse_unit"), units) & in_period("begin_ts"))
              .select("person_id").distinct())
    visits = (appointment
              .filter((F.col("role_meaning") == "PATIENT") & (F.col("active_indicator") == 1)
                      & in_period("begin_ts"))
              .select(F.col("begin_ts").alias("dts"), "person_id", "encounter_id",
                      F.col("schedule_appointment_id").alias("appointment_id"), "active_indicator")
              .join(cohort, on="person_id", how="left_semi"))
    persons = person.select("person_id", "birth_ts", F.col("ethnic_group").alias("ethnicity"), "language",
                            "race", "marital_status", "sex", "religion")
    home = latest_home_address(street_address, ties="smallest").drop("address_id")
    visits_enc = (encounter.filter(in_period("begin_ts"))
                  .select("encounter_id", "building", "nurse_unit", "admit_type", "encounter_type",
                          "reason_for_visit")
                  .distinct())
    diag = (diagnosis.select("diagnosis_id", "encounter_id", F.col("person_id").alias("d_person"),
                             "patient_id", "priority_seq", "diagnosis_type", "diagnosis_cd", "diagnosis_dsc")
            .distinct())
    v = (visits.join(persons, on="person_id", how="left")
               .join(home, on="person_id", how="inner")
               .join(visits_enc, on="encounter_id", how="left"))
    v = v.join(diag, (v["encounter_id"] == diag["encounter_id"]) & (v["person_id"] == diag["d_person"]),
               "left").drop(diag["encounter_id"])
    same_patient = F.coalesce(F.col("patient_id") == F.col("person_id"), F.lit(False))
    out = v.select(
        "dts", "person_id", "encounter_id", "appointment_id", "active_indicator",
        year_boundaries(F.col("birth_ts"), F.col("dts")).alias("admit_age"),
        "ethnicity", "language", "race", "marital_status", "sex", "religion", "street", "city", "state",
        "zip_code", "country", "building", "nurse_unit", "admit_type", "encounter_type", "reason_for_visit",
        F.col("priority_seq").alias("diagnosis_priority_seq"),
        F.when(same_patient, F.col("diagnosis_cd")).alias("icd"),
        "diagnosis_type",
        F.when(same_patient, F.col("diagnosis_dsc")).alias("diagnosis_dsc"))
    return out.distinct()


def noshow_extract(appointment: DataFrame, sched_resource: DataFrame, person: DataFrame,
                   encounter_plan: DataFrame, start: str, end: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Provider-side appointments in ``[start, end]`` with the patient side, department,
    financial class and demographics, for no-show modelling. Distinct rows."""
    a = appointment.filter(between_inclusive(F.col("begin_ts"), start, end)
                           & (F.col("active_indicator") == 1)
                           & (F.col("appointment_state") != "PENDING")
                           & (F.col("end_effective_ts") > ts_literal(as_of))
                           & (F.col("role_meaning") != "PATIENT"))
    a = a.select("begin_ts", "appointment_state", "resource_dsc", "schedule_appointment_id",
                 "active_indicator", "resource_cd", "schedule_event_id")
    res = lookup(sched_resource.select("resource_cd", "resource_type_flg", "dept"))
    pat = (appointment.filter(F.col("role_meaning") == "PATIENT")
           .select(F.col("schedule_id").alias("schedule_event_id"), "appointment_location",
                   "person_id", F.col("encounter_id").alias("p_encounter_id")))
    per = person.select("person_id", "birth_ts", F.col("ethnic_group").alias("ethnicity"), "language",
                        "marital_status", "race", F.col("sex").alias("gender"), "religion")
    plan = (encounter_plan.select(F.col("encounter_id").alias("p_encounter_id"), "financial_class")
            .distinct())
    v = (a.join(res, on="resource_cd", how="left")
          .join(pat, on="schedule_event_id", how="left")
          .join(per, on="person_id", how="left")
          .join(plan, on="p_encounter_id", how="left"))
    out = v.select(
        "begin_ts", F.month("begin_ts").alias("admit_month"), F.dayofmonth("begin_ts").alias("admit_day"),
        F.hour("begin_ts").alias("admit_hour"), F.date_format("begin_ts", "EEEE").alias("admit_day_of_week"),
        year_boundaries(F.col("birth_ts"), F.col("begin_ts")).alias("admit_age"),
        F.col("appointment_state").alias("appt_status"), "resource_dsc", "schedule_appointment_id",
        "active_indicator", "resource_type_flg", "dept", "appointment_location", "person_id",
        "financial_class", "ethnicity", "language", "marital_status", "race", "gender", "religion")
    return out.distinct()
