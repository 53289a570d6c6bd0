"""Where people go next: routes of returning patients and visits that follow a missed appointment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.nulls import in_set, safe_divide
from returnlens.functions.timeparts import MICROS_PER_DAY, between_inclusive, micros_between, ts_literal
from returnlens.operators.cohort import DEFAULT_AS_OF
from returnlens.operators.history import first_after
from returnlens.operators.returns import RETURN_WINDOW_DAYS, STUDY_END, STUDY_START, TARGET_UNITS

MISSED_STATES = ("NO SHOW", "CANCELED")


def return_routes(visits: DataFrame, views: dict[str, tuple[str, str]]) -> DataFrame:
    """Returns, persons, share, lift and median gap per view, origin and destination.

    ``visits`` has person_id, return_in_14 and days_to_return; ``views`` maps a
    view's name to its columns of origin and destination. Null is a value of its
    own. ``share`` is the part of all visits of the origin that return to the
    destination, ``lift`` compares it with the same part of all visits. All
    views share one aggregation; totals come from its small result. Gaps of
    returns have one decimal and a bounded length, so exact medians need few values.
    """
    returned = F.col("return_in_14")
    routes = F.explode(F.array(*(F.struct(F.lit(view).alias("view"), F.col(origin).alias("origin"),
                                          F.when(returned, F.col(destination)).alias("destination"))
                                 for view, (origin, destination) in views.items())))
    counted = (visits.select("person_id", "return_in_14", F.when(returned, F.col("days_to_return")).alias("days"), routes.alias("r"))
               .groupBy("r.view", "r.origin", "r.destination", "return_in_14")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("person_id").alias("persons"), F.median("days").alias("median_days")))
    from_origin = F.sum("n").over(Window.partitionBy("view", "origin"))
    to_destination = F.sum(F.when(returned, F.col("n"))).over(Window.partitionBy("view", "destination"))
    everywhere = F.sum("n").over(Window.partitionBy("view"))
    out = counted.withColumns({"share": safe_divide(F.col("n"), from_origin), "usual": safe_divide(to_destination, everywhere)})
    return out.filter(returned).select("view", "origin", "destination", F.col("n").alias("returns"), "persons", "share",
                                       safe_divide(F.col("share"), F.col("usual")).alias("lift"), "median_days")


def visits_after_missed(appointment: DataFrame, encounter: DataFrame, units: Sequence[str] = TARGET_UNITS,
                        start: str = STUDY_START, end: str = STUDY_END, as_of: str = DEFAULT_AS_OF,
                        within_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Each missed or cancelled appointment with the person's next visit and where it took place.

    The next visit may begin with the appointment and is given however late it
    comes; ``followup`` counts it only within ``within_days``.
    """
    missed = appointment.filter(
        (F.col("role_meaning") == "PATIENT") & (F.col("active_indicator") == 1) & F.col("appointment_state").isin(*MISSED_STATES)
        & (F.col("end_effective_ts") > ts_literal(as_of)) & between_inclusive(F.col("begin_ts"), start, end)
    ).select("schedule_appointment_id", "person_id", "begin_ts", "appointment_state", "appointment_location")
    visits = encounter.filter(F.col("person_id").isNotNull() & (F.col("begin_ts") >= ts_literal(start)))
    seen = first_after(missed, "begin_ts", visits, "begin_ts", ["person_id"],
                       {"next": F.struct("begin_ts", "encounter_id", "nurse_unit")})
    gap, unit = micros_between(F.col("begin_ts"), F.col("next.begin_ts")), F.col("next.nurse_unit")
    followup = (F.when(gap.isNull() | (gap > within_days * MICROS_PER_DAY), "none")
                .when(unit == F.col("appointment_location"), "same place")
                .when(in_set(unit, units), "target unit").otherwise("other"))
    return seen.select("schedule_appointment_id", "person_id", "begin_ts", "appointment_state",
                       F.col("next.encounter_id").alias("next_encounter_id"),
                       (gap.cast("double") / MICROS_PER_DAY).alias("days_to_visit"), followup.alias("followup"))
