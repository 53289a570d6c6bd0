"""Visit sets, return labels and return classes.

A *return* is the same person's next visit (in time order, ties broken by
encounter id) within a window after a visit. Labels are computed over all
visits of the study period and only then restricted to the target units,
so a return anywhere counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.functions.nulls import in_set, safe_divide
from returnlens.functions.timeparts import MICROS_PER_DAY, between_inclusive, micros_between
from returnlens.operators.sequence import DEFAULT_BUCKET_DAYS, count_in_lookback, neighbour

# Nurse units whose visits form the cohort.
TARGET_UNITS = ("QCARE MAIN", "QCARE HEIGHTS", "QCARE WEST")
# Study period; the upper bound is midnight at the start of the last day.
STUDY_START = "2017-01-01 00:00:00"
STUDY_END = "2019-12-31 00:00:00"
RETURN_WINDOW_DAYS = 14

LABEL_COLUMNS = ["person_id", "encounter_id", "begin_ts", "nurse_unit", "return_in_14",
                 "days_to_return", "return_nurse_unit", "return_building"]
LABEL_SCHEMA = ("person_id bigint, encounter_id bigint, begin_ts timestamp_ntz, nurse_unit string, "
                "return_in_14 boolean, days_to_return double, return_nurse_unit string, return_building string")


def distinct_visits(encounter: DataFrame, start: str | None = STUDY_START,
                    end: str | None = STUDY_END, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per encounter_id, optionally in a period, projected to ``columns``.

    Repeated rows of an encounter are exact copies, so a plain distinct over
    the needed columns is the same as keeping one row per encounter_id; it
    runs as a hash aggregate that collapses copies map-side.
    """
    df = encounter
    if start is not None and end is not None:
        df = df.filter(between_inclusive(F.col("begin_ts"), start, end))
    if columns is not None:
        df = df.select(*dict.fromkeys(["encounter_id", *columns]))
    return df.distinct()


def round_days_half_up(gap_micros: Column) -> Column:
    """Gap in days rounded half-up to one decimal, computed exactly on integers."""
    tenths = F.floor((gap_micros * 10 + F.lit(MICROS_PER_DAY // 2)) / F.lit(MICROS_PER_DAY))
    return tenths.cast("double") / 10.0


def with_next_visit(visits: DataFrame, carry: Sequence[str] = ("nurse_unit", "building"),
                    bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Attach ``next`` (struct of begin_ts, encounter_id and ``carry``) and ``gap_us``."""
    v = neighbour(visits, ["person_id"], ["begin_ts", "encounter_id"], carry, out="next",
                  direction="next", bucket_days=bucket_days)
    return v.withColumn("gap_us", micros_between(F.col("begin_ts"), F.col("next.begin_ts")))


def label_from_gap(df: DataFrame, within_days: int = RETURN_WINDOW_DAYS,
                   label: str = "return_in_14") -> DataFrame:
    """Return flag, rounded gap and where the return happened.

    A next visit at the same instant counts as a return but has no gap and
    no return place.
    """
    gap = F.col("gap_us")
    distinct_next = gap.isNotNull() & (gap != 0)
    return df.withColumns({
        label: F.coalesce(gap <= F.lit(within_days * MICROS_PER_DAY), F.lit(False)),
        "days_to_return": F.when(distinct_next, round_days_half_up(gap)),
        "return_nurse_unit": F.when(distinct_next, F.col("next.nurse_unit")),
        "return_building": F.when(distinct_next, F.col("next.building")),
        "return_encounter_id": F.when(distinct_next, F.col("next.encounter_id")),
    })


def label_returns(encounter: DataFrame, units: Sequence[str] = TARGET_UNITS,
                  start: str = STUDY_START, end: str = STUDY_END,
                  within_days: int = RETURN_WINDOW_DAYS,
                  bucket_days: int = DEFAULT_BUCKET_DAYS, extra: Sequence[str] = ()) -> DataFrame:
    """Return labels of target-unit visits (one row per kept encounter_id).

    ``extra`` names further encounter columns to keep (for example building);
    ``return_encounter_id`` (the next visit, when not at the same instant) may
    also be asked for in ``extra``.
    """
    from_visit = [c for c in extra if c != "return_encounter_id"]
    cols = dict.fromkeys(["person_id", "encounter_id", "begin_ts", "nurse_unit", "building", *from_visit])
    visits = distinct_visits(encounter, start, end, list(cols))
    labelled = label_from_gap(with_next_visit(visits, bucket_days=bucket_days), within_days)
    return labelled.filter(in_set(F.col("nurse_unit"), units)).select(
        *dict.fromkeys([*LABEL_COLUMNS, *extra]))


def return_class(labels: DataFrame, units: Sequence[str] = TARGET_UNITS) -> DataFrame:
    """'target unit', 'other' or 'no return' for each labelled visit."""
    cls = (F.when(~F.col("return_in_14"), F.lit("no return"))
            .when(in_set(F.col("return_nurse_unit"), units), F.lit("target unit"))
            .otherwise(F.lit("other")))
    return (labels.withColumn("return_class", cls)
                  .withColumn("return_in_14_sdc", F.col("return_class") == F.lit("target unit")))


def rate_by_unit(labels: DataFrame) -> DataFrame:
    r = F.col("return_in_14")
    out = labels.groupBy("nurse_unit").agg(F.count_if(r).alias("returns"),
                                           F.count_if(~r).alias("non_returns"))
    return out.select("nurse_unit", "returns", "non_returns",
                      safe_divide(F.col("returns"), F.col("non_returns")).alias("ratio"),
                      safe_divide(F.col("returns"), F.col("returns") + F.col("non_returns")).alias("pct"))


def window_sweep(encounter: DataFrame, windows: Sequence[int] = (3, 7, 14, 21, 30, 60, 90),
                 units: Sequence[str] = TARGET_UNITS, start: str = STUDY_START,
                 end: str = STUDY_END, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Return rate for several windows in one pass over the gaps."""
    visits = distinct_visits(encounter, start, end, ["person_id", "begin_ts", "nurse_unit"])
    gaps = with_next_visit(visits, carry=(), bucket_days=bucket_days).filter(
        in_set(F.col("nurse_unit"), units))
    aggs = [F.count(F.lit(1)).alias("n_visits")]
    aggs += [F.count_if(F.coalesce(F.col("gap_us") <= F.lit(w * MICROS_PER_DAY), F.lit(False)))
             .alias(f"w{i}") for i, w in enumerate(windows)]
    wide = gaps.agg(*aggs)
    stack = ", ".join(f"{int(w)}, w{i}" for i, w in enumerate(windows))
    long = wide.selectExpr("n_visits", f"stack({len(windows)}, {stack}) AS (window_days, n_returns)")
    return long.select(F.col("window_days").cast("int"), "n_visits",
                       F.col("n_returns").cast("long"),
                       safe_divide(F.col("n_returns"), F.col("n_visits")).alias("rate"))


def days_since_last(encounter: DataFrame, lookback_days: int = 365,
                    bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Days since the person's previous visit and visits in the prior ``lookback_days``."""
    visits = distinct_visits(encounter, None, None, ["person_id", "begin_ts"])
    prev = neighbour(visits, ["person_id"], ["begin_ts", "encounter_id"], [], out="prev",
                     direction="previous", bucket_days=bucket_days)
    prev = prev.select("encounter_id", "person_id",
                       (micros_between(F.col("prev.begin_ts"), F.col("begin_ts")).cast("double")
                        / float(MICROS_PER_DAY)).alias("days_since_last"))
    counts = count_in_lookback(visits, ["person_id"], "encounter_id", "begin_ts", lookback_days,
                               out="visits_prior_365", bucket_days=bucket_days)
    return prev.join(counts, on="encounter_id", how="left")


def visits_per_person(labels: DataFrame, years: float = 3.0) -> DataFrame:
    r = F.col("return_in_14")
    return (labels.groupBy("person_id")
                  .agg(F.count(F.lit(1)).alias("visits"), F.bool_or(r).alias("any_return"),
                       F.count_if(r).alias("returns"))
                  .select("person_id", "visits", (F.col("visits") / F.lit(years)).alias("visits_per_year"),
                          "any_return", "returns"))
