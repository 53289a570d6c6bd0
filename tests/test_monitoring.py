"""Routes, weekly signals, anonymous release, leakage search and fairness, against loops over made-up rows."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from returnlens.operators.fairness import error_rates
from returnlens.operators.leakage import single_column_auc
from returnlens.operators.pathways import return_routes, visits_after_missed
from returnlens.operators.surveillance import monday_of, weekly_signals

MONDAY = dt.date(2018, 1, 1)


def test_weekly_signals_equal_loop(spark):
    rng = random.Random(1)
    rows = [(rng.choice("AB"), rng.choice(["J10", "J11"]), rng.randrange(40), MONDAY + dt.timedelta(weeks=rng.randrange(30))) for _ in range(400)]
    rows += [("A", "J10", person, MONDAY + dt.timedelta(weeks=29)) for person in range(30)] * 2  # an outbreak, entered twice
    cases = {}
    for area, disease, person, week in rows:
        cases.setdefault((area, disease, week), set()).add(person)
    expected = {}
    for (area, disease, week), persons in cases.items():
        before = [len(cases.get((area, disease, week - dt.timedelta(weeks=k)), ())) for k in range(1, 9)]
        if week >= MONDAY + dt.timedelta(weeks=8):
            mean, spread = statistics.mean(before), statistics.stdev(before)
            expected[area, disease, week] = (len(persons), pytest.approx(mean), pytest.approx(spread), len(persons) >= 3 and len(persons) > mean + 3 * spread)
    got = weekly_signals(spark.createDataFrame(rows, "area string, disease string, person long, week date"), F.lit(MONDAY),
                         "area", "disease", "person", "week").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected
    assert next(r.signal for r in got if tuple(r)[:3] == ("A", "J10", MONDAY + dt.timedelta(weeks=29)))


def test_monday_of_sunday_and_monday(spark):
    times = spark.createDataFrame([(dt.datetime(2018, 1, 7, 23, 59),), (dt.datetime(2018, 1, 8),)], "t timestamp_ntz")
    assert [r[0] for r in times.select(monday_of(F.col("t"))).collect()] == [MONDAY, dt.date(2018, 1, 8)]


def test_routes_count_null_places_and_relate_to_all_visits(spark):
    rows = [(1, "A", True, 2.0, "B"), (1, "A", True, 5.0, "B"), (2, "A", False, 40.0, "B"), (3, "A", True, None, None),
            (4, None, True, 1.0, "B"), (5, "B", False, None, None)]
    visits = spark.createDataFrame(rows, "person_id long, here string, return_in_14 boolean, days_to_return double, there string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in return_routes(visits, {"place": ("here", "there")}).collect()}
    assert got == {("place", "A", "B"): (2, 1, 0.5, pytest.approx(1.0), 3.5), ("place", "A", None): (1, 1, 0.25, pytest.approx(1.5), None),
                   ("place", None, "B"): (1, 1, 1.0, pytest.approx(2.0), 1.0)}


def test_visit_after_missed_appointment(spark):
    day = lambda n, seconds=0: dt.datetime(2018, 5, 1) + dt.timedelta(days=n, seconds=seconds)
    valid = dt.datetime(2100, 12, 31)
    appointments = [(1, 1, day(0), "NO SHOW", "PATIENT", 1, valid, "X"), (2, 1, day(3), "CANCELED", "PATIENT", 1, valid, "X"),
                    (3, 2, day(0), "NO SHOW", "PATIENT", 1, valid, None), (4, 3, day(0), "NO SHOW", "PATIENT", 1, valid, "X"),
                    (5, 1, day(0), "CHECKED OUT", "PATIENT", 1, valid, "X"), (6, 1, day(0), "NO SHOW", "RESOURCE", 1, valid, "X"),
                    (7, 1, day(0), "NO SHOW", "PATIENT", 0, valid, "X"), (8, 1, day(0), "NO SHOW", "PATIENT", 1, day(9), "X")]
    encounters = [(10, 1, day(-1), "X"), (12, 1, day(0), "X"), (11, 1, day(0), "QCARE MAIN"), (11, 1, day(0), "QCARE MAIN"),
                  (13, 1, day(17), "X"), (14, 2, day(14), None), (15, 3, day(14, 1), "X")]
    got = visits_after_missed(
        spark.createDataFrame(appointments, "schedule_appointment_id long, person_id long, begin_ts timestamp_ntz, appointment_state string, "
                              "role_meaning string, active_indicator int, end_effective_ts timestamp_ntz, appointment_location string"),
        spark.createDataFrame(encounters, "encounter_id long, person_id long, begin_ts timestamp_ntz, nurse_unit string")).collect()
    assert {r[0]: (r.next_encounter_id, r.days_to_visit, r.followup) for r in got} == {
        1: (11, 0.0, "target unit"), 2: (13, 14.0, "same place"), 3: (14, 14.0, "other"), 4: (15, pytest.approx(14 + 1 / 86400), "none")}


def test_leaking_column_stands_out(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        hit = rng.random() < 0.4
        rows.append((i < 300, hit, "yes" if hit else None, rng.random(), None, float(i)))
    table = spark.createDataFrame(rows, "early boolean, hit boolean, leak string, noise double, empty double, never double")
    got = {r.column_name: r for r in single_column_auc(table, ["leak"], ["noise", "empty", "never"], "hit", F.col("early")).collect()}
    assert {r.n for r in got.values()} == {300}
    assert got["leak"].auc == 1.0 and 0.35 < got["noise"].auc < 0.65
    assert got["empty"].auc == 0.5  # one group
    assert got["never"].auc == 0.5  # later values occur in no earlier row, so all get the overall share
    later_only = single_column_auc(table.filter("not early"), ["leak"], ["noise"], "hit", F.col("early")).collect()
    assert [(r.n, r.auc) for r in later_only] == [(300, None)] * 2
    nothing = single_column_auc(table.limit(0), ["leak"], ["noise"], "hit", F.col("early")).collect()
    assert [(r.n, r.auc) for r in nothing] == [(0, None)] * 2


def test_error_rates_per_group(spark):
    rows = [("F", True, True, 0.9), ("F", True, False, 0.7), ("F", False, True, 0.2), ("F", False, False, 0.2), (None, True, True, 0.8)]
    table = spark.createDataFrame(rows, "sex string, flagged boolean, returned boolean, probability double")
    got = {r.level: tuple(r)[2:] for r in error_rates(table, ["sex"], "flagged", "returned", "probability").collect()}
    assert got == {"F": (4, 2, 2, 0.5, 0.5, pytest.approx(0.5)), None: (1, 1, 1, None, 0.0, pytest.approx(0.8))}
