"""Return labels against a brute-force computation over literal visits."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from returnlens.operators import returns as R
from returnlens.operators.sequence import count_in_lookback, neighbour

SCHEMA = "encounter_id long, person_id long, begin_ts timestamp_ntz, nurse_unit string, building string"
T0 = dt.datetime(2018, 1, 1, 8, 0)


def visits_with_edge_cases():
    """Made-up visits: same-instant pairs, gaps of exactly 14 days and 14 days + 1 s,
    a visit at the period's end, repeated copies, a person with many visits."""
    rows = [
        (1, 10, T0, "QCARE MAIN", "B1"),
        (2, 10, T0, "ELSEWHERE", "B2"),                                   # same instant
        (3, 10, T0 + dt.timedelta(days=14), "QCARE WEST", "B3"),          # exactly 14 days after 2
        (4, 10, T0 + dt.timedelta(days=28, seconds=1), "QCARE WEST", None),  # 14 d + 1 s after 3
        (5, 20, dt.datetime(2019, 12, 31), "QCARE HEIGHTS", "B1"),        # last instant of the period
        (6, 20, dt.datetime(2019, 12, 20), None, "B1"),
        (7, 30, T0, None, None),
        (7, 30, T0, None, None),                                          # exact copy
        (8, 40, dt.datetime(2016, 12, 31, 23, 59), "QCARE MAIN", "B1"),  # before the period
    ]
    rng = random.Random(5)
    for i in range(300):  # one very frequent visitor
        rows.append((100 + i, 50, T0 + dt.timedelta(hours=rng.randrange(0, 20000)),
                     rng.choice(["QCARE MAIN", "QCARE WEST", "OTHER", None]), rng.choice(["B1", "B2", None])))
    return rows


def brute_force_labels(rows, within_days=14):
    lo, hi = dt.datetime(2017, 1, 1), dt.datetime(2019, 12, 31)
    visits = sorted(set(r for r in rows if lo <= r[2] <= hi), key=lambda r: (r[1], r[2], r[0]))
    out = {}
    for i, v in enumerate(visits):
        nxt = visits[i + 1] if i + 1 < len(visits) and visits[i + 1][1] == v[1] else None
        if v[3] not in R.TARGET_UNITS:
            continue
        gap = (nxt[2] - v[2]) if nxt else None
        ret = gap is not None and gap <= dt.timedelta(days=within_days)
        distinct_next = gap is not None and gap != dt.timedelta(0)
        days = None
        if distinct_next:
            us = gap // dt.timedelta(microseconds=1)
            days = ((us * 10 + 43_200_000_000) // 86_400_000_000) / 10.0
        out[v[0]] = (v[1], ret, days, nxt[3] if distinct_next else None, nxt[4] if distinct_next else None)
    return out


@pytest.mark.parametrize("bucket_days", [1, 7, 30, 100000])
def test_labels_equal_brute_force_for_any_bucket_width(spark, bucket_days):
    rows = visits_with_edge_cases()
    got = R.label_returns(spark.createDataFrame(rows, SCHEMA), bucket_days=bucket_days).collect()
    want = brute_force_labels(rows)
    assert {r.encounter_id: (r.person_id, r.return_in_14, r.days_to_return, r.return_nurse_unit,
                             r.return_building) for r in got} == want
    assert len(got) == len(want)


def test_edge_cases_of_the_window(spark):
    got = {r.encounter_id: r for r in R.label_returns(spark.createDataFrame(visits_with_edge_cases(), SCHEMA)).collect()}
    assert got[1].return_in_14 and got[1].days_to_return is None and got[1].return_nurse_unit is None
    assert got[4].return_in_14 is False  # last visit of the person
    assert got[5].return_in_14 is False
    assert 8 not in got and 2 not in got


def test_labels_do_not_depend_on_row_order(spark):
    rows = visits_with_edge_cases()
    a = R.label_returns(spark.createDataFrame(rows, SCHEMA))
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    b = R.label_returns(spark.createDataFrame(shuffled, SCHEMA).repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_previous_neighbour_and_lookback_match_plain_windows(spark):
    rows = visits_with_edge_cases()
    v = R.distinct_visits(spark.createDataFrame(rows, SCHEMA), None, None, ["person_id", "begin_ts"])
    w = Window.partitionBy("person_id").orderBy("begin_ts", "encounter_id")
    plain = v.withColumn("p", F.lag("encounter_id").over(w)).select("encounter_id", "p")
    for bucket_days in (1, 3, 100000):
        split = neighbour(v, ["person_id"], ["begin_ts", "encounter_id"], [], out="prev", direction="previous",
                          bucket_days=bucket_days).select("encounter_id", F.col("prev.encounter_id").alias("p"))
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0

    vs = v.collect()
    for bucket_days in (1, 10, 100000):
        counts = {r[0]: r[1] for r in count_in_lookback(v, ["person_id"], "encounter_id", "begin_ts", 365, "n",
                                                        bucket_days=bucket_days).collect()}
        assert len(counts) == len(vs)
        for r in vs:
            want = sum(1 for o in vs if o.person_id == r.person_id and o.encounter_id != r.encounter_id
                       and r.begin_ts - dt.timedelta(days=365) <= o.begin_ts <= r.begin_ts)
            assert counts[r.encounter_id] == want


def test_return_class(spark):
    labels = spark.createDataFrame(
        [(1, True, "QCARE MAIN"), (2, True, "ER"), (3, False, None), (4, True, None)],
        "encounter_id long, return_in_14 boolean, return_nurse_unit string")
    got = {r.encounter_id: r.return_class for r in R.return_class(labels).collect()}
    assert got == {1: "target unit", 2: "other", 3: "no return", 4: "other"}


def test_window_sweep_is_monotone(spark):
    enc = spark.createDataFrame(visits_with_edge_cases(), SCHEMA)
    rates = [r.n_returns for r in R.window_sweep(enc).orderBy("window_days").collect()]
    assert rates == sorted(rates)


def test_label_job_reads_the_visits_at_most_three_times(spark, tmp_path):
    spark.createDataFrame(visits_with_edge_cases(), SCHEMA).write.parquet(str(tmp_path / "visits"))
    labels = R.label_returns(spark.read.parquet(str(tmp_path / "visits")))
    plan = labels._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("Relation [") <= 3


def test_visits_without_a_person_follow_one_another(spark):
    day = dt.datetime(2018, 3, 1)
    rows = [(1, None, day), (2, None, day + dt.timedelta(days=5)), (3, 7, day)]
    v = spark.createDataFrame(rows, "encounter_id bigint, person_id bigint, begin_ts timestamp_ntz")
    got = neighbour(v, ["person_id"], ["begin_ts", "encounter_id"], [], "next")
    assert {r.encounter_id: r.next and r.next.encounter_id for r in got.collect()} == {1: 2, 2: None, 3: None}
