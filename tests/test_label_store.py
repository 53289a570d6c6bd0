"""Merging visit batches into the label table equals a full rebuild, in any order."""

import datetime as dt
import os
import random
import tempfile

from returnlens.operators import returns as R
from returnlens.streaming.label_store import ReturnLabelStore
from returnlens.streaming.return_labels import run_until_caught_up

SCHEMA = ("encounter_id long, person_id long, begin_ts timestamp_ntz, nurse_unit string, building string, "
          "reason_for_visit string")


def made_up_visits(n=400, seed=9):
    rng = random.Random(seed)
    t0 = dt.datetime(2017, 1, 1)
    return [(i, rng.randrange(25), t0 + dt.timedelta(hours=rng.randrange(26000)),
             rng.choice(["QCARE MAIN", "QCARE WEST", "ER", None]), rng.choice(["B1", "B2", None]), "x")
            for i in range(n)]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merges_in_any_order_equal_batch_labels(spark):
    rows = made_up_visits()
    full = R.label_returns(spark.createDataFrame(rows, SCHEMA))
    shuffled = rows[:]
    random.Random(2).shuffle(shuffled)
    store = ReturnLabelStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t"))
    for i in range(0, len(shuffled), 90):
        store.merge(spark.createDataFrame(shuffled[i:i + 90], SCHEMA))
    store.merge(spark.createDataFrame(shuffled[:50], SCHEMA))
    labels = store.labels()
    assert same(labels, full)
    assert labels.count() == labels.select("encounter_id").distinct().count()
    store.merge(spark.createDataFrame(shuffled[:50], SCHEMA))
    assert same(store.labels(), full)


def test_stream_restart_gives_batch_labels(spark):
    rows = made_up_visits(300, seed=4)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "in")
    df = spark.createDataFrame(rows, SCHEMA)
    store = ReturnLabelStore(spark, os.path.join(base, "sink"))
    df.filter("encounter_id % 2 = 0").coalesce(1).write.parquet(os.path.join(src, "p0"))
    run_until_caught_up(spark, src + "/*", df.schema, store, os.path.join(base, "ckpt"))
    df.filter("encounter_id % 2 = 1").coalesce(1).write.parquet(os.path.join(src, "p1"))
    df.filter("encounter_id < 40").coalesce(1).write.parquet(os.path.join(src, "p2"))
    out = run_until_caught_up(spark, src + "/*", df.schema, store, os.path.join(base, "ckpt"))
    assert same(out, R.label_returns(df))


def test_changed_visits_replace_their_rows(spark):
    rows = made_up_visits(200, seed=6)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = ReturnLabelStore(spark, os.path.join(base, "t"))
    store.merge(spark.createDataFrame(rows, SCHEMA))
    main = [i for i, r in enumerate(rows) if r[3] == "QCARE MAIN"]
    left_unit, left_period, new_building, new_time, new_person = main[:5]
    changed = {
        left_unit: (*rows[left_unit][:3], "ER", *rows[left_unit][4:]),
        left_period: (*rows[left_period][:2], dt.datetime(2031, 1, 1), *rows[left_period][3:]),
        new_building: (*rows[new_building][:4], "B9", "x"),
        new_time: (*rows[new_time][:2], rows[new_time][2] + dt.timedelta(days=3), *rows[new_time][3:]),
        new_person: (rows[new_person][0], 99, *rows[new_person][2:]),
    }
    store.merge(spark.createDataFrame(list(changed.values()), SCHEMA))
    now = [changed.get(i, r) for i, r in enumerate(rows)]
    full = R.label_returns(spark.createDataFrame(now, SCHEMA))
    assert same(store.labels(), full)

    touched = {rows[i][1] for i in changed} | {99}
    written = spark.read.parquet(os.path.join(base, "t", "labels")).filter("version = 1 AND person_id IS NOT NULL")
    assert {r.person_id for r in written.select("person_id").distinct().collect()} <= touched

    # A visit that has moved on to another person does not come back when its first person is labelled again.
    store.merge(spark.createDataFrame([r for r in now if r[1] == rows[new_person][1]][:1], SCHEMA))
    assert same(store.labels(), full)
    copy = store.compacted(os.path.join(base, "copy"))
    assert same(copy.labels(), full)
    copy.merge(spark.createDataFrame(now[:20], SCHEMA))
    assert same(copy.labels(), full)
