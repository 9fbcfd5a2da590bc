"""Load forecasts against repeating the last week, and drift of usage groups on hand-made groups."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from loadlens.operators.drift import group_drift, pair_groups
from loadlens.operators.profiles import load_profiles
from loadlens.plans.forecast import forecast_load_job, load_shape_drift_job
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table

CENTRES = "group_id int, load array<double>"
GROUPS = "user_id long, week_id int, group_id int"


def test_forecast_beats_the_same_weekday_of_last_time(spark, sf001):
    cut, week = dt.date(2018, 8, 22), dt.timedelta(7)
    found = {(r.user_id, r.date): r for r in forecast_load_job(spark, sf001, cut).collect()}
    real = {(r.user_id, r.date): np.array(r.load) for r in load_profiles(read_table(spark, sf001, "meter_readings"))
            .select("user_id", "date", "load").collect()}
    users = {u for u, d in real if d < cut}
    assert set(found) == {(u, cut + dt.timedelta(i)) for u in users for i in range(7)}
    assert all(len(r.load) == 96 and min(r.load) >= 0 and math.isclose(r.total_load, sum(r.load) / 4, rel_tol=1e-9)
               for r in found.values())
    errors = []
    for (user, date), load in real.items():
        before = [real[user, date - i * week] for i in range(1, 5) if (user, date - i * week) in real]
        if cut <= date < cut + week and before:
            errors.append((abs(load - found[user, date].load).mean(), abs(load - before[0]).mean()))
    ours, last = np.mean(errors, axis=0)
    assert ours < last, (ours, last)


def test_groups_pair_with_the_smallest_total_distance(spark):
    rnd = np.random.default_rng(4)
    a, b = rnd.normal(size=(3, 5)), rnd.normal(size=(4, 5))
    frames = [spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(x)], CENTRES) for x in (a, b)]
    best = min(itertools.permutations(range(4), 3), key=lambda p: sum(math.dist(a[i], b[j]) for i, j in enumerate(p)))
    assert sorted(pair_groups(*frames)) == list(enumerate(best))
    assert sorted(pair_groups(*frames[::-1])) == sorted((j, i) for i, j in enumerate(best))


def test_drift_counts_weekdays_of_both_periods(spark):
    before = spark.createDataFrame([(1, 1, 0), (1, 2, 1), (1, 3, 1), (2, 1, 0), (3, 4, 2)], GROUPS)
    after = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 2, 0), (3, 4, 0)], GROUPS)
    got = {r.user_id: tuple(r)[1:] for r in group_drift(before, after, [(0, 1), (1, 0)]).collect()}
    assert got == {1: (2, 1, 0.5), 3: (1, 1, 1.0)}


def test_drift_job_agrees_with_the_tables_it_writes(spark, sf0001):
    got = load_shape_drift_job(spark, sf0001, n_init=2)
    store = TableStore(spark)
    tables = [store.read(f"{name}_{period}") for name in ("user_groups", "centroids") for period in ("before", "after")]
    again = group_drift(*tables[:2], pair_groups(*tables[2:]))
    assert sorted(got.collect()) == sorted(again.collect())
    assert got.where(~F.col("share").between(0, 1) | (F.col("weekdays") > 7)).isEmpty() and not got.isEmpty()


def test_a_period_without_days_has_no_drift(spark, sf0001):
    got = load_shape_drift_job(spark, sf0001, cut=dt.date(2019, 1, 1))
    assert got.columns == ["user_id", "weekdays", "changed", "share"] and got.isEmpty()
