"""Load-profile operators against reference SQL and hand-sized cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from loadlens.functions.rounding import nearest_long
from loadlens.operators import profiles as P
from loadlens.plans import profiles as jobs
from loadlens.sources.tables import SCHEMAS
from loadlens.streaming import profiles as stream

QUERIES = [
    (jobs.load_profiles_lazy, P.LOAD_PROFILES_SQL),
    (jobs.resample_slots_job, P.RESAMPLE_SLOTS_SQL),
    (jobs.day_pivot_job, P.DAY_PIVOT_SQL),
    (jobs.gap_fill_job, P.GAP_FILL_SQL),
    (jobs.daily_load_stats_job, P.DAILY_LOAD_STATS_SQL),
    (jobs.hourly_load_job, P.HOURLY_LOAD_SQL),
    (jobs.retention_funnel_job, P.RETENTION_FUNNEL_SQL),
    (jobs.normalize_readings_job, P.NORMALIZE_READINGS_SQL),
    (jobs.load_factor_job, P.LOAD_FACTOR_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_written_profiles_and_retention(spark, sf001):
    profiles, retention = jobs.write_day_profiles(spark, jobs.readings(spark, sf001))
    assert profiles.count() == jobs.load_profiles_lazy(spark, sf001).count()
    lazy = {r["stage"]: tuple(r) for r in jobs.retention_funnel_job(spark, sf001).collect()}
    seen = {r["stage"]: tuple(r) for r in retention.collect()}
    assert lazy == seen


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["meter_readings"])


def _day(user, date, slot_values, channel=0):
    """One reading per slot at the quarter hour, for slots given as {slot: watts}."""
    out = []
    for s, w in slot_values.items():
        t = dt.datetime.combine(date, dt.time()) + dt.timedelta(minutes=15 * s)
        out.append((user, channel, t, w, t))
    return out


def test_outlier_limits(spark):
    d = dt.date(2018, 8, 15)
    t = dt.datetime(2018, 8, 15, 0, 0)
    rows = [(1, 0, t, w, t) for w in (-0.01, 0.0, 10000.0, 10000.01, None, float("nan"))]
    kept = P.usable_readings(_readings(spark, rows)).select("w").collect()
    assert sorted(r["w"] for r in kept) == [0.0, 10000.0]
    reasons = [r["reason"] for r in P.normalize_readings(_readings(spark, rows)).collect()]
    assert reasons == ["negative", None, None, "over_limit", "null", "null"]
    assert d


def test_slot_bounds(spark):
    base = dt.datetime(2018, 8, 15)
    rows = [(1, 0, base, 10.0, base),
            (1, 0, base + dt.timedelta(minutes=14, seconds=59), 20.0, base),
            (1, 0, base + dt.timedelta(minutes=15), 40.0, base)]
    got = {r["slot"]: r["w"] for r in P.resample_slots(_readings(spark, rows)).collect()}
    assert got == {0: 15.0, 1: 40.0}


def test_half_even_fill(spark):
    d = dt.date(2018, 8, 15)
    vals = {s: 100.0 for s in range(96)}
    vals[10], vals[12] = 10.02, 10.03
    vals[30], vals[32] = 10.03, 10.04
    del vals[11]
    del vals[31]
    row = P.gap_fill(_readings(spark, _day(1, d, vals))).collect()[0]
    assert row["load"][11] == 10.02 and row["load"][31] == 10.04 and row["filled"] == 2


def test_cleaning_rules(spark):
    full = {s: 50.0 for s in range(96)}
    cases = {1: (4, 6), 2: (4, 5), 3: (0,), 4: (95,), 5: (4, 6, 8)}
    rows = []
    for user, missing in cases.items():
        rows += _day(user, dt.date(2018, 8, 15), {s: w for s, w in full.items() if s not in missing})
    kept = [r["user_id"] for r in P.load_profiles(_readings(spark, rows)).collect()]
    assert kept == [1]
    funnel = [tuple(r)[:3] for r in P.retention_funnel(_readings(spark, rows)).collect()]
    assert funnel == [("sparse", 5, 4), ("edge", 4, 2), ("gap", 2, 1)]


def test_day_stats(spark):
    vals = {s: float(s + 1) for s in range(96)}
    row = P.load_profiles(_readings(spark, _day(1, dt.date(2018, 8, 15), vals))).collect()[0]
    assert (row["max_load"], row["min_load"], row["total_load"]) == (96.0, 1.0, 1164.0)
    assert row["day_key"] == "1_20180815"


def test_order_and_partitioning_do_not_matter(spark, sf001):
    raw = jobs.readings(spark, sf001)
    a = sorted(P.load_profiles(raw).collect())
    b = sorted(P.load_profiles(raw.repartition(13).orderBy(F.rand(7))).collect())
    assert a == b


def test_load_factor_hand_case(spark):
    vals = {s: (400.0 if 40 <= s < 44 else 100.0) for s in range(96)}
    days = P.load_profiles(_readings(spark, _day(1, dt.date(2018, 8, 15), vals)))
    row = P.load_factor(days).first()
    assert row["peak_hour"] == 10 and abs(row["load_factor"] - (100 * 92 + 400 * 4) / 96 / 400) < 1e-12


def test_tasks_hold_curves_only_for_their_own_days(spark):
    parts = spark.createDataFrame([(1, dt.date(2018, 8, 1), 5, 20_000, 1)],
                                  "user_id long, date date, slot int, su long, n long")
    plan = P.day_curves(parts)._jdf.queryExecution().executedPlan().toString()
    curves, _, sent = plan.partition("Exchange")
    assert "max(" in curves and "max(" not in sent  # no half-built curves are sent


def test_slot_sums_begin_where_their_day_lies(spark):
    parts = spark.createDataFrame([(1, dt.date(2018, 8, 1), 5, 20_000, 1)],
                                  "user_id long, date date, slot int, su long, n long")
    for df in (P.slot_sums(parts), P.day_curves(parts)):
        sums, _, sent = df._jdf.queryExecution().executedPlan().toString().partition("Exchange")
        assert "sum(" in sums and "sum(" not in sent and "Exchange" not in sent


def test_more_readings_are_shared_by_more_tasks(spark):
    rows = [(1, dt.date(2018, 8, 1 + i), 5, 20_000, 1) for i in range(20)]
    few, many = [P.day_curves(spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n), "user_id long, date date, slot int, su long, n long"))
        .rdd.getNumPartitions() for n in (2, 20)]
    assert many == 10 * few  # so the days of one task don't grow with the input


def test_slots_side_by_side_keep_their_own_sums(spark):
    day = dt.date(2018, 8, 1)
    parts = spark.createDataFrame([(1, day, 0, 5, 1), (1, day, 3, 7, 1), (1, day, 3, 8, 2), (1, day, 95, 9, 1)],
                                  "user_id long, date date, slot int, su long, n long")
    assert sorted(tuple(r)[2:] for r in P.slot_sums(parts).collect()) == [(0, 5, 1), (3, 15, 3), (95, 9, 1)]


def test_nearest_long_is_round(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.49999999999999994, 0.5, 1.5, 2.5, -0.5, -2.5, 12345678.5,
                                               99999999.49999999, 1e8, None)], "x double")
    assert df.where(~nearest_long(F.col("x")).eqNullSafe(F.round("x").cast("long"))).count() == 0


def test_streamed_days_are_built_once_by_tasks_that_follow_the_input(spark):
    rows = [(1, dt.date(2018, 8, 1), s, 20_000, 1) for s in range(96)] + [(1, dt.date(2018, 8, 2), 0, 20_000, 1)]
    parts = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), "user_id long, date date, slot int, su long, n long")
    days = stream.recompute_days(parts, parts.select("user_id", "date").distinct(), 3)
    assert days.rdd.getNumPartitions() == P.day_tasks(parts)
    found = {r["date"].day: r for r in days.collect()}
    assert found[1]["clean"] and found[1]["load"] == [2.0] * 96 and found[1]["day_key"] == "1_20180801"
    assert not found[2]["clean"] and found[2]["load"] is None and found[2]["day_key"] is None
