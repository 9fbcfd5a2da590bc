"""Segmentation: reference SQL for the given-centre queries, laws for k-means."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from loadlens.operators import lloyd
from loadlens.operators import segments as S
from loadlens.plans import segments as jobs
from loadlens.sources.store import TableStore

QUERIES = [
    (jobs.weekday_profile_job, S.WEEKDAY_PROFILE_SQL),
    (jobs.assign_weekday_group_job, S.ASSIGN_WEEKDAY_GROUP_SQL),
    (jobs.group_members_job, S.GROUP_MEMBERS_SQL),
    (jobs.label_days_job, S.LABEL_DAYS_SQL),
    (jobs.group_share_job, S.GROUP_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def _planted(spark, n_per=40, seed=3):
    rng = np.random.default_rng(seed)
    shapes = [[250.0 + (900.0 if s // 32 == g else 0.0) for s in range(96)] for g in range(3)]
    rows = []
    for g, shape in enumerate(shapes):
        for i in range(n_per):
            rows.append((g, i, [float(x + rng.normal(0, 20)) for x in shape]))
    return spark.createDataFrame(rows, "truth int, i int, load array<double>"), shapes


def test_kmeans_recovers_planted_shapes_and_is_a_fixed_point(spark):
    days, shapes = _planted(spark)
    fit = S.kmeans_fit(days, k=3, n_init=4).orderBy("group_id").collect()
    assert [r["n_days"] for r in fit] == [40, 40, 40]
    # Renumbering sorts by centre total, then slots: the later peak sorts first.
    for r in fit:
        nearest = min(range(3), key=lambda g: np.sum((np.array(r["load"]) - shapes[g]) ** 2))
        assert np.max(np.abs(np.array(r["load"]) - shapes[nearest])) < 30
    centres = [(r["group_id"], r["load"]) for r in fit]
    scored = S.assign(days, centres)
    means = (scored.groupBy("group_id").agg(
        *[F.avg(F.col("load")[s]).alias(f"m{s}") for s in range(96)]).orderBy("group_id").collect())
    for r, m in zip(fit, means):
        assert np.allclose(r["load"], [m[f"m{s}"] for s in range(96)], rtol=1e-6)
    per_group = scored.groupBy("group_id").agg(F.sum("d2").alias("c")).orderBy("group_id").collect()
    assert np.allclose([r["cost"] for r in fit], [r["c"] for r in per_group])


def test_choose_k_marks_one(spark):
    days, _ = _planted(spark, n_per=15)
    out = S.choose_k(days, ks=[2, 3, 4], n_init=2).orderBy("k").collect()
    assert sum(r["chosen"] for r in out) == 1
    assert [r["k"] for r in out if r["chosen"]] == [3]


def test_centroid_table_and_stats(spark):
    shapes = S.ideal_shapes(spark)
    t = S.centroid_table(shapes, dt.datetime(2018, 9, 1))
    assert t.count() == 3 * 96
    row = t.where("group_id = 1 AND slot = 40").first()
    assert (row["hour"], row["w"]) == (10.0, 1150.0)
    stats = {r["group_id"]: r for r in S.centroid_stats(shapes).collect()}
    assert stats[0]["min"] == 250.0 and stats[0]["max"] == 1150.0
    assert stats[0]["q2"] == 250.0 and abs(stats[0]["mean"] - (250 + 900 / 3)) < 1e-9


def test_weekday_groups_use_mean_curve_not_votes(spark):
    # Two days of one weekday: each alone is nearest shape 0 or 2, the mean is nearest 1.
    d1 = [250.0 + (900.0 if s < 32 else 0.0) + (700.0 if 32 <= s < 64 else 0.0) for s in range(96)]
    d2 = [250.0 + (900.0 if s >= 64 else 0.0) + (700.0 if 32 <= s < 64 else 0.0) for s in range(96)]
    rows = [(1, dt.date(2018, 8, 6), d1, max(d1), min(d1), sum(d1) / 4),
            (1, dt.date(2018, 8, 13), d2, max(d2), min(d2), sum(d2) / 4)]
    days = spark.createDataFrame(
        rows, "user_id long, date date, load array<double>, max_load double, min_load double, "
              "total_load double")
    got = S.segment_days(days, S.ideal_shapes(spark)).collect()
    assert [(r["week_id"], r["group_id"]) for r in got] == [(1, 1)]


def test_segmented_households_take_the_nearest_stored_centre(spark, sf0001):
    found = jobs.segment_households(spark, sf0001)
    centres = {r.group_id: np.array(r.load) for r in found["centroids"].collect()}
    groups = {(r.user_id, r.week_id): r.group_id for r in found["user_groups"].collect()}
    weekdays = found["weekday_profiles"].collect()
    assert len(groups) == len(weekdays) > 0
    for r in weekdays:
        distance = {g: np.linalg.norm(np.array(r.load) - c) for g, c in centres.items()}
        assert distance[groups[r.user_id, r.week_id]] <= min(distance.values()) + 1e-9
    assert sum(r.members for r in found["group_members"].collect()) == len(groups)


def test_groups_are_refreshed_from_a_saved_model(spark, sf0001):
    store = TableStore(spark)
    shapes = S.ideal_shapes(spark)
    # the same shapes under other numbers, so that the saved model shows in the result
    store.write("models/renumbered", shapes.withColumn("group_id", F.lit(12) - F.col("group_id")))
    usual = {(r.user_id, r.week_id): r.group_id for r in S.assign_weekday_group(
        S.weekday_profile(jobs.profiles(spark, sf0001)), shapes).collect()}
    got = jobs.refresh_groups_job(spark, sf0001, "renumbered", models=store).collect()
    assert got and all(r.group_id == 12 - usual[r.user_id, r.week_id] for r in got)


def test_number_of_groups(spark, sf0001):
    groups = {r.group_id for r in jobs.assign_weekday_group_job(spark, sf0001).collect()}
    assert jobs.num_groups_job(spark, sf0001).first()[0] == len(groups)


def test_starts_are_summed_together_as_each_alone(spark):
    x = np.random.default_rng(1).integers(0, 9, (3000, 4)).astype(float)
    starts = {(3, 0): x[:3], (2, 1): x[5:7], (3, 4): np.array([x[8], x[8], x[9]])}  # two equal centres
    found = lloyd._partials(spark.createDataFrame([(r.tolist(),) for r in x], "load array<double>"), starts, "load")
    for key, centres in starts.items():
        group, d2 = lloyd.nearest(x, centres)
        assert sorted(found[key]) == sorted(set(group.tolist()))
        for g, (n, sse, total) in found[key].items():
            assert n == (group == g).sum()
            assert np.allclose(total, x[group == g].sum(axis=0)) and np.isclose(sse, d2[group == g].sum())


def test_the_distance_to_a_centre_is_taken_once(spark):
    shapes = S.ideal_shapes(spark)
    days = shapes.withColumnRenamed("group_id", "day").unionByName(
        spark.createDataFrame([(8, None)], "day int, load array<double>"))
    found = S.assign(days, S.collect_centroids(shapes))
    assert found._jdf.queryExecution().analyzed().toString().count("zip_with(") == 1
    assert {r.day: (r.group_id, r.d2) for r in found.collect()} == {
        0: (0, 0.0), 1: (1, 0.0), 2: (2, 0.0), 8: (None, None)}


def test_batched_starts_keep_only_the_curves(spark, monkeypatch):
    plans = []

    def starts(points, *rest):
        plans.append(points._jdf.queryExecution().withCachedData().toString())
        return lloyd.multi_start(points, *rest)

    monkeypatch.setattr(S, "multi_start", starts)
    S.kmeans_fit(S.ideal_shapes(spark), n_init=2)
    assert "InMemoryRelation [load" in plans[0] and "features" not in plans[0]
