"""Laws of operators whose results have no reference SQL, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from loadlens.operators.examples import class_subset
from loadlens.operators.households import split_by_prefix
from loadlens.plans.experiments import fitted_state_job
from loadlens.plans.segments import refresh_groups_job, segment_households_job

DAY = dt.date(2018, 8, 1)


def blobs(spark, groups: int = 2, rows: int = 240, shift: float = 4.0):
    """Made-up examples around one centre per group; every fourth one is a test row."""
    rnd = np.random.default_rng(3)
    data = [(i, DAY, i % groups, "test" if i // groups % 4 == 0 else "train",
             [float(x) for x in rnd.normal(shift * (i % groups), 1, 3)]) for i in range(rows)]
    return spark.createDataFrame(data, "user_id long, date date, label int, split string, features array<double>")


def test_split_by_prefix_puts_every_column_in_one_group(spark):
    wide = spark.createDataFrame([(7, "A", 2, None, 1.5)],
                                 "user_id long, location_city string, num_ac int, residents int, issue_1 double")
    got = {r.group: r["values"] for r in split_by_prefix(wide).where("user_id = 7").collect()}
    assert got == {"location": {"location_city": "A"}, "num": {"num_ac": "2"}, "issue": {"issue_1": "1.5"},
                   "rest": {"residents": None}}


def test_class_subset_splits_one_group(spark):
    rows = blobs(spark, groups=2, rows=2000)
    got = class_subset(rows, 1, split=True)
    assert {r.label for r in got.select("label").distinct().collect()} == {1} and got.count() == 1000
    assert 60 < got.where("split = 'test'").count() < 140
    again = class_subset(rows.repartition(5), 1, split=True)
    assert again.select("user_id", "split").exceptAll(got.select("user_id", "split")).isEmpty()
    assert class_subset(rows, 1).where("split is not null").isEmpty()


def test_reloaded_state_scores_alike(spark, sf0001):
    first, second = (fitted_state_job(spark, sf0001).cache() for _ in range(2))
    try:
        assert {r.name for r in first.select("name").distinct().collect()} == {"weather_min_max", "day_centroids"}
        scores = [x.select("name", "row_key", "score") for x in (first, second)]
        assert scores[0].exceptAll(scores[1]).isEmpty() and first.count() == second.count()
        assert first.where("name = 'weather_min_max' and score not between 0 and 1").isEmpty()
    finally:
        first.unpersist()
        second.unpersist()


def test_refreshed_groups_do_not_depend_on_earlier_segmentations(spark, sf0001, odd):
    before = sorted(map(tuple, refresh_groups_job(spark, sf0001).collect()))
    segment_households_job(spark, odd)
    assert before and sorted(map(tuple, refresh_groups_job(spark, sf0001).collect())) == before
