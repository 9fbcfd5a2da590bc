"""Estimated load curves of new households."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from loadlens.operators import curves as V
from loadlens.plans.estimate import estimate_new_households_job
from loadlens.plans.segments import profiles
from loadlens.sources.tables import read_table, table_path


def test_finds_a_planted_linear_law_with_missing_values(spark):
    rnd = np.random.default_rng(1)
    law = rnd.normal(size=(3, 4))
    rows = []
    for i in range(600):
        x = rnd.normal(5, 2, 3)
        y = x @ law + 50
        rows.append((i, [None if i % 50 == 0 and j == 1 else float(v) for j, v in enumerate(x)], y.tolist()))
    df = spark.createDataFrame(rows, "user_id long, x array<double>, load array<double>")
    model = V.fit_curves(df, ["a", "b", "c"])
    assert [r.feature for r in model.collect()] == ["a", "b", "c", "constant"]
    got = np.array([r[0] for r in df.where("user_id % 50 > 0").select(V.estimated_load("x", model)).collect()])
    want = np.array([r[2] for r in rows if r[0] % 50])
    assert np.abs(got - want).mean() < 0.15 * np.abs(want - want.mean(axis=0)).mean()


def test_beats_the_mean_curve_of_all_training_days(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = estimate_new_households_job(spark, folder)
    survey = read_table(spark, folder, "household_survey").select("user_id").distinct()
    assert got.count() == 28 * survey.count() == got.select("user_id", "date").distinct().count()
    assert got.where("size(load) <> 96 or exists(load, x -> x is null or isnan(x) or x < 0)").isEmpty()
    days = profiles(spark, folder).select("user_id", "date", F.col("load").alias("real")).cache()
    found = got.join(days, ["user_id", "date"]).select("load", "real").collect()
    real = np.array([r.real for r in found])
    others = days.join(survey, "user_id", "left_anti").select(*[F.avg(F.col("real")[i]) for i in range(96)]).first()
    days.unpersist()
    assert np.abs(np.array([r.load for r in found]) - real).mean() < 0.95 * np.abs(np.array(others) - real).mean()


def test_new_meters_and_repeated_answers_change_nothing(spark, sf0001, tmp_path):
    survey = read_table(spark, sf0001, "household_survey")
    other = str(tmp_path)
    for name in os.listdir(sf0001):
        if name not in ("meter_readings.parquet", "household_survey.parquet"):
            os.symlink(os.path.join(sf0001, name), os.path.join(other, name))
    read_table(spark, sf0001, "meter_readings").join(survey, "user_id", "left_anti").write.parquet(
        table_path(other, "meter_readings"))
    survey.union(survey).write.parquet(table_path(other, "household_survey"))
    one, two = ({(r.user_id, r.date): r.load for r in estimate_new_households_job(spark, d).collect()}
                for d in (sf0001, other))
    assert one.keys() == two.keys() and all(np.allclose(one[k], two[k], atol=1e-6) for k in one)
