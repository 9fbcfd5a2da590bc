"""Exploration and preparation operators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from loadlens.operators import prepare as R
from loadlens.plans import explore as jobs

QUERIES = [
    (jobs.drop_na_job, R.DROP_NA_SQL),
    (jobs.fill_zero_job, R.FILL_ZERO_SQL),
    (jobs.fill_mean_job, R.FILL_MEAN_SQL),
    (jobs.fill_median_job, R.FILL_MEDIAN_SQL),
    (jobs.feature_cross_job, R.FEATURE_CROSS_SQL),
    (jobs.min_max_scale_job, R.MIN_MAX_SCALE_SQL),
    (jobs.standardize_job, R.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.fixture()
def small(spark):
    return spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)],
                                 "id long, x double")


def test_fill_hand_case(small):
    assert R.fill_mean(small, ["x"]).where("id = 5").first()["x"] == 4.0
    assert R.fill_median(small, ["x"]).where("id = 5").first()["x"] == 2.5


def test_feature_cross_hand_case(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, None, 3.0), (3, None, None), (4, 2.0, 0.0)],
                               "id int, a double, b double")
    prod = [r[-1] for r in R.feature_cross(df, "a", "b", "*").orderBy("id").collect()]
    quot = [r[-1] for r in R.feature_cross(df, "a", "b", "/").orderBy("id").collect()]
    assert prod == [0.0, 0.0, None, 0.0] and quot == [None, 0.0, None, None]


def test_min_max_hand_case(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 6.0)], "id int, x double")
    scaled, stats = R.min_max_scale(df, ["x"])
    assert [r["x"] for r in scaled.orderBy("id").collect()] == [0.0, 0.5, 1.0]
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, x double")
    assert [r["x"] for r in R.min_max_scale(const, ["x"])[0].collect()] == [None, None]
    reused = R.apply_min_max(spark.createDataFrame([(9, 8.0)], "id int, x double"), stats, ["x"])
    assert reused.first()["x"] == 1.5


def test_one_hot_vocabulary_and_unseen(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, " a")], "id int, t string")
    out = R.one_hot(df, "t")
    assert out.columns == ["id", "t_ a", "t_a", "t_b"]
    rows = {r["id"]: tuple(r)[1:] for r in out.collect()}
    assert rows[3] == (0, 0, 0) and rows[4] == (1, 0, 0)
    unseen = R.one_hot(df, "t", vocabulary=["a"]).where("id = 1").first()
    assert tuple(unseen)[1:] == (0,)


def test_one_hot_values_that_differ_in_case_can_be_stored(spark, tmp_path):
    df = spark.createDataFrame([(1, "flat"), (2, "FLAT"), (3, "flat "), (4, None)], "id int, t string")
    R.one_hot(df, "t").write.parquet(f"{tmp_path}/t")
    out = spark.read.parquet(f"{tmp_path}/t")
    assert out.columns == ["id", "t_FLAT_2", "t_flat", "t_flat "]
    assert sorted(map(tuple, out.collect())) == [(1, 0, 1, 0), (2, 1, 0, 0), (3, 0, 0, 1), (4, 0, 0, 0)]


def test_splits(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("c"))
    a = R.random_split(df, "k", 0.2, 0)
    b = R.random_split(df.repartition(7).orderBy(F.rand(1)), "k", 0.2, 0)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'test'").count() / 5000
    assert abs(share - 0.2) < 3 * math.sqrt(0.2 * 0.8 / 5000)
    with_null = df.withColumn("c", F.when(F.col("k") < 11, None).otherwise(F.col("c")))
    s = R.stratified_split(with_null, "c", "k", 0.2, 0)
    per = {(r["c"], r["split"]): r["n"] for r in s.groupBy("c", "split").agg(
        F.count("*").alias("n")).collect()}
    sizes = {r["c"]: r["n"] for r in with_null.groupBy("c").agg(F.count("*").alias("n")).collect()}
    for c, n in sizes.items():
        assert per.get((c, "test"), 0) == round(0.2 * n)
    assert s.count() == 5000
    folds = R.stratified_folds(df, "c", "k", 10, 0)
    assert folds.select("fold").distinct().count() == 10 and folds.count() == 5000
