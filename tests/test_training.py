"""Training examples: splits, vector shapes and the weekday-label join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadlens.operators import examples as X
from loadlens.plans import training as T
from loadlens.sources.store import TableStore


def test_user_holdout_is_disjoint_and_complete(spark, sf001):
    ex = T.training_examples(spark, sf001, by_users=True, n_init=2).cache()
    users = ex.groupBy("user_id").agg(F.countDistinct("split").alias("n")).collect()
    assert all(r["n"] == 1 for r in users)
    assert ex.where("split = 'test'").count() > 0 and ex.where("split = 'train'").count() > 0
    lengths = ex.select(F.size("user_vec"), F.size("tax_vec"), F.size("weather_vec")).distinct()
    assert lengths.count() == 1
    # Scaling statistics come from the training households only.
    bad = ex.where("split = 'train'").where(~F.forall("user_vec", lambda x: x.between(0.0, 1.0)))
    assert bad.count() == 0


def test_date_holdout_cut_day_is_in_neither(spark, sf001):
    ex = T.training_examples(spark, sf001, by_users=False, n_init=2)
    train_max = ex.where("split = 'train'").agg(F.max("date")).first()[0]
    test_min = ex.where("split = 'test'").agg(F.min("date")).first()[0]
    assert (test_min - train_max).days == 2


def test_median_income_follows_each_years_mean(spark, sf0001):
    plain, both = (T.training_examples(spark, sf0001, by_users=False, n_init=2, median_income=m)
                   .select("user_id", "date", "tax_vec").distinct() for m in (False, True))
    rows = plain.join(both.withColumnRenamed("tax_vec", "wide"), ["user_id", "date"]).select("tax_vec", "wide").collect()
    assert rows and all(r.wide[::2] == r.tax_vec and len(r.wide) == 2 * len(r.tax_vec) for r in rows)
    assert any(r.wide[1::2] != r.tax_vec for r in rows)


def test_weekday_label_join_uses_the_date_weekday(spark):
    groups = spark.createDataFrame([(1, 3, 2), (1, 4, 0)], "user_id long, week_id int, group_id int")
    places = spark.createDataFrame([(1, "A-b")], "user_id long, place string")
    vecs = spark.createDataFrame([("A-b", dt.date(2018, 8, 15), [1.0]), ("A-b", dt.date(2018, 8, 18), [2.0])],
                                 "place string, date date, weather_vec array<double>")
    rows = X.weekday_label_join(groups, places, vecs).collect()
    assert [(r["date"], r["week_id"], r["label"]) for r in rows] == [(dt.date(2018, 8, 15), 3, 2)]


def test_centres_and_groups_share_the_stored_clean_days(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    _, groups = T.fitted_groups(spark, sf0001, n_init=2, store=store)
    [days] = tmp_path.glob("clean_days/key=*/version=*")
    homes = spark.read.parquet(str(days)).select("user_id").distinct()
    assert homes.count() == groups.select("user_id").distinct().count() > 0


def test_dates_are_joined_last(spark):
    groups = spark.createDataFrame([(1, 1, 0)], "user_id long, week_id int, group_id int")
    places = spark.createDataFrame([(1, "a", [0.5])], "user_id long, place string, user_vec array<double>")
    days = spark.createDataFrame([("a", dt.date(2018, 8, 6), [20.0])], "place string, date date, weather_vec array<double>")
    plan = X.weekday_label_join(groups, places, days)._jdf.queryExecution().optimizedPlan().toString()
    first, second = [line for line in plan.splitlines() if "Join" in line]
    assert "place" in first and "user_id" in second  # else the join by household sorts a row for every date
