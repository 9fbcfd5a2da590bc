"""Training experiments on stored tables: training, registration, reloading and evaluation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from loadlens.plans import context, experiments, profiles
from loadlens.plans.models import features
from loadlens.plans.training import unseen_household_examples
from loadlens.session import new_run_id
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table


@pytest.fixture(scope="module", autouse=True)
def own_tables(spark):
    """A work folder of its own, so that other tests' registrations don't show."""
    spark.conf.set("loadlens.work.dir", f"{spark.sparkContext.getCheckpointDir()}/{new_run_id()}")
    yield
    spark.conf.unset("loadlens.work.dir")


@pytest.mark.parametrize("family", ["svm", "dnn"])
def test_classifiers_are_registered_logged_and_beat_the_majority(spark, sf001, family):
    row = experiments.train_experiment(spark, sf001, family, family).first()
    test = features(spark, sf001).where("split = 'test'")
    majority = max(r["count"] for r in test.groupBy("label").count().collect()) / test.count()
    assert row["group_id"] == -1 and row["accuracy"] > majority
    scores = experiments.evaluate_experiment(spark, sf001, family).collect()
    assert [s["accuracy"] for s in scores] == [pytest.approx(row["accuracy"])]
    log = TableStore(spark).read("evaluation_records")
    logged = log.where(F.col("name") == family).collect()
    assert [(r["model_id"], r["dataset_id"]) for r in logged] == [(row["model_id"], row["dataset_id"])]
    assert log.where(F.col("name") != family).count() >= read_table(spark, sf001, "evaluation_records").count()


def test_autoencoders_keep_thresholds_layers_and_warm_starts(spark, sf001):
    first = experiments.train_experiment(spark, sf001, "own", "autoencoder", widths=[25, 8, 25], epochs=2).collect()
    assert all(r["threshold_mse"] > 0 for r in first)
    weights, widths = experiments.load_networks(spark, first[0]["path"])
    assert widths[1:-1] == [8] and set(weights) == {r["group_id"] for r in first}
    scores = experiments.evaluate_experiment(spark, sf001, "own").collect()
    assert {s["group_id"] for s in scores} == set(weights)
    assert all(0 <= s["hit_rate"] <= s["accuracy"] <= 1 for s in scores)
    again = experiments.train_experiment(spark, sf001, "again", "autoencoder", warm_start=first[0]["path"],
                                         epochs=0).first()
    same, _ = experiments.load_networks(spark, again["path"])
    assert all(np.array_equal(same[g], weights[g]) for g in weights)


def test_a_library_estimator_is_stored_reloaded_and_scored(spark, sf001):
    tree = DecisionTreeClassifier(maxDepth=3, seed=1)
    row = experiments.train_experiment(spark, sf001, "tree", "estimator", estimator=tree).first()
    assert row["model_type"] == "estimator" and 0 < row["accuracy"] <= 1
    scores = experiments.evaluate_experiment(spark, sf001, "tree").collect()
    assert [s["accuracy"] for s in scores] == [pytest.approx(row["accuracy"])]
    with pytest.raises(ValueError):
        experiments.train_experiment(spark, sf001, "tree", "svm", estimator=tree)


def test_families_are_compared_on_households_that_none_has_seen(spark, sf001):
    got = experiments.compare_model_families_job(spark, sf001).collect()
    ex = unseen_household_examples(spark, sf001)
    train, test = (ex.where(F.col("split") == s) for s in ("train", "test"))
    assert train.join(test, "user_id").isEmpty()
    groups = {r[0] for r in train.select("label").distinct().collect()}
    assert sorted((r.model_type, r.group_id) for r in got) == sorted(
        [("svm", -1), ("dnn", -1), *[("autoencoder", g) for g in groups]])
    assert {r.test_rows for r in got} == {test.count()}
    written = TableStore(spark).read("test_predictions")
    for r in got:
        rows = written.where(f"model_type = '{r.model_type}' and group_id = {r.group_id}").collect()
        assert len(rows) == r.test_rows
        if r.model_type == "autoencoder":
            assert r.threshold_mse > 0
            assert r.accuracy == pytest.approx(np.mean([(x.label == r.group_id) == (x.prediction == r.group_id)
                                                        for x in rows]))
            assert r.hit_rate == pytest.approx(np.mean([x.label == x.prediction for x in rows]))
        else:
            assert r.accuracy == pytest.approx(np.mean([x.label == x.prediction for x in rows]))
            assert r.hit_rate is None and r.threshold_mse is None
    log = TableStore(spark).read("evaluation_records").where("name like '%_unseen2'")
    assert log.count() == len(got) and log.where("model_id is null").isEmpty()


def test_usable_and_quarantined_readings_are_kept_apart(spark, sf001):
    rows = profiles.normalize_readings_job(spark, sf001)
    store = TableStore(spark)
    good, bad = store.read("normalized_readings"), store.read("quarantined_readings")
    assert good.count() + bad.count() == rows.count()
    assert good.where("channel_id <> 0 or w is null or w < 0").count() == 0
    assert bad.where("reason is null").count() == 0


def test_survey_replaces_the_household_tables(spark, sf001):
    context.survey_upload_job(spark, sf001)
    store, survey = TableStore(spark), read_table(spark, sf001, "household_survey").count()
    for name, times in {"ami_meters": 1, "customer_profiles": 1, "appliance_counts": 1, "power_bills": 6}.items():
        assert store.read(name).count() == survey * times
