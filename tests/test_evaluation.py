"""Examples, metrics and catalog operators."""

from __future__ import annotations

import datetime as dt

import pytest

from sqlcheck import assert_same, duck
from loadlens.operators import examples as X
from loadlens.operators import experiments as Q
from loadlens.plans import evaluation as jobs
from loadlens.sources.tables import read_table

QUERIES = [
    (jobs.top_users_per_group_job, jobs.TOP_USERS_PER_GROUP_SQL),
    (jobs.user_holdout_job, jobs.USER_HOLDOUT_SQL),
    (jobs.labelled_users_job, jobs.LABELLED_USERS_SQL),
    (jobs.binary_label_job, jobs.BINARY_LABEL_SQL),
    (jobs.accuracy_job, jobs.ACCURACY_SQL),
    (jobs.f1_score_job, jobs.F1_SCORE_SQL),
    (jobs.anomaly_flag_job, jobs.ANOMALY_FLAG_SQL),
    (jobs.anomaly_metrics_job, jobs.ANOMALY_METRICS_SQL),
    (jobs.energy_mae_job, jobs.ENERGY_MAE_SQL),
    (jobs.latest_model_job, Q.LATEST_MODEL_SQL),
    (jobs.catalog_query_job, Q.CATALOG_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_catalog_on_odd_tables(spark, odd):
    assert_same(jobs.latest_model_job(spark, odd), duck(odd), Q.LATEST_MODEL_SQL)
    assert_same(jobs.catalog_query_job(spark, odd), duck(odd), Q.CATALOG_QUERY_SQL)


def _lp(spark, truth, pred):
    return spark.createDataFrame(list(zip(truth, pred)), "label int, prediction int")


def test_valid_examples_and_assembly(spark):
    rows = [(1, [1.0, 2.0], [0.5], [1.0]), (2, [1.0, None], [0.5], [1.0]),
            (3, [1.0], [0.5], [1.0]), (4, [1.0, 2.0], [float("nan")], [1.0]),
            (5, [3.0, 4.0], [0.1], [2.0])]
    ex = spark.createDataFrame(rows, "user_id long, user_vec array<double>, tax_vec array<double>, "
                                     "weather_vec array<double>")
    kept = [r["user_id"] for r in X.valid_examples(ex).orderBy("user_id").collect()]
    assert kept == [1, 5]
    feats = X.assemble_features(ex.where("user_id = 5")).first()["features"]
    assert feats == [3.0, 4.0, 0.1, 2.0]


def test_register_first_write_wins(spark):
    ts = dt.datetime(2018, 11, 1)
    cat = spark.createDataFrame([(1, "svm_a", "svm", -1, ts), (2, "ae", "autoencoder", 0, ts)],
                                "model_id long, name string, model_type string, group_id int, "
                                "created_at timestamp_ntz")
    new = spark.createDataFrame([(1, "svm_a", "svm", -1, ts), (2, "ae", "autoencoder", 1, ts),
                                 (3, "ae", "autoencoder", 1, ts), (4, "ae", "autoencoder", 0, ts)],
                                "seq int, name string, model_type string, group_id int, "
                                "created_at timestamp_ntz")
    out = Q.register_models(cat, new)
    assert sorted((r["model_id"], r["name"], r["group_id"]) for r in out.collect()) == [
        (1, "svm_a", -1), (2, "ae", 0), (3, "ae", 1)]
    again = Q.register_models(out, new)
    assert again.count() == 3


def test_listings_keep_every_record_to_the_minute(spark, sf001):
    for job, table in ((jobs.dataset_listing_job, "dataset_catalog"), (jobs.evaluation_listing_job, "evaluation_records")):
        got, stored = job(spark, sf001), read_table(spark, sf001, table)
        shared = [c for c in stored.columns if c in got.columns]
        assert "created_at" not in got.columns and sorted(map(str, got.select(shared).collect())) == sorted(
            map(str, stored.select(shared).collect()))
        assert sorted(r.created for r in got.collect()) == sorted(
            r.created_at.strftime("%Y-%m-%d %H:%M") for r in stored.collect())
