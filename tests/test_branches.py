"""The network with a branch per source: gradients, learning, partitions, storage."""

from __future__ import annotations

import datetime as dt

import numpy as np

from loadlens.operators import branches as B
from loadlens.plans.branches import branch_classifier, branch_classifier_job, load_branches
from loadlens.sources.store import TableStore

SOURCES = ["user_vec", "tax_vec", "weather_vec"]


def examples(spark, rows: int = 600):
    """Made-up examples whose group shows in the order of one source's values, not in their sum."""
    rnd = np.random.default_rng(4)
    data = []
    for i in range(rows):
        group = int(rnd.choice([2, 5]))
        ramp = np.linspace(0, 1, 6) if group == 2 else np.linspace(1, 0, 6)
        data.append((i, dt.date(2018, 8, 1), rnd.random(4).tolist(), (ramp + rnd.normal(0, 0.1, 6)).tolist(),
                     rnd.random(3).tolist(), group, "test" if i % 4 == 0 else "train"))
    return spark.createDataFrame(data, "user_id long, date date, user_vec array<double>, tax_vec array<double>, "
                                       "weather_vec array<double>, label int, split string")


def test_gradients_match_finite_differences():
    rnd = np.random.default_rng(0)
    params = B.init_params(2, 3, 1)
    xs, target = [rnd.normal(size=(4, 6)), rnd.normal(size=(4, 3))], np.array([0, 2, 1, 1])
    keep = rnd.integers(0, 2, (4, 2 * B.UNITS)) * 1.25
    flat, got = B.flatten(params), B.flatten(B.gradients(params, xs, target, keep)[1])
    for i in range(0, len(flat), 3):
        step = np.zeros_like(flat)
        step[i] = 1e-6
        lo, hi = (B.gradients(B.unflatten(flat + s * step, params), xs, target, keep)[0] for s in (-1, 1))
        assert np.isclose((hi - lo) / 2e-6, got[i], rtol=1e-3, atol=1e-7)


def test_learns_order_stores_weights_and_continues(spark):
    ex = examples(spark)
    got = branch_classifier(spark, ex, epochs=30, rate=0.01).collect()
    assert len(got) == 150 and np.mean([r.label == r.prediction for r in got]) > 0.9
    assert all(np.isclose(sum(r.probability), 1) for r in got)
    net = load_branches(TableStore(spark))
    assert net.groups == [2, 5]
    again = B.predict_branches(ex.where("split = 'test'"), net, SOURCES)
    again = {r.user_id: r.probability for r in again.collect()}
    assert all(np.allclose(again[r.user_id], r.probability, atol=1e-4) for r in got)
    branch_classifier(spark, ex, warm_start=True, epochs=0)
    assert all(np.array_equal(w, net.layers[k]) for k, w in load_branches(TableStore(spark)).layers.items())


def test_partitions_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(B, "SHARD_ROWS", 200)
    train = examples(spark).where("split = 'train'")
    one, two = (B.fit_branches(train.repartition(n), SOURCES, ["user_id"], epochs=2).layers for n in (2, 30))
    assert all(np.allclose(one[k], two[k], atol=1e-9) for k in one)


def test_beats_the_majority_on_later_dates(spark, sf001):
    got = branch_classifier_job(spark, sf001).collect()
    labels = [r.label for r in got]
    assert np.mean([r.label == r.prediction for r in got]) > max(map(labels.count, labels)) / len(labels)
