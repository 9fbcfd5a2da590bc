"""Feature selection against a plain NumPy version on small made-up examples."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.operators.prepare import random_split
from loadlens.operators.selection import RIDGE, _design, backward_selection, forward_crosses, macro_f1

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def examples(spark):
    """Made-up households whose group is the sign of a * b; c is noise; test rows hold wrong labels."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        a, b, c = rng.uniform(-1, 1, 3).tolist()
        label = int(a * b > 0)
        split = "test" if i % 6 == 0 else "train"
        rows.append((i, dt.date(2018, 8, 1), [a, b, c], [0.5], [float(rng.uniform())],
                     1 - label if split == "test" else label, split))
    return spark.createDataFrame(rows, "user_id long, date date, user_vec array<double>, tax_vec array<double>, "
                                       "weather_vec array<double>, label int, split string").cache()


def plain_f1(examples, pairs=(), left_out=()):
    rows = random_split(examples.where("split = 'train'").drop("split"), ["user_id", "date"], 0.1, 0).collect()

    def matrix(part):
        part = [r for r in rows if r["split"] == part]
        x = [[*(v for i, v in enumerate(r["user_vec"]) if i not in left_out), *r["tax_vec"], *r["weather_vec"], 1.0,
              *(r["user_vec"][i] * r["user_vec"][j] for i, j in pairs)] for r in part]
        return np.array(x), np.array([r["label"] for r in part])

    x, y = matrix("train")
    w = np.linalg.solve(x.T @ x + RIDGE * np.eye(x.shape[1]), x.T @ np.eye(2)[y])
    x, y = matrix("test")
    table = np.zeros((2, 2))
    np.add.at(table, (y, (x @ w).argmax(axis=1)), 1)
    return macro_f1(table)


def test_forward_crosses_match_one_by_one_trials(examples):
    current, kept, expected = plain_f1(examples), [], []
    for i, j in [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]:
        f1 = plain_f1(examples, [*kept, (i, j)])
        if f1 > current:
            kept, current = [*kept, (i, j)], f1
            expected.append((len(kept), f"{NAMES[i]}*{NAMES[j]}", f1))
    out = [tuple(r) for r in forward_crosses(examples, NAMES).orderBy("step").collect()]
    assert [r[:2] for r in out] == [r[:2] for r in expected]
    assert np.allclose([r[2] for r in out], [r[2] for r in expected])
    assert "a*b" in [r[1] for r in out] and out[-1][2] > 0.9


def test_backward_selection_matches_one_by_one_trials(examples):
    current, gone, expected = plain_f1(examples), [], []
    while len(gone) < len(NAMES):
        f1, i = max((plain_f1(examples, left_out=[*gone, i]), -i) for i in range(3) if i not in gone)
        if f1 <= current:
            break
        gone, current = [*gone, -i], f1
        expected.append((len(gone), NAMES[-i]))
    out = backward_selection(examples, NAMES).orderBy("round").collect()
    assert [(r["round"], r["removed"]) for r in out] == expected


def test_features_beyond_the_names_leave_together(examples):
    out = backward_selection(examples, ["a"], rest="others").collect()
    assert {r["removed"] for r in out} <= {"a", "others"}


def test_missing_answers_are_zero_in_products(examples):
    given = F.array(F.lit(True), F.expr("user_id % 3 > 0"), F.lit(True))
    zero = examples.withColumn("user_vec", F.array(*[F.when(given[i], F.col("user_vec")[i]).otherwise(0.0)
                                                     for i in range(3)]))
    for i, j in [(0, 1), (1, 1)]:  # the feature itself keeps its filled value
        rows = examples.withColumn("given", given).limit(50).toPandas()
        want = np.stack(zero.limit(50).toPandas()["user_vec"])
        assert np.allclose(_design(rows, [(i, j)])[:, -1], want[:, i] * want[:, j])
        assert np.allclose(_design(rows, [])[:, :3], np.stack(rows["user_vec"]))
    assert "a*b" in [r["cross"] for r in forward_crosses(examples.withColumn("given", given), NAMES).collect()]


def test_no_examples(examples):
    none = examples.where("false")
    assert forward_crosses(none, NAMES).count() == 0
    assert backward_selection(none, NAMES).count() == 0


def test_macro_f1_counts_classes_that_occur():
    assert macro_f1(np.array([[2, 1, 0], [0, 1, 0], [0, 0, 0]])) == pytest.approx((4 / 5 + 2 / 3) / 2)
