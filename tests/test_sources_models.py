"""Sources (CSV, JSON, snapshots, store) and model laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from loadlens.sources.jsonio import from_json_rows, to_json_rows
from loadlens.sources.snapshot import load_examples, save_examples
from loadlens.sources.store import TableStore
from loadlens.sources.tables import read_table


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loadlens-src-")


def test_json_round_trip(spark, sf001):
    cat = read_table(spark, sf001, "model_catalog")
    rows = to_json_rows(cat)
    assert sorted(from_json_rows(rows, cat.schema).collect()) == sorted(cat.collect())
    keyed = to_json_rows(cat, "index", key="model_id")
    assert sorted(from_json_rows(keyed, cat.schema, "index", "model_id").collect()) == sorted(
        cat.collect())
    assert "臺" not in rows.first()["json"] or "\\u" not in rows.first()["json"]


def test_snapshot_replaces(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="loadlens-store-"))
    a = spark.createDataFrame([(1, [3.0, 1.0, 2.0])], "user_id long, v array<double>")
    save_examples(a, "x", store)
    b = spark.createDataFrame([(2, [9.0, 8.0])], "user_id long, v array<double>")
    save_examples(b, "x", store)
    assert load_examples(spark, "x", store).collect() == b.collect()


def _blobs(spark, n=60, dim=8, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(3):
        centre = rng.normal(0, 3, dim)
        for i in range(n):
            split = "test" if i % 5 == 0 else "train"
            rows.append((g * 1000 + i, dt.date(2018, 8, 1), (centre + rng.normal(0, 0.5, dim)).tolist(),
                         g, split))
    return spark.createDataFrame(rows, "user_id long, date date, features array<double>, "
                                       "label int, split string")
