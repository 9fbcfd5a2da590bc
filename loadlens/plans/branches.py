"""Jobs of the classifier with a branch per data source."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import branches as B
from loadlens.operators import experiments as Q
from loadlens.operators import metrics as MT
from loadlens.operators.examples import VECTORS
from loadlens.operators.prepare import random_split
from loadlens.plans.training import training_examples
from loadlens.sources.store import TableStore

log = logging.getLogger(__name__)
KEYS = ["user_id", "date"]
MODEL = "branch_classifier"


def load_branches(store: TableStore) -> B.Network:
    """The newest stored network."""
    rows = Q.load_state(store, MODEL)[0].orderBy("i").collect()
    parts = {r["layer"]: np.array(r["weights"]).reshape(r["shape"]) for r in rows}
    scaling = [parts.pop(f"scaling{s}") for s in range(len(VECTORS))]
    return B.Network(scaling, parts, rows[0]["groups"])


def branch_classifier(spark: SparkSession, examples: DataFrame, warm_start: bool = False, **params) -> DataFrame:
    """Train on train examples, store the network, and predict the test examples with it as reloaded.

    A tenth of the train examples is left out of the fit; accuracy and macro F1 on
    it are logged and written as ``branch_classifier_validation``.
    ``warm_start`` continues from the newest stored network.
    """
    store = TableStore(spark)
    train = random_split(examples.where(F.col("split") == "train").drop("split"), KEYS, 0.1)
    net = B.fit_branches(train.where(F.col("split") == "train"), VECTORS, KEYS,
                         initial=load_branches(store) if warm_start else None, **params)
    parts = {f"scaling{s}": x for s, x in enumerate(net.scaling)} | net.layers
    Q.save_state(store, MODEL, spark.createDataFrame(
        [(i, name, list(w.shape), w.ravel().tolist(), net.groups) for i, (name, w) in enumerate(parts.items())],
        "i int, layer string, shape array<int>, weights array<double>, groups array<int>"))
    net = load_branches(store)
    held_out = B.predict_branches(train.where(F.col("split") == "test"), net, VECTORS)
    scores = MT.accuracy(held_out).crossJoin(MT.f1_score(held_out).where(F.col("class").isNull()).select("f1"))
    store.write(f"{MODEL}_validation", scores)
    log.info("validation: %s", store.read(f"{MODEL}_validation").first())
    return B.predict_branches(examples.where(F.col("split") == "test"), net, VECTORS).select(
        *KEYS, "label", "prediction", "probability")


def branch_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage groups of later dates, from household, income and weather data read apart."""
    return branch_classifier(spark, training_examples(spark, tables_dir, by_users=False))
