"""Experiment jobs: stored fitted state, model training runs and their evaluation."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import PCAModel, StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import context as C
from loadlens.operators import examples as X
from loadlens.operators import experiments as Q
from loadlens.operators import metrics as MT
from loadlens.operators import models as M
from loadlens.operators import nn
from loadlens.operators import segments as S
from loadlens.operators.anomaly import anomaly_flag
from loadlens.plans.models import features
from loadlens.plans.segments import profiles
from loadlens.plans.training import INPUTS, unseen_household_examples
from loadlens.session import new_run_id
from loadlens.sources.store import TableStore, input_fingerprint
from loadlens.sources.tables import read_table, table_path

KEYS = ["user_id", "date"]
SCORES = "name string, model_type string, group_id int, accuracy double, hit_rate double, f1 double"


def fitted_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score tables with fitted state that was saved and reloaded by name and version.

    Two states: weather min-max statistics per station (scoring each report's
    scaled temperature) and a set of day-curve centres (scoring each clean
    day's distance to its nearest centre).
    """
    store = TableStore(spark)
    weather = read_table(spark, tables_dir, "weather_obs")
    _, stats = C.group_min_max(weather, ["area"], ["temperature", "humidity"])
    Q.save_state(store, "weather_min_max", stats)
    Q.save_state(store, "day_centroids", S.ideal_shapes(spark))
    stats2, v1 = Q.load_state(store, "weather_min_max")
    centres, v2 = Q.load_state(store, "day_centroids")
    scaled = C.apply_min_max(weather, stats2, ["area"], ["temperature", "humidity"])
    w = scaled.select(F.lit("weather_min_max").alias("name"), F.lit(v1).cast("long").alias("version"),
                      F.concat_ws("|", "area", F.col("report_time").cast("string")).alias("row_key"),
                      F.col("temperature").alias("score"))
    days = S.assign(profiles(spark, tables_dir),
                    [(r["group_id"], list(r["load"])) for r in centres.orderBy("group_id").collect()])
    d = days.select(F.lit("day_centroids").alias("name"), F.lit(v2).cast("long").alias("version"),
                    F.col("day_key").alias("row_key"), F.sqrt("d2").alias("score"))
    return w.unionByName(d)


def experiment_name(spark: SparkSession, tables_dir: str, model_type: str = "svm") -> str:
    """Default experiment name: the family and a digest of the input tables.

    Registration keeps the first record of a name, so a name is tied to the
    data it was trained on.
    """
    key = input_fingerprint(spark, [table_path(tables_dir, n) for n in INPUTS])
    return f"{model_type}_weekday_{key[:8]}"


def stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The newest written version of a catalog or log, or the given table before the first."""
    store = TableStore(spark)
    return store.read(name) if store.versions(name) else read_table(spark, tables_dir, name)


def load_networks(spark: SparkSession, path: str) -> tuple[dict[int, np.ndarray], list[int]]:
    """Stored network weights per group (-1: all groups), and their layer widths."""
    rows = spark.read.parquet(f"{path}/networks").collect()
    return {r["group_id"]: np.array(r["weights"]) for r in rows}, list(rows[0]["widths"])


def _save_svm(spark: SparkSession, path: str, model: M.KernelSvm) -> None:
    rows = [(x, weights.tolist()) for x, weights in zip(model.labels, model.weights)]
    spark.createDataFrame(rows, "label int, weights array<double>").write.parquet(f"{path}/labels")
    rows = [(i, w.tolist(), float(b)) for i, (w, b) in enumerate(zip(model.w, model.b))]
    spark.createDataFrame(rows, "i int, w array<double>, b double").write.parquet(f"{path}/features")


def load_svm(spark: SparkSession, path: str) -> M.KernelSvm:
    """A stored kernel SVM."""
    labels = spark.read.parquet(f"{path}/svm/labels").orderBy("label").collect()
    features = spark.read.parquet(f"{path}/svm/features").orderBy("i").collect()
    return M.KernelSvm([r["label"] for r in labels], np.array([r["weights"] for r in labels]),
                       np.array([r["w"] for r in features]), np.array([r["b"] for r in features]))


def project(examples: DataFrame, path: str) -> DataFrame:
    """Examples with the principal component scores of a stored model."""
    return M.apply_pca(examples, StandardScalerModel.load(f"{path}/scaler"), PCAModel.load(f"{path}/pca"))


def predict_stored(spark: SparkSession, test: DataFrame, model_type: str, path: str) -> DataFrame:
    """Predictions of a stored model: ``user_id``, ``date``, ``label``, ``group_id`` and ``prediction``.

    Classifiers give one row per example, of group -1; autoencoders one per
    group, with -1 where the example doesn't fit the group.
    """
    keys = [*KEYS, "label"]
    if model_type == "autoencoder":
        weights, widths = load_networks(spark, path)
        errors = M.reconstruction_errors(project(test, path).select(*keys, "scores"), weights, widths)
        return anomaly_flag(errors, spark.read.parquet(f"{path}/thresholds"), keys=keys)
    if model_type == "dnn":
        weights, widths = load_networks(spark, path)
        found = M.predict_neural_classifier(test, weights[-1], widths)
    elif model_type == "estimator":
        found = PipelineModel.load(f"{path}/pipeline").transform(_as_vectors(test))
    else:
        found = M.predict_kernel_svm(load_svm(spark, path), project(test, path))
    return found.select(*keys, F.lit(-1).alias("group_id"), F.col("prediction").cast("int").alias("prediction"))


def _as_vectors(examples: DataFrame) -> DataFrame:
    """Examples as library estimators take them: a vector and a number."""
    return examples.select(*KEYS, array_to_vector("features").alias("features"), F.col("label").cast("double"))


def score_predictions(found: DataFrame, model_type: str) -> DataFrame:
    """``group_id``, accuracy, hit_rate and f1 of a stored model's predictions.

    Classifiers have one row for group -1 with the macro F1 and no hit rate,
    autoencoders the anomaly metrics of each group.
    """
    if model_type == "autoencoder":
        return MT.anomaly_metrics(found)
    macro = MT.f1_score(found).where(F.col("class").isNull()).select("f1")
    return MT.accuracy(found).crossJoin(macro).select(  # one row each
        F.lit(-1).alias("group_id"), "accuracy", F.lit(None).cast("double").alias("hit_rate"), "f1")


def score_model(spark: SparkSession, examples: DataFrame, model_type: str, path: str) -> DataFrame:
    """Scores of a stored model on the test examples (see :func:`score_predictions`)."""
    test = examples.where(F.col("split") == "test")
    return score_predictions(predict_stored(spark, test, model_type, path), model_type)


def train_experiment(spark: SparkSession, tables_dir: str, name: str | None = None,
                     model_type: str = "svm", run_ts: dt.datetime | None = None, by_users: bool = False,
                     widths: list[int] | None = None, warm_start: str | None = None,
                     epochs: int = 50, examples: DataFrame | None = None,
                     estimator: Estimator | None = None) -> DataFrame:
    """Train a model family on the examples, save it, and register dataset and model records.

    ``svm``: PCA then the random-feature kernel SVM.  ``autoencoder``: one
    autoencoder per group on the PCA scores, with the caller's layer ``widths``
    if given.  ``dnn``: the neural classifier on the assembled features.
    ``estimator``: the caller's own Spark ML classifier of ``label`` by the vector ``features``.
    ``examples`` (with features and split) replace those built from the tables.
    ``warm_start`` is the path of a stored model whose networks, and projection,
    this one continues.  ``by_users`` tests on users left out of the training instead of later
    dates.  Classifiers are registered with their test accuracy, autoencoders
    with each group's threshold.  Returns the registered model rows.
    """
    if model_type not in ("svm", "autoencoder", "dnn", "estimator") or (model_type == "estimator") != bool(estimator):
        raise ValueError(f"unknown model type {model_type!r}, or an estimator for another type")
    store = TableStore(spark)
    name = name or experiment_name(spark, tables_dir, model_type)
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    ex = features(spark, tables_dir, by_users) if examples is None else examples
    train = ex.where(F.col("split") == "train")
    base = f"{store.table_dir('models')}/{name}/run={run_ts:%Y%m%d%H%M%S}-{new_run_id()}"
    before, shape = load_networks(spark, warm_start) if warm_start else ({}, None)
    if model_type in ("svm", "autoencoder"):
        scaler, pca = ((StandardScalerModel.load(f"{warm_start}/scaler"), PCAModel.load(f"{warm_start}/pca"))
                       if warm_start else M.fit_pca(train))
        scaler.save(f"{base}/scaler")
        pca.save(f"{base}/pca")
        scores = M.apply_pca(ex, scaler, pca)
    thresholds = {-1: None}
    if model_type == "svm":
        _save_svm(spark, f"{base}/svm", M.fit_kernel_svm(scores.where(F.col("split") == "train")))
    elif model_type == "estimator":
        Pipeline(stages=[estimator]).fit(_as_vectors(train)).save(f"{base}/pipeline")
    elif model_type == "dnn":
        weights, shape = M.fit_neural_classifier(train, epochs=epochs, initial_weights=before.get(-1),
                                                 hidden=(shape or widths or [])[1:-1])
        M.network_table(spark, {-1: weights}, shape).write.parquet(f"{base}/networks")
    else:
        weights, table = M.group_autoencoders(scores, widths=shape or widths, epochs=epochs, warm_start=before)
        dim = len(scores.select("scores").first()[0])
        M.network_table(spark, weights, [dim, *(shape or widths or nn.DEFAULT_WIDTHS)[1:-1], dim]).write.parquet(f"{base}/networks")
        table.write.parquet(f"{base}/thresholds")
        thresholds = {r["group_id"]: r["threshold_mse"] for r in table.collect()}
    accuracy = None if model_type == "autoencoder" else score_model(spark, ex, model_type, base).first()["accuracy"]

    lo, hi = ex.agg(F.min("date"), F.max("date")).first()
    new = spark.createDataFrame([(0, None, name, lo, hi, base, run_ts)],
                                "seq int, dataset_id long, name string, start_time date, end_time date, "
                                "state_path string, created_at timestamp_ntz")
    store.write("dataset_catalog", Q.register_datasets(stored(spark, tables_dir, "dataset_catalog"), new))
    dataset_id = (store.read("dataset_catalog").where(F.col("name") == name)
                  .agg(F.min("dataset_id")).first()[0])
    new = spark.createDataFrame([(i, name, model_type, g, t, accuracy, dataset_id, base, run_ts)
                                 for i, (g, t) in enumerate(sorted(thresholds.items()))],
                                "seq int, name string, model_type string, group_id int, threshold_mse double, "
                                "accuracy double, dataset_id long, path string, created_at timestamp_ntz")
    store.write("model_catalog", Q.register_models(stored(spark, tables_dir, "model_catalog"), new))
    return store.read("model_catalog").where(F.col("name") == name).select(
        "model_id", "name", "model_type", "group_id", "threshold_mse", "accuracy", "dataset_id", "path", "created_at")


def train_experiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and register the kernel-SVM family on the training examples."""
    return train_experiment(spark, tables_dir)


def custom_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An experiment whose group models have the caller's layers instead of the default ones."""
    return train_experiment(spark, tables_dir, experiment_name(spark, tables_dir, "custom"), "autoencoder",
                            widths=[25, 16, 4, 16, 25])


def stored_model(spark: SparkSession, tables_dir: str, name: str | None, model_type: str,
                 examples: DataFrame | None = None) -> Row:
    """Catalog row of the newest model of a name; it is trained first if there is none."""
    name = name or experiment_name(spark, tables_dir, model_type)
    for _ in range(2):
        newest = (Q.latest_model(stored(spark, tables_dir, "model_catalog").where(F.col("name") == name))).first()
        if newest:
            return newest
        train_experiment(spark, tables_dir, name, model_type, examples=examples)
    raise LookupError(f"no model {name!r}: the examples have no group to train on")


def evaluate_experiment(spark: SparkSession, tables_dir: str, name: str | None = None,
                        model_type: str = "svm", by_users: bool = False) -> DataFrame:
    """Score the test examples with the newest stored model of a name and log the scores.

    A model that isn't stored yet is trained first, as a ``model_type``.
    ``by_users`` must be as in the model's training.  Returns this evaluation's
    name, model_type, group_id, accuracy, hit_rate and f1.
    """
    newest = stored_model(spark, tables_dir, name, model_type)
    found = score_model(spark, features(spark, tables_dir, by_users), newest["model_type"], newest["path"])
    out = spark.createDataFrame([(newest["name"], newest["model_type"], *r) for r in found.select(
        "group_id", "accuracy", "hit_rate", "f1").collect()], SCORES)
    log_scores(spark, tables_dir, out)
    return out


def log_scores(spark: SparkSession, tables_dir: str, scores: DataFrame) -> None:
    """Append test scores of stored models to the evaluation records."""
    now = dt.datetime.now().replace(microsecond=0)
    TableStore(spark).write("evaluation_records", Q.evaluation_log(
        stored(spark, tables_dir, "evaluation_records"), stored(spark, tables_dir, "model_catalog"),
        scores.withColumn("created_at", F.lit(now).cast("timestamp_ntz"))))


def compare_model_families(spark: SparkSession, tables_dir: str, test_per_group: int = 2,
                           predictions: str = "test_predictions") -> DataFrame:
    """Scores of the kernel SVM, the neural classifier and the group autoencoders on unseen households.

    All three are trained on the same examples (unless stored already), reloaded,
    and scored by their predictions for every example of the test households,
    which are written as the table ``predictions``.
    """
    ex = X.assemble_features(unseen_household_examples(spark, tables_dir, test_per_group))
    test, store = ex.where(F.col("split") == "test"), TableStore(spark)
    models = [stored_model(spark, tables_dir, f"{experiment_name(spark, tables_dir, f)}_unseen{test_per_group}", f, ex)
              for f in ("svm", "dnn", "autoencoder")]
    found = [predict_stored(spark, test, m["model_type"], m["path"]).withColumn("model_type", F.lit(m["model_type"]))
             for m in models]
    store.write(predictions, found[0].unionByName(found[1]).unionByName(found[2]))
    written = store.read(predictions)
    scores = [(m["name"], m["model_type"], r["group_id"], r["accuracy"], r["hit_rate"], r["f1"])
              for m in models for r in score_predictions(
                  written.where(F.col("model_type") == m["model_type"]), m["model_type"]).collect()]
    scores = spark.createDataFrame(scores, SCORES)
    log_scores(spark, tables_dir, scores)
    thresholds = spark.read.parquet(f"{models[2]['path']}/thresholds").select(
        F.lit("autoencoder").alias("model_type"), "group_id", "threshold_mse")
    return scores.join(thresholds, ["model_type", "group_id"], "left").select(
        "model_type", "group_id", F.lit(test.count()).alias("test_rows"), "accuracy", "hit_rate", "f1", "threshold_mse")


def compare_model_families_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three model families compared on the two top households of each group, which none has seen."""
    return compare_model_families(spark, tables_dir)


def evaluate_experiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the newest stored kernel-SVM model on the test examples and log it."""
    return evaluate_experiment(spark, tables_dir)


def reconstruction_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE and MAE of every example under every group's stored autoencoder."""
    path = stored_model(spark, tables_dir, None, "autoencoder")["path"]
    weights, widths = load_networks(spark, path)
    return M.reconstruction_errors(project(features(spark, tables_dir), path).select(*KEYS, "scores"), weights, widths)
