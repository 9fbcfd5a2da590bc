"""Jobs that fit and score group models on the built training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import examples as X
from loadlens.operators import models as M
from loadlens.operators import nn
from loadlens.operators.selection import backward_selection, forward_crosses
from loadlens.plans.context import households
from loadlens.plans.training import HOUSEHOLD_FEATURES, training_examples
from loadlens.sources.snapshot import load_examples, save_examples
from loadlens.sources.store import TableStore

KEYS = ["user_id", "date"]


def features(spark: SparkSession, tables_dir: str, by_users: bool = False) -> DataFrame:
    """Training examples with the concatenated feature vector.

    Model jobs hold out the last 30 days by default (the households' later
    days are predicted from their earlier ones); ``by_users`` holds out the
    top users of each group instead.
    """
    return X.assemble_features(training_examples(spark, tables_dir, by_users=by_users))


def scores(spark: SparkSession, tables_dir: str, k: int = M.PCA_DIM,
           by_users: bool = False) -> DataFrame:
    return M.pca_scores(features(spark, tables_dir, by_users), k)


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household, tax and weather vectors concatenated into one feature vector."""
    return features(spark, tables_dir).select(*KEYS, "features", "label")


def valid_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training examples whose vectors all have the common length and no null."""
    ex = training_examples(spark, tables_dir)
    return X.valid_examples(ex).select(*KEYS, "user_vec", "tax_vec", "weather_vec", "label")


def class_subset_job(spark: SparkSession, tables_dir: str, group: int = 0) -> DataFrame:
    """Examples of one group, split 90/10 by a seeded hash."""
    ex = training_examples(spark, tables_dir)
    return X.class_subset(ex, group, split=True).select(*KEYS, "label", "split")


def example_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example set stored under a name and read back."""
    ex = training_examples(spark, tables_dir)
    store = TableStore(spark)
    save_examples(ex, "weekday_groups", store)
    return load_examples(spark, "weekday_groups", store).select(
        *KEYS, "user_vec", "tax_vec", "weather_vec", "label", "split")


def pca_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred principal component scores (25) of every example, fitted on train."""
    return scores(spark, tables_dir).select(*KEYS, "split", "scores")


def kernel_svm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RBF-kernel (random feature) SVM predictions of the test examples' groups."""
    return M.kernel_svm(scores(spark, tables_dir))


def cross_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold stratified accuracy of the kernel SVM on the training examples."""
    return M.cross_validate(scores(spark, tables_dir))


def neural_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax network predictions and class probabilities for the test examples."""
    return M.neural_classifier(features(spark, tables_dir))


def one_vs_rest_job(spark: SparkSession, tables_dir: str, group: int = 0) -> DataFrame:
    """Linear SVM of one group against the rest on raw features."""
    ex = X.binary_label(features(spark, tables_dir), group)
    return M.one_vs_rest(ex)


def group_autoencoder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One autoencoder per group on PCA scores: its threshold and number of training rows.

    The networks are stored as the table ``models/group_autoencoders``.
    """
    examples = scores(spark, tables_dir)
    weights, table = M.group_autoencoders(examples)
    width = len(examples.first()["scores"])
    TableStore(spark).write("models/group_autoencoders", M.network_table(
        spark, weights, [width, *nn.DEFAULT_WIDTHS[1:-1], width]))
    return table


def backward_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household features removed one by one while validation F1 strictly improves."""
    return backward_selection(training_examples(spark, tables_dir, by_users=False),
                              HOUSEHOLD_FEATURES, rest="dwelling_type")


def forward_crosses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of numeric household features kept when they raise validation F1."""
    homes = households(spark, tables_dir).groupBy("user_id").agg(
        F.array(*[F.max(F.col(c).isNotNull()) for c in HOUSEHOLD_FEATURES]).alias("given"))
    examples = training_examples(spark, tables_dir, by_users=False).join(homes, "user_id")
    return forward_crosses(examples, HOUSEHOLD_FEATURES)
