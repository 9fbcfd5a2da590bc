"""Greedy selection of household features and their products by validation F1.

The classifier is a least-squares fit of one score per class.  Its sums of
products are taken once, over all training rows and every product that may be
tried; the weights of any subset then follow from those sums without another pass.
One job scores all candidates of a step on the validation rows, a seeded tenth of
the training rows.  Test rows are never read.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators.prepare import random_split

# Ships the helpers below with each task, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["user_id", "date"]
VECTORS = ["user_vec", "tax_vec", "weather_vec"]
RIDGE = 1e-3


def _design(pdf: pd.DataFrame, pairs: list[tuple[int, int]]) -> np.ndarray:
    """One row per example: household, tax and weather values, a constant, and the products.

    An answer that is not ``given`` counts as 0 in products.
    """
    parts = [np.stack(pdf[c].to_numpy()).astype(float) for c in VECTORS]
    user = parts[0]
    if "given" in pdf:
        given = np.stack(pdf["given"].to_numpy())
        user = user[:, :given.shape[1]] * given
    return np.column_stack([*parts, np.ones(len(user)), *[user[:, i] * user[:, j] for i, j in pairs]])


def macro_f1(confusion: np.ndarray) -> float:
    """Mean F1 of the classes seen as label (rows) or prediction (columns)."""
    sides = confusion.sum(axis=0) + confusion.sum(axis=1)
    seen = sides > 0
    return float(np.mean(2 * np.diag(confusion)[seen] / sides[seen])) if seen.any() else 0.0


class SubsetScorer:
    """Validation F1 of classifiers that use some of the features and products."""

    def __init__(self, examples: DataFrame, pairs: list[tuple[int, int]], fraction: float, seed: int):
        train = examples.where(F.col("split") == "train").drop("split")
        given = ["given"] if "given" in train.columns else []
        self.rows = (random_split(train, KEYS, fraction, seed).select(*VECTORS, *given, "label", "split")
                     .persist(StorageLevel.MEMORY_AND_DISK))
        self.pairs = pairs
        first = self.rows.first()
        self.users = len(first["user_vec"]) if first else 0
        self.base = sum(len(first[c]) for c in VECTORS) + 1 if first else 0
        self.classes = int(self.rows.agg(F.max("label")).first()[0]) + 1 if first else 0
        self.sums = self._sums()

    def _sums(self) -> np.ndarray:
        pairs, classes = self.pairs, self.classes

        def part(batches):
            total = None
            for pdf in batches:
                if len(pdf):
                    x = _design(pdf, pairs)
                    s = x.T @ np.column_stack([x, np.eye(classes)[pdf["label"].to_numpy()]])
                    total = s if total is None else total + s
            if total is not None:
                yield pd.DataFrame({"i": np.arange(len(total)), "s": list(total)})

        sums = (self.rows.where("split = 'train'").mapInPandas(part, "i int, s array<double>")
                .groupBy("i").agg(Summarizer.sum(array_to_vector("s")).alias("s")).orderBy("i").collect())
        return np.array([r["s"].toArray() for r in sums])

    def weights(self, columns: list[int]) -> np.ndarray:
        """Weights of all columns and classes; zero for columns that are not used."""
        out = np.zeros((len(self.sums), self.classes))
        square = self.sums[np.ix_(columns, columns)] + RIDGE * np.eye(len(columns))
        out[columns] = np.linalg.solve(square, self.sums[columns, len(self.sums):])
        return out

    def scores(self, subsets: list[list[int]]) -> list[float]:
        """Macro F1 on the validation rows for each subset of columns."""
        if not len(self.sums):
            return [0.0] * len(subsets)
        weights, pairs, classes = [self.weights(s) for s in subsets], self.pairs, self.classes

        def part(batches):
            found = np.zeros((len(weights), classes * classes))
            for pdf in batches:
                if len(pdf):
                    x, label = _design(pdf, pairs), pdf["label"].to_numpy()
                    for k, w in enumerate(weights):
                        found[k] += np.bincount(label * classes + (x @ w).argmax(axis=1),
                                                minlength=classes * classes)
            yield pd.DataFrame({"i": np.arange(len(found)), "s": list(found)})

        rows = (self.rows.where("split = 'test'").mapInPandas(part, "i int, s array<double>")
                .groupBy("i").agg(Summarizer.sum(array_to_vector("s")).alias("s")).collect())
        out = [0.0] * len(subsets)
        for r in rows:
            out[r["i"]] = macro_f1(r["s"].toArray().reshape(classes, classes))
        return out

    def close(self) -> None:
        self.rows.unpersist()


def backward_selection(examples: DataFrame, names: list[str], rest: str | None = None,
                       fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Drop household features while validation macro F1 strictly improves.

    ``names`` label the first elements of ``user_vec``; later elements
    belong together to the feature ``rest``, or always stay without one.  Of equally good
    removals the first in that order counts.  One row per round with the removed feature
    and the F1 after removing it.
    """
    scorer = SubsetScorer(examples, [], fraction, seed)
    out = []
    try:
        features = {n: [i] for i, n in enumerate(names)}
        if rest and scorer.users > len(names):
            features[rest] = list(range(len(names), scorer.users))
        keep = list(range(scorer.base))
        current = scorer.scores([keep])[0]
        while features:
            trials = {n: [c for c in keep if c not in gone] for n, gone in features.items()}
            results = dict(zip(trials, scorer.scores(list(trials.values()))))
            best = max(results, key=results.get)
            if results[best] <= current:
                break
            keep, current = trials[best], results[best]
            del features[best]
            out.append((len(out) + 1, best, current))
    finally:
        scorer.close()
    return examples.sparkSession.createDataFrame(out, "round int, removed string, f1 double")


def forward_crosses(examples: DataFrame, names: list[str], fraction: float = 0.1,
                    seed: int = 0) -> DataFrame:
    """Add products of two household features that raise validation macro F1.

    Every pair of ``names`` (the first elements of ``user_vec``), each feature
    with itself included, is tried once in the order of the products' names and kept
    when it raises the score above the current one.  ``examples`` may say which of
    these features were ``given`` (array of boolean); the others are 0 in products.
    """
    pairs = sorted(((i, j) for i in range(len(names)) for j in range(i, len(names))),
                   key=lambda p: f"{names[p[0]]}*{names[p[1]]}")
    scorer = SubsetScorer(examples, pairs, fraction, seed)
    out = []
    try:
        keep = list(range(scorer.base))
        current = scorer.scores([keep])[0]
        start = 0
        while start < len(pairs):
            # all that follow are scored at once; those after the first gain are scored again with it
            results = scorer.scores([[*keep, scorer.base + k] for k in range(start, len(pairs))])
            gain = next((k for k, f1 in enumerate(results, start) if f1 > current), None)
            if gain is None:
                break
            keep.append(scorer.base + gain)
            current, start = results[gain - start], gain + 1
            i, j = pairs[gain]
            out.append((len(out) + 1, f"{names[i]}*{names[j]}", current))
    finally:
        scorer.close()
    return examples.sparkSession.createDataFrame(out, "step int, cross string, f1 double")
