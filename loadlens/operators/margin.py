"""Linear max-margin classifiers, many of them fitted at once.

A *problem* tells one class from all others, on all rows but those of one fold.
All problems take their next quasi-Newton step in the same Spark job: every
partition adds up each problem's squared hinge loss and gradient at a few
step lengths, and the driver picks the best.  The features' sums of products,
taken once, show where to start and which way to go.  So the classes of a multiclass
model, and all folds of a cross-validation, cost no more jobs than one fit.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ships the helpers below with each task, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Features = Callable[[np.ndarray], np.ndarray]
STEPS = (2.0, 1.0, 0.5, 0.1)
MEMORY = 10


@dataclass(frozen=True)
class Problem:
    """Tell ``label`` from the rest, on all rows whose fold isn't ``left_out``."""

    label: int
    left_out: int = -1


def with_constant(x: np.ndarray, features: Features | None) -> np.ndarray:
    z = features(x) if features else x
    return np.column_stack([z, np.ones(len(z))])


def losses(z: np.ndarray, label: np.ndarray, fold: np.ndarray, problems: list[Problem], at: np.ndarray,
           direction: np.ndarray, steps: tuple[float, ...]) -> np.ndarray:
    """Per problem: its number of rows, then for each step the loss and its gradient, as sums."""
    sign = np.where(label[:, None] == [p.label for p in problems], 1.0, -1.0)
    used = fold[:, None] != [p.left_out for p in problems]
    here, slope = z @ at.T, z @ direction.T
    out = [used.sum(axis=0)[:, None]]
    for t in steps:
        gap = np.maximum(1.0 - sign * (here + t * slope), 0.0) * used
        out += [(gap ** 2).sum(axis=0)[:, None], -2.0 * (gap * sign).T @ z]
    return np.column_stack(out)


def _direction(gradient: np.ndarray, memory: list[tuple[np.ndarray, np.ndarray]], inverse: np.ndarray,
               reach: float) -> np.ndarray:
    """Limited-memory quasi-Newton direction from the ``inverse`` curvature of the problem if all rows counted."""
    q, used = gradient.copy(), []
    for s, y in reversed(memory):
        a = s @ q / (s @ y)
        q -= a * y
        used.append((a, s, y))
    q = (inverse * q).sum(axis=1)
    if memory:
        s, y = memory[-1]
        q *= s @ y / (y @ (inverse * y).sum(axis=1))
    else:
        q *= reach
    for a, s, y in reversed(used):
        q += s * (a - y @ q / (s @ y))
    return -q


def _row_sums(rows: DataFrame, features: Features | None, one: Callable[..., np.ndarray]) -> DataFrame:
    """Sum over all rows of a matrix that ``one`` computes from features, labels and folds: lines ``i``, ``s``."""

    def part(batches):
        total = None
        for pdf in batches:
            if len(pdf):
                z = with_constant(np.stack(pdf["x"].to_numpy()), features)
                s = one(z, pdf["label"].to_numpy(), pdf["fold"].to_numpy())
                total = s if total is None else total + s
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "s": list(total)})

    return (rows.mapInPandas(part, "i int, s array<double>").groupBy("i")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("s"))).alias("s")))


def _matrix(lines: DataFrame) -> np.ndarray:
    return np.array([r["s"] for r in lines.orderBy("i").collect()])


def _inverse_curvature(rows: DataFrame, features: Features | None, held: np.ndarray) -> np.ndarray:
    """Inverse of twice the features' mean products plus ``held`` on the diagonal; a task inverts it."""
    def invert(pdf: pd.DataFrame) -> pd.DataFrame:
        products = np.stack(pdf.sort_values("i")["s"].to_numpy())
        found = np.linalg.inv(2 * products / products[-1, -1] + np.diag(held) + 1e-9 * np.eye(len(products)))
        return pd.DataFrame({"i": np.arange(len(found)), "s": list(found)})

    products = _row_sums(rows, features, lambda z, label, fold: z.T @ z)  # the constant's square counts the rows
    return _matrix(products.groupBy().applyInPandas(invert, "i int, s array<double>"))


def fit_margins(rows: DataFrame, problems: list[Problem], c: float, features: Features | None = None,
                max_iter: int = 50, tol: float = 1e-4) -> np.ndarray:
    """One row of weights per problem, its constant last.

    ``rows`` has ``x`` (array of double), ``label`` and ``fold``; ``features``
    turns a matrix of ``x`` into the features proper.  Minimises |w|^2 / 2 plus
    ``c`` times the squared hinge loss; stops when no problem gains more than
    the share ``tol`` in a step.
    """
    first = rows.select("x").first()
    if not first:
        raise ValueError("no rows to fit")
    width = with_constant(np.array([first[0]], float), features).shape[1]
    at = np.zeros((len(problems), width))

    def sums(direction: np.ndarray, steps: tuple[float, ...]) -> np.ndarray:
        start = at.copy()
        return _matrix(_row_sums(rows, features, lambda z, label, fold: losses(
            z, label, fold, problems, start, direction, steps)))

    free = np.append(np.ones(width - 1), 0.0)  # the constant isn't held small

    def objective(total: np.ndarray, k: int, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = np.maximum(total[:, :1], 1.0)
        part = total[:, 1 + k * (width + 1):1 + (k + 1) * (width + 1)] / n
        held = w * free / (c * n)
        return part[:, 0] + (held * w).sum(axis=1) / 2, part[:, 1:] + held

    first = sums(at, (0.0,))
    value, gradient = objective(first, 0, at)
    inverse = _inverse_curvature(rows, features, free / (c * max(first[:, 0].max(), 1.0)))
    memory, reach = [[] for _ in problems], np.ones(len(problems))
    for _ in range(max_iter):
        direction = np.stack([_direction(g, m, inverse, r) for g, m, r in zip(gradient, memory, reach)])
        total = sums(direction, STEPS)
        tried = [(t, *objective(total, k, at + t * direction)) for k, t in enumerate(STEPS)]
        gains = np.zeros(len(problems))
        for p in range(len(problems)):
            t, values, gradients = min(tried, key=lambda x: x[1][p])
            gains[p] = (value[p] - values[p]) / max(abs(value[p]), 1e-12)
            if gains[p] <= 0:  # too far, or at the end
                memory[p], reach[p], gains[p] = [], reach[p] / 20, reach[p] > 1e-3
                continue
            s, y = t * direction[p], gradients[p] - gradient[p]
            if s @ y > 1e-12 * (y @ y):
                memory[p] = [*memory[p], (s, y)][-MEMORY:]
            at[p], value[p], gradient[p] = at[p] + s, values[p], gradients[p]
        if gains.max() <= tol:
            break
    return at


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` kept in memory or on disk, in at least as many partitions as there are cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def predicted_label(x: Column, fold: Column, problems: list[Problem], weights: np.ndarray,
                    features: Features | None = None) -> Column:
    """The label whose problem scores a row highest (the lower one of equals), among the
    problems that left out its fold."""
    order = sorted(range(len(problems)), key=lambda i: problems[i].label)
    labels, left_out = (np.array([getattr(problems[i], f) for i in order]) for f in ("label", "left_out"))
    w = weights[order]

    @F.pandas_udf("int")
    def best(xs: pd.Series, folds: pd.Series) -> pd.Series:
        if not len(xs):
            return pd.Series([], dtype="int32")
        score = with_constant(np.stack(xs.to_numpy()).astype(float), features) @ w.T
        score[folds.to_numpy()[:, None] != left_out] = -np.inf
        return pd.Series(labels[score.argmax(axis=1)])

    return best(x, fold)
