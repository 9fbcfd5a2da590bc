"""Load curves estimated from what is known about a household: a ridge regression of all slots at once.

One pass adds up products of the features, of flags for those that are there,
and of the slot means.  Everything else follows from these sums: means and
deviations, weights with missing values at the mean, and the strength of the
penalty, which is chosen by the error on households left out of the fit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
PENALTIES = (1e-4, 1e-3, 1e-2, 3e-2, 0.1, 0.3, 1.0, 3.0)  # times the number of days


def _sums(rows: DataFrame, folds: int) -> np.ndarray:
    """Sums of products per fold: (features, flags, constant) times (the same, slots, squared length of the curve)."""

    def part(batches):
        total = {}
        for pdf in batches:
            for fold, some in pdf.groupby("fold"):
                x, y = (np.stack(some[c].to_numpy()).astype(float) for c in ("x", "load"))
                there = np.isfinite(x)
                a = np.column_stack([np.where(there, x, 0.0), there, np.ones(len(x))])
                total[fold] = total.get(fold, 0.0) + a.T @ np.column_stack([a, y, (y ** 2).sum(axis=1)])
        for fold, s in total.items():
            yield pd.DataFrame({"fold": fold, "i": np.arange(len(s)), "s": list(s)})

    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds)).cast("int").alias("fold")
    found = (rows.select(fold, "x", "load").mapInPandas(part, "fold int, i int, s array<double>").groupBy("fold", "i")
             .agg(Summarizer.sum(array_to_vector("s")).alias("s")).orderBy("fold", "i").collect())
    if not found:
        raise ValueError("no days to fit")
    size = max(r["i"] for r in found) + 1
    return np.array([r["s"].toArray() for r in found]).reshape(-1, size, len(found[0]["s"]))


def fit_curves(rows: DataFrame, names: list[str], folds: int = FOLDS) -> DataFrame:
    """Fit curves ``load`` on features ``x`` (array of double, null where unknown) of each ``user_id``'s days.

    Returns the model as a table: per feature in the order of ``names``, then for
    the constant, its ``mean``, ``std`` and the ``weights`` of all slots.
    """
    parts = _sums(rows, folds)
    total, d = parts.sum(axis=0), len(names)
    n = np.maximum(np.diag(total)[d:2 * d], 1.0)
    mean = total[:d, 2 * d] / n
    std = np.sqrt(np.maximum(np.diag(total)[:d] / n - mean ** 2, 0.0))
    scale = np.where(std > 1e-9, 1.0 / np.maximum(std, 1e-9), 0.0)
    change = np.zeros((d + 1, 2 * d + 1))  # from sums to standardized features, 0 where unknown
    change[range(d), range(d)], change[range(d), range(d, 2 * d)], change[d, 2 * d] = scale, -mean * scale, 1.0
    held = np.append(np.ones(d), 0.0)

    def products(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return change @ s[:, :2 * d + 1] @ change.T, change @ s[:, 2 * d + 1:-1]

    def weights(s: np.ndarray, penalty: float) -> np.ndarray:
        square, target = products(s)
        return np.linalg.lstsq(square + np.diag(held * penalty * s[2 * d, 2 * d]), target, rcond=None)[0]

    def error(penalty: float) -> float:
        out = 0.0
        for left_out in parts:
            w = weights(total - left_out, penalty)
            square, target = products(left_out)
            out += left_out[2 * d, -1] - 2 * (w * target).sum() + (w * (square @ w)).sum()
        return out

    best = min(PENALTIES, key=error) if len(parts) > 1 else PENALTIES[-1]
    table = [(i, name, float(m), float(s), w.tolist()) for i, (name, m, s, w) in enumerate(
        zip([*names, "constant"], [*mean, 0.0], [*(scale > 0) * std, 0.0], weights(total, best)))]
    return rows.sparkSession.createDataFrame(table, "i int, feature string, mean double, std double, weights array<double>")


def estimated_load(x: str | Column, model: DataFrame) -> Column:
    """Curve that a fitted model gives for features ``x``, never below 0."""
    *features, constant = model.orderBy("i").collect()  # one row per feature
    mean, std = (np.array([r[c] for r in features]) for c in ("mean", "std"))
    weights, base = np.array([r["weights"] for r in features]), np.array(constant["weights"])

    @F.pandas_udf("array<double>")
    def curve(xs: pd.Series) -> pd.Series:
        if not len(xs):
            return pd.Series([], dtype=object)
        z = (np.stack(xs.to_numpy()).astype(float) - mean) / np.where(std > 0, std, np.inf)
        return pd.Series(list(np.maximum(np.nan_to_num(z) @ weights + base, 0.0)))

    return curve(x)
