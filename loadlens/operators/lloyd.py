"""Many k-means starts at once: one Spark job per Lloyd iteration for all of them.

MLlib fits one start per job sequence, so a sweep of 25 starts for several
k values launches thousands of small jobs.  Here every live start advances
together: the centres of all starts travel with the task, each partition
assigns its points to the nearest centre of every start and returns partial
sums (vector sum, count, squared error) per (start, group), and Spark adds
the partials per (start, group).  Starts are seeded with k-means++ over all points.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs inside Python workers: ship by value so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def squares(x: np.ndarray) -> np.ndarray:
    """Squared length of every curve."""
    return (x * x).sum(1)


def nearest(x: np.ndarray, c: np.ndarray, length2: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (lowest on ties) and the squared distance.

    ``length2`` are the :func:`squares` of ``x``, if known: they serve the centres of every start.
    """
    length2 = squares(x) if length2 is None else length2
    d2 = length2[:, None] - x @ (2.0 * c).T + squares(c)[None, :]
    idx = np.argmin(d2, axis=1)
    return idx, np.maximum(d2[np.arange(len(x)), idx], 0.0)


def _matrices(batches, col: str):
    """Curves of each Arrow batch as one matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(col).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _digests(x: np.ndarray) -> np.ndarray:
    """A whole number per curve, from its content alone."""
    with np.errstate(over="ignore"):
        odd = (np.arange(1, x.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        return (np.ascontiguousarray(x).view(np.uint64) * odd).sum(axis=1, dtype=np.uint64)


def _chances(digests: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A number in (0, 1) per curve, from its digest and the seed alone."""
    with np.errstate(over="ignore"):
        h = digests ^ np.uint64((seed * 1_000_003 + step + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return ((h >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53


def seed_centres(points: DataFrame, k: int, seeds: list[int], col: str) -> dict[int, np.ndarray]:
    """k-means++ centres of every start over all points, one pass per centre for all starts.

    A point is drawn with a chance in proportion to its squared distance from
    the centres so far: each draws an exponential time with that rate from a hash of its
    curve, and the earliest wins.  So the result does not depend on partitions.
    """
    centres: dict[int, list[np.ndarray]] = {s: [] for s in seeds}
    for step in range(k):
        chosen = {s: np.array(c) for s, c in centres.items()}

        def earliest(batches):
            best: dict[int, tuple[float, list[float]]] = {}
            for x in _matrices(batches, col):
                length2, digests = squares(x), _digests(x)
                for s, c in chosen.items():
                    rate = nearest(x, c, length2)[1] if len(c) else np.ones(len(x))
                    time = -np.log(_chances(digests, s, step)) / np.maximum(rate, 1e-300)
                    i = int(np.argmin(time))
                    found = (float(time[i]), x[i].tolist())
                    best[s] = min(best.get(s, found), found)
            yield pa.RecordBatch.from_pylist([{"s": s, "t": t, "v": v} for s, (t, v) in best.items()],
                                             pa.schema([("s", pa.int32()), ("t", pa.float64()),
                                                        ("v", pa.list_(pa.float64()))]))

        rows = (points.select(col).mapInArrow(earliest, "s int, t double, v array<double>")
                .groupBy("s").agg(F.min(F.struct("t", "v")).alias("b")).collect())
        for r in rows:
            centres[r.s].append(np.array(r.b.v))
    return {s: np.array(c) for s, c in centres.items()}


def _partials(points: DataFrame, starts: dict[tuple[int, int], np.ndarray], col: str) -> dict:
    """Per start and group: members, squared error and vector sum.

    A partition adds up all its batches and returns one row per start and group.
    """
    def part(batches):
        total: dict[tuple[int, int], list[np.ndarray]] = {}
        for x in _matrices(batches, col):
            length2 = squares(x)
            for key, c in starts.items():
                idx, d2 = nearest(x, c, length2)
                member = (idx[:, None] == np.arange(len(c))).astype(float)
                found = [member.sum(axis=0), d2 @ member, member.T @ x]
                total[key] = [a + b for a, b in zip(total[key], found)] if key in total else found
        rows = [{"k": k, "s": s, "g": g, "n": int(n[g]), "sse": float(sse[g]), "v": v[g].tolist()}
                for (k, s), (n, sse, v) in total.items() for g in range(len(n)) if n[g]]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("k", pa.int32()), ("s", pa.int32()), ("g", pa.int32()), ("n", pa.int64()),
            ("sse", pa.float64()), ("v", pa.list_(pa.float64()))]))

    out = points.select(col).mapInArrow(part, "k int, s int, g int, n long, sse double, v array<double>")
    rows = out.groupBy("k", "s", "g").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"),
                                          Summarizer.sum(array_to_vector("v")).alias("v")).collect()
    res: dict = {}
    for r in rows:
        res.setdefault((r["k"], r["s"]), {})[r["g"]] = (r["n"], r["sse"], r["v"].toArray())
    return res


def multi_start(points: DataFrame, ks: list[int], n_init: int, seed: int = 0,
                max_iter: int = 300, tol: float = 1e-6, col: str = "load"
                ) -> dict[int, list[np.ndarray]]:
    """Best centres per k over ``n_init`` starts each (lowest within-group sum of squares)."""
    first = seed_centres(points, max(ks), [seed + i for i in range(n_init)], col)
    if not len(first[seed]):
        return {}
    # the first k of a start's centres are what k-means++ would draw for k
    live = {(k, i): first[seed + i][:k] for k in ks for i in range(n_init)}
    cost: dict[tuple[int, int], float] = {}
    centres = dict(live)
    for _ in range(max_iter):
        if not live:
            break
        parts = _partials(points, live, col)
        nxt = {}
        for key, c in live.items():
            groups = parts.get(key, {})
            cost[key] = sum(v[1] for v in groups.values())
            new = np.array([groups[g][2] / groups[g][0] if g in groups else c[g]
                            for g in range(len(c))])
            centres[key] = new
            if np.max(np.abs(new - c)) > tol * max(1.0, np.max(np.abs(c))):
                nxt[key] = new
        live = nxt
    best: dict[int, list[np.ndarray]] = {}
    for k in ks:
        keys = sorted((cost.get((k, s), float("inf")), s) for s in range(n_init))
        best[k] = list(centres[(k, keys[0][1])])
    return best


def group_stats(points: DataFrame, centres: list[list[float]], col: str = "load"
                ) -> dict[int, tuple[int, float, np.ndarray]]:
    """Per group of the nearest-centre assignment: member count, squared error, vector sum."""
    return _partials(points, {(0, 0): np.array(centres, dtype=float)}, col).get((0, 0), {})
