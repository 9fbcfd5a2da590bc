"""A classifier that reads household, income and weather data as separate sequences before it joins them.

Every source passes a convolution and an LSTM layer; the last outputs of all
LSTM layers pass a sigmoid and a linear layer, then softmax.  Training rows are
dealt into shards of a bounded size by their key.  In every epoch each shard
takes a pass of mini-batches from the same weights, and the weights and step
sizes of all shards are averaged, so the result doesn't depend on how Spark
partitions the rows.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ships the network below with each task, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTERS, WIDTH, UNITS = 8, 5, 5
SHARD_ROWS = 4096
Params = dict[str, np.ndarray]


def init_params(sources: int, classes: int, seed: int) -> Params:
    """First weights of all layers; every joined unit starts as the one of its class."""
    rnd = np.random.default_rng(seed)

    def layer(a: int, b: int, size: float) -> np.ndarray:
        return rnd.normal(0.0, size, (a, b))

    out = {}
    for s in range(sources):
        out |= {f"conv{s}": layer(WIDTH, FILTERS, math.sqrt(2 / WIDTH)), f"conv{s}_bias": np.zeros(FILTERS),
                f"lstm{s}": layer(FILTERS, 4 * UNITS, 0.45), f"lstm{s}_back": layer(UNITS, 4 * UNITS, 0.5),
                f"lstm{s}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)}  # remembers at first
    return out | {"joined": layer(sources * UNITS, classes, 1.5), "joined_bias": np.zeros(classes),
                  "out": 4.0 * np.eye(classes) - 2.0, "out_bias": np.zeros(classes)}


def flatten(params: Params) -> np.ndarray:
    return np.concatenate([w.ravel() for w in params.values()])


def unflatten(flat: np.ndarray, like: Params) -> Params:
    ends = np.cumsum([w.size for w in like.values()])
    return {k: part.reshape(w.shape) for (k, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


@dataclass
class Network:
    """A fitted network: the mean and deviation of each source's values, its layers and the groups it tells apart."""

    scaling: list[np.ndarray]
    layers: Params
    groups: list[int]

    def inputs(self, columns: list[pd.Series]) -> list[np.ndarray]:
        return [(np.stack(c.to_numpy()).astype(float) - mean) / std for c, (mean, std) in zip(columns, self.scaling)]


def fit_scaling(train: DataFrame, sources: list[str]) -> list[np.ndarray]:
    """Per source, the means and deviations (1 for a constant) of its values, place by place."""
    found = train.select(*[Summarizer.metrics("mean", "std").summary(array_to_vector(s)).alias(s)
                           for s in sources]).first()
    out = []
    for s in sources:
        mean, std = found[s]["mean"].toArray(), found[s]["std"].toArray()
        out.append(np.stack([mean, np.where(std > 1e-9, std, 1.0)]))
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _read(p: Params, s: int, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Last LSTM output for each sequence of source ``s``, and what its gradient needs."""
    seen = sliding_window_view(np.pad(x, ((0, 0), (WIDTH // 2, WIDTH // 2))), WIDTH, axis=1)
    h = np.maximum(seen @ p[f"conv{s}"] + p[f"conv{s}_bias"], 0.0)
    given = h @ p[f"lstm{s}"] + p[f"lstm{s}_bias"]
    out = cell = np.zeros((len(x), UNITS))
    steps = []
    for t in range(x.shape[1]):
        z = given[:, t] + out @ p[f"lstm{s}_back"]
        gates, new = sigmoid(z[:, :3 * UNITS]), np.tanh(z[:, 3 * UNITS:])
        i, f, o = gates[:, :UNITS], gates[:, UNITS:2 * UNITS], gates[:, 2 * UNITS:]
        steps.append((out, cell, i, f, o, new))
        cell = f * cell + i * new
        out = o * np.tanh(cell)
    return out, (seen, h, steps, cell)


def _read_back(p: Params, s: int, kept: tuple, delta: np.ndarray) -> Params:
    """Gradients of a source's layers, through all steps of its sequence."""
    seen, h, steps, cell = kept
    back, later = np.zeros_like(p[f"lstm{s}_back"]), np.zeros_like(cell)
    given = np.empty((len(h), len(steps), 4 * UNITS))
    for t in reversed(range(len(steps))):
        out, before, i, f, o, new = steps[t]
        told = np.tanh(cell)
        later = later + delta * o * (1 - told ** 2)
        z = np.concatenate([later * new * i * (1 - i), later * before * f * (1 - f),
                            delta * told * o * (1 - o), later * i * (1 - new ** 2)], axis=1)
        given[:, t] = z
        back += out.T @ z
        delta, later, cell = z @ p[f"lstm{s}_back"].T, later * f, before
    flat = given.reshape(-1, 4 * UNITS)
    conv = (given @ p[f"lstm{s}"].T * (h > 0)).reshape(-1, FILTERS)
    return {f"conv{s}": seen.reshape(-1, WIDTH).T @ conv, f"conv{s}_bias": conv.sum(axis=0),
            f"lstm{s}": h.reshape(-1, FILTERS).T @ flat, f"lstm{s}_back": back, f"lstm{s}_bias": flat.sum(axis=0)}


def probabilities(p: Params, xs: list[np.ndarray]) -> np.ndarray:
    joined = sigmoid(np.concatenate([_read(p, s, x)[0] for s, x in enumerate(xs)], axis=1) @ p["joined"]
                     + p["joined_bias"])
    z = joined @ p["out"] + p["out_bias"]
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gradients(p: Params, xs: list[np.ndarray], target: np.ndarray, keep: np.ndarray) -> tuple[float, Params]:
    """Mean cross-entropy and its gradients; ``keep`` scales the sources' outputs (0 where dropped)."""
    read = [_read(p, s, x) for s, x in enumerate(xs)]
    sources = np.concatenate([out for out, _ in read], axis=1) * keep
    joined = sigmoid(sources @ p["joined"] + p["joined_bias"])
    z = joined @ p["out"] + p["out_bias"]
    z -= z.max(axis=1, keepdims=True)
    delta = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    row = np.arange(len(target))
    loss = -np.log(delta[row, target] + 1e-300).mean()
    delta[row, target] -= 1.0
    delta /= len(target)
    hidden = delta @ p["out"].T * joined * (1 - joined)
    out = {"joined": sources.T @ hidden, "joined_bias": hidden.sum(axis=0),
           "out": joined.T @ delta, "out_bias": delta.sum(axis=0)}
    into = np.split(hidden @ p["joined"].T * keep, len(xs), axis=1)
    for s, (_, kept) in enumerate(read):
        out |= _read_back(p, s, kept, into[s])
    return float(loss), {k: out[k] for k in p}


def train_pass(state: np.ndarray, like: Params, xs: list[np.ndarray], target: np.ndarray, batch: int, rate: float,
               dropout: float, seed: list[int], done: int) -> np.ndarray:
    """One shuffled pass of Adam; ``state`` holds weights, mean gradients and mean squares, ``done`` counts earlier steps."""
    w, m, v = state.copy()
    rnd = np.random.default_rng(seed)
    order = rnd.permutation(len(target))
    for start in range(0, len(order), batch):
        some, done = order[start:start + batch], done + 1
        keep = (rnd.random((len(some), len(xs) * UNITS)) >= dropout) / (1 - dropout)
        g = flatten(gradients(unflatten(w, like), [x[some] for x in xs], target[some], keep)[1])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * m / (1 - 0.9 ** done) / (np.sqrt(v / (1 - 0.999 ** done)) + 1e-8)
    return np.stack([w, m, v])


def fit_branches(train: DataFrame, sources: list[str], keys: list[str], epochs: int = 50, batch: int = 32,
                 rate: float = 0.001, dropout: float = 0.2, seed: int = 0,
                 initial: Network | None = None) -> Network:
    """Fit the network on ``train``; an ``initial`` one, of an earlier fit on the same groups, is continued."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    groups, n = sorted(counts), sum(counts.values())
    if not n:
        raise ValueError("no rows to fit")
    if initial and initial.groups != groups:
        raise ValueError(f"the stored network knows the groups {initial.groups}, not {groups}")
    like = initial.layers if initial else init_params(len(sources), len(groups), seed)
    net = Network(initial.scaling if initial else fit_scaling(train, sources), like, groups)
    shards = math.ceil(n / SHARD_ROWS)
    rows = (train.select(F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(shards)).cast("int").alias("shard"),
                         F.xxhash64(*keys, "label", *sources).alias("place"), "label", *sources)
            .repartition(shards, "shard").persist(StorageLevel.MEMORY_AND_DISK))
    at_once = max(epochs, 1) if shards == 1 else 1  # a single shard has nothing to wait for
    state, steps = np.stack([flatten(like), *np.zeros((2, len(flatten(like))))]), 0

    def run(epoch: int, start: np.ndarray, done: int):
        def learn(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("place")
            xs = net.inputs([pdf[s] for s in sources])
            target, now = np.searchsorted(groups, pdf["label"].to_numpy()), start
            for e in range(epoch, epoch + at_once):
                steps_before = done + (e - epoch) * math.ceil(len(pdf) / batch)
                now = train_pass(now, like, xs, target, batch, rate, dropout, [seed, e, int(pdf["shard"].iloc[0])],
                                 steps_before)
            return pd.DataFrame({"n": [len(pdf)], "s": [(now * len(pdf)).ravel()]})
        return learn

    try:
        for epoch in range(0, epochs, at_once):
            total = (rows.groupBy("shard").applyInPandas(run(epoch, state, steps), "n long, s array<double>")
                     .agg(Summarizer.sum(array_to_vector("s")).alias("s")).first()["s"])
            state = total.toArray().reshape(state.shape) / n
            steps += math.ceil(n / shards / batch)
    finally:
        rows.unpersist()
    return Network(net.scaling, unflatten(state[0], like), groups)


def predict_branches(df: DataFrame, net: Network, sources: list[str]) -> DataFrame:
    """``df`` with the ``probability`` of each group and the likeliest one (the lower of equals) as ``prediction``."""
    @F.pandas_udf("array<double>")
    def probability(*columns: pd.Series) -> pd.Series:
        if not len(columns[0]):
            return pd.Series([], dtype=object)
        return pd.Series(list(probabilities(net.layers, net.inputs(columns))))

    best = F.array_position("probability", F.array_max("probability")).cast("int")
    return df.withColumn("probability", probability(*sources)).withColumn(
        "prediction", F.element_at(F.array(*[F.lit(int(g)) for g in net.groups]), best))
