"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Every text is lower-cased (A to Z) and cut into overlapping byte n-grams, so
that spellings and word endings share features.  A feature's value is the log
of how much likelier it is among toxic than among other texts; a logistic
regression weighs these values.  The surest features each have a weight of
their own, all others share one, so every n-gram counts.  Fitting uses a bounded
sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.llm.common import saved, text_groups, utf8, with_fields, without

SLOTS_LOG2 = 20
BLOCKS = 16


@dataclass
class ToxicityModel:
    """One weight per n-gram slot (8 MB in all)."""

    weights: np.ndarray
    intercept: float
    lengths: tuple[int, ...]


def present(texts: list[bytes], lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, slot) pairs of all n-grams, in order."""
    joined = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    start = np.cumsum([0, *[len(t) + 1 for t in texts]])
    codes = joined.astype(np.uint32) + np.uint32(1)
    kind = np.uint32 if len(texts) <= 1 << (32 - SLOTS_LOG2) else np.uint64  # short numbers sort faster
    found = []
    for n in lengths:
        m = len(codes) - n + 1
        if m <= 0:
            continue
        h = codes[:m] + np.uint32(n)
        for j in range(1, n):
            h *= np.uint32(0x01000193)
            h ^= codes[j:j + m]
        h *= np.uint32(0x9E3779B1)
        slot = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - SLOTS_LOG2)
        at = np.arange(m)
        doc = np.searchsorted(start, at, side="right") - 1
        whole = at + n <= start[np.minimum(doc + 1, len(start) - 1)] + 1
        at, doc = at[whole], doc[whole]
        found.append((doc.astype(kind) << kind(SLOTS_LOG2)) | slot[at].astype(kind))
    pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, kind)
    pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))]
    return (pairs >> kind(SLOTS_LOG2)).astype(np.int64), (pairs & kind((1 << SLOTS_LOG2) - 1)).astype(np.int64)


def _counts(sample: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Per block of slots and task: in how many texts of each class a slot occurs."""

    def run(batches):
        total = np.zeros((2, 1 << SLOTS_LOG2), np.int32)
        for table in text_groups(batches, size=1 << 20):
            y = table.column("toxic").to_numpy()
            doc, slot = present(utf8(table.column("text")), lengths)
            for k in (0, 1):
                total[k] += np.bincount(slot[y[doc] == k], minlength=1 << SLOTS_LOG2).astype(np.int32)
        parts = total.reshape(2, BLOCKS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()),
             pa.array([np.ascontiguousarray(parts[:, b]).tobytes() for b in range(BLOCKS)])],
            names=["block", "counts"])

    return sample.select("text", "toxic").mapInArrow(run, "block int, counts binary")


def _totals(counts: DataFrame) -> np.ndarray:
    """The counts of all tasks added up: one row per class, one column per slot."""

    def run(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in table.column("counts").to_pylist())
        return pa.table({"block": table.column("block")[:1], "counts": [total.astype(np.int32).tobytes()]})

    blocks = counts.groupBy("block").applyInArrow(run, "block int, counts binary").collect()
    return np.concatenate([np.frombuffer(r.counts, np.int32).reshape(2, -1) for r in sorted(blocks)], axis=1)


def log_ratios(seen: np.ndarray, texts: tuple[int, int], without_one_of: int | None = None) -> np.ndarray:
    """Log of how much likelier each slot is in a toxic text; 0 for a slot that no text has.

    ``seen`` holds the number of texts with the slot, ``texts`` of all texts, other and toxic.
    With ``without_one_of``, one text of that class that has the slot is left out.
    """
    seen, size = seen.astype(float), np.array(texts, float)[:, None]
    if without_one_of is not None:
        seen[without_one_of] = np.maximum(seen[without_one_of] - 1, 0)
    other, toxic = (seen + size / size.sum()) / size
    return np.log(toxic / other)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
        max_texts: int = 20_000, own_weights: int = 20_000, min_texts: int = 5,
        lengths: tuple[int, ...] = (4, 5, 6), penalty: float = 0.001) -> ToxicityModel:
    """Fit on about ``max_texts`` labelled documents at most, drawn by a hash of doc_id.

    ``labels`` holds doc_id and toxic (0 or 1; other values and nulls are
    left out; a document labelled twice counts twice), ``usable`` says which of its
    rows may be learnt from.  The ``own_weights`` surest n-gram slots that ``min_texts``
    texts have are weighed one by one, the sum of all others as one feature.  Without both classes the model is
    a constant: the smoothed share of toxic labels.
    """
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        rows = rows.where(usable)
    share = min(1.0, max_texts / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select(
        F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic"))
    # at most about max_texts rows of two numbers, so the texts need no shuffle to meet them
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("__id"))
                   .select("text", "toxic").repartition(BLOCKS), "toxicity_sample")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    if not toxic or not other:
        p = (toxic + 0.5) / (toxic + other + 2)
        return ToxicityModel(np.zeros(1 << SLOTS_LOG2), float(np.log(p / (1 - p))), lengths)
    seen = _totals(_counts(sample, lengths))
    ratio = log_ratios(seen, (other, toxic))
    n, p = seen + 1.0
    frequent = np.log(p / (toxic + 2)) - np.log(n / (other + 2))
    surety = np.where(seen.sum(axis=0) >= min_texts, np.abs(frequent) / np.sqrt(1 / n + 1 / p), -1)
    slots = np.argsort(-surety, kind="stable")[:own_weights]
    slots = np.sort(slots[surety[slots] >= 0])
    ratio[slots] = frequent[slots]
    column = np.full(1 << SLOTS_LOG2, len(slots), np.int32)  # the last column is the sum of the rest
    column[slots] = np.arange(len(slots), dtype=np.int32)

    def vectors(batches):
        # a text must not be judged by n-grams that count as toxic only because of itself
        rest = [np.where(column == len(slots), log_ratios(seen, (other, toxic), y), 0.0) for y in (0, 1)]
        for table in text_groups(batches, size=1 << 20):
            doc, slot = present(utf8(table.column("text")), lengths)
            cut = np.searchsorted(doc, np.arange(table.num_rows + 1))
            y = table.column("toxic").to_pylist()
            cols, values = [], []
            for k, a, b in zip(y, cut, cut[1:]):
                own = slot[a:b][column[slot[a:b]] < len(slots)]
                cols.append([*column[own].tolist(), len(slots)])
                values.append([*ratio[own].tolist(), float(rest[k][slot[a:b]].sum())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(y, pa.int32()), pa.array(cols, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float64()))], names=["label", "columns", "values"])

    width = len(slots) + 1
    as_vector = F.udf(lambda c, v: SparseVector(width, c, v), VectorUDT())
    rows = saved(sample.mapInArrow(vectors, "label int, columns array<int>, values array<double>"),
                 "toxicity_vectors")
    rows = rows.select("label", as_vector("columns", "values").alias("features")).persist()
    try:
        model = LogisticRegression(regParam=penalty, maxIter=60, standardization=False).fit(rows)
    finally:
        rows.unpersist()
    return ToxicityModel(model.coefficients.toArray()[column] * ratio, float(model.intercept), lengths)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic.

    A null text scores like an empty one; a column named toxicity is replaced.
    """
    docs = without(docs, "toxicity")

    def run(batches):
        for table in text_groups(batches, size=1 << 20):
            doc, slot = present(utf8(table.column("text")), model.lengths)
            logit = model.intercept + np.bincount(doc, model.weights[slot], minlength=table.num_rows)
            p = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            yield from table.append_column("toxicity", pa.array(p)).to_batches()

    return docs.mapInArrow(run, with_fields(docs.schema, ("toxicity", T.DoubleType())))
