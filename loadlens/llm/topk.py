"""Exact top-k search by distributed histogram selection.

Scores are inner products of integer vectors.  Queries and candidates meet in
blocks.  Each pass scores every pair and counts the scores of the range that
still holds a query's k-th best; the global counts narrow that range until it
is one score wide.  Then only scores from there on are read out, and ties go
to the smaller id.  A block never reports bins below its own k-th best score,
since the global one can't lie there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.common import saved

BINS = 1024
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16_384
CANDIDATE_BLOCKS = 64


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = pa.compute.list_flatten(column).to_numpy()
    return values.reshape(len(column), -1)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where that is exact."""
    bound = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _pairs(left: pa.Table, right: pa.Table):
    """Query and candidate ids and scores of one pair of blocks, a slice of queries at a time."""
    if not left.num_rows or not right.num_rows:
        return
    cid, c = right.column("id").to_numpy(), _matrix(right.column("vector"))
    for a in range(0, left.num_rows, 128):
        part = left.slice(a, 128)
        yield part, cid, _scores(_matrix(part.column("vector")), c)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product, its own id left out.

    Both inputs have two columns: a long id and an array<long> vector; vectors
    of one length, whose inner products fit 64 bits.  Rows with a null id,
    vector or component and vectors of another length than the longest take no part; of
    rows with the same id, the one with the smallest vector counts.  Returns query_id, rank from 1,
    id and score; fewer than k rows where there are fewer candidates.
    """
    def clean(df: DataFrame, name: str) -> DataFrame:
        df = df.toDF("id", "vector").where(F.col("id").isNotNull() & ~F.exists("vector", F.isnull))
        return saved(df.groupBy("id").agg(F.min("vector").alias("vector")), name)

    queries, candidates = clean(queries, "queries"), clean(candidates, "candidates")
    facts = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size"),
                           F.max(F.aggregate("vector", F.lit(0).cast("long"),
                                             lambda m, x: F.greatest(m, F.abs(x)))).alias("peak"))
    n, size, peak = facts.first()
    n, size, peak = n or 0, size or 0, peak or 0
    queries, candidates = (df.where(F.size("vector") == size) for df in (queries, candidates))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = max(CANDIDATE_BLOCKS, -(-n // CANDIDATE_BLOCK))
    # every block of queries meets every block of candidates once
    right = (candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
             .groupBy("query_block", "block"))

    def meet(state: DataFrame, function, schema: str) -> DataFrame:
        left = (state.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                .groupBy("query_block", "block"))
        return left.cogroup(right).applyInArrow(function, schema)

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        for part, cid, scores in _pairs(left, right):
            ids = part.column("id").to_numpy()
            low, width = (part.column(x).to_numpy()[:, None] for x in ("low", "width"))
            bins = (scores - low) // width
            # what lies above the range counts as one bin on top, what lies below as none
            bins = np.where(ids[:, None] == cid, -1, np.clip(bins, -1, BINS)) + 1
            flat = np.bincount((bins + np.arange(len(ids))[:, None] * (BINS + 2)).ravel(),
                               minlength=len(ids) * (BINS + 2)).reshape(len(ids), -1)[:, :0:-1]
            above = np.cumsum(flat, axis=1) - flat
            q, b = np.nonzero((flat > 0) & (above < k))
            out[0].append(ids[q])
            out[1].append(BINS - b)
            out[2].append(flat[q, b])
        cols = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in out]
        return pa.table(cols, names=["id", "bin", "n"])

    # |score| <= largest component * sum of the query's components
    reach = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + F.abs(x)) * F.lit(peak)
    state = queries.select("id", "vector", (-reach).alias("low"),
                           (F.floor((reach * 2 + 1) / BINS) + 1).cast("long").alias("width"))
    above = Window.partitionBy("id").orderBy(F.desc("bin"))
    while True:
        state = saved(state, "ranges")
        if (state.agg(F.max("width")).first()[0] or 0) <= 0:
            break
        counts = meet(state, count, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        # the bin that holds the k-th best; with fewer candidates, the lowest one
        found = (counts.withColumn("total", F.sum("n").over(above)).groupBy("id")
                 .agg(F.coalesce(F.max(F.when(F.col("total") >= k, F.col("bin"))), F.min("bin")).alias("bin")))
        # a range one score wide is done: width 0
        state = state.join(found, "id").select(
            "id", "vector", (F.col("low") + F.col("bin") * F.col("width")).alias("low"),
            F.when(F.col("width") > 1, F.floor((F.col("width") - 1) / BINS) + 1).otherwise(0)
            .cast("long").alias("width"))

    def read_out(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        for part, cid, scores in _pairs(left, right):
            ids = part.column("id").to_numpy()
            q, c = np.nonzero((scores >= part.column("low").to_numpy()[:, None]) & (ids[:, None] != cid))
            s = scores[q, c]
            order = np.lexsort((cid[c], -s, q))
            q, c, s = q[order], c[order], s[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k  # ties: no more than k can count
            out[0].append(ids[q[first]])
            out[1].append(cid[c[first]])
            out[2].append(s[first])
        cols = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in out]
        return pa.table(cols, names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (meet(state, read_out, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
