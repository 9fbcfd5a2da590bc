"""Top-k search against a full sort."""

from __future__ import annotations

import numpy as np

from loadlens.llm.topk import top_k


def plain(queries, rows, k):
    out = []
    for q, v in queries:
        s = sorted((-sum(a * b for a, b in zip(v, c)), i) for i, c in rows if i != q)[:k]
        out += [(q, r, i, -x) for r, (x, i) in enumerate(s, 1)]
    return sorted(out)


def test_matches_full_sort_with_ties(spark):
    rnd = np.random.default_rng(3)
    for scale in (2, 3_000_000):
        rows = [(int(i), rnd.integers(-scale, scale, 7).tolist()) for i in range(-5, 300)]
        rows += [(1000 + i, rows[3][1]) for i in range(80)] + [(2000, [0] * 7)]
        queries = [r for r in rows if r[0] % 9 == 0]
        bad = [(3000, None), (3001, [1, None, 1, 1, 1, 1, 1]), (None, [1] * 7), (3002, [1])]
        c = spark.createDataFrame(rows + bad + rows[:3], "a long, b array<long>").repartition(4)
        q = spark.createDataFrame(queries + bad, "a long, b array<long>")
        assert sorted(map(tuple, top_k(q, c, 5).collect())) == plain(queries, rows, 5)


def test_few_or_no_candidates(spark):
    c = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "a long, b array<long>")
    assert sorted(map(tuple, top_k(c, c, 5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert top_k(c, c.limit(0), 5).collect() == [] and top_k(c.limit(0), c, 5).collect() == []
    assert top_k(c.limit(1), c.limit(1), 5).collect() == []
