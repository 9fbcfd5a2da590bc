"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from loadlens.llm import collocations


def plain(rows, least):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + m]) for m in range(1, 6) for i in range(len(w) - m + 1))
    often = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and f[(p[0], *p[i:j])] == a}
    out = set()
    for p, a in often.items():
        if p not in inside:
            cuts = [(1000 * a * n[p[0]] // (f[p[:k]] * f[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            out.add((p[0], " ".join(p[1:]), a, f[p[:k]], f[(p[0], *p[k:])], n[p[0]], score))
    return out


def sample_rows():
    """Invented texts in which some phrases recur, with odd spaces, cases and languages."""
    rnd = random.Random(5)
    phrases = ["New  York City", "in the\tlong run of it", "É É É", "a.b", "x", "run of", "the"]
    rows = [(rnd.choice(["en", "en", "de", None, ""]),
             rnd.choice([" ", "  ", ", ", "\n", "\t"]).join(rnd.choice(phrases) for _ in range(rnd.randint(0, 30))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("en", " .\x1c. "), ("fr", "la " * 5000), ("en", "y" * 300_000)]


def test_matches_plain_counts(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "lang string, text string, f string").repartition(4)
    for least in (20, 100):
        got = collocations.collocations(docs, least).collect()
        want = plain(rows, least)
        assert len(want) > 10 and {tuple(r) for r in got} == want and len(got) == len(want)


def test_filter_that_is_always_full_changes_nothing(spark):
    rows = sample_rows()[:100]
    docs = spark.createDataFrame(rows, "lang string, text string").fillna("und", ["lang"]).repartition(3)
    narrow, full = (
        {tuple(r) for r in collocations.node_flow(collocations.count_edges(docs, pairs)).where("f >= 20").collect()}
        for pairs in (collocations.frequent_pairs(docs, 20), collocations.frequent_pairs(docs, 1, bits=7) | 255))
    assert narrow == full


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
