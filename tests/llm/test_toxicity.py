"""Toxicity scores: feature extraction against plain slicing, held-out accuracy, odd inputs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from loadlens.llm.toxicity import SLOTS_LOG2, ToxicityModel, fit, log_ratios, present, score


def test_features_are_the_distinct_grams():
    texts = [b"Abca bca", b"", b"abc", b"xyz" * 9]
    doc, slot = present(texts, (3, 4))
    for i, t in enumerate(texts):
        t = b" " + t.lower() + b" "
        grams = {t[j:j + n] for n in (3, 4) for j in range(len(t) - n + 1)}
        assert abs(int((doc == i).sum()) - len(grams)) <= 0
    assert set(slot[doc == 2]) & set(slot[doc == 0])


def test_learns_invented_bad_words(spark):
    """The vocabulary and the 'bad' words are made up for the test."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("etaoinshrdlu", k=rnd.randint(2, 8)))
    rows = []
    for i in range(1500):
        bad = i % 4 == 0
        w = [word() for _ in range(rnd.randint(5, 60))]
        if bad:
            w.insert(rnd.randrange(len(w)), rnd.choice(["zorgle", "QUIXBAD", "vumpish"]))
        rows.append((i, " ".join(w), int(bad)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9999, None), (None, 1)],
                                   "doc_id long, toxic int")
    held = F.pmod("doc_id", F.lit(5)) == 0
    model = fit(docs, labels, ~held)
    odd = spark.createDataFrame([(5000, None, ""), (5005, "", ""), (5010, "zorgle " * 200_000, "")], docs.schema)
    got = {r.doc_id: r.toxicity for r in score(docs.where(held).union(odd), model).collect()}
    right = sum((got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0)
    assert right >= 0.97 * 300
    assert got[5000] == got[5005] < 0.5 < got[5010]


def test_one_class_gives_a_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, high in (([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)):
        model = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = {r.toxicity for r in score(docs, model).collect()}
        assert len(got) == 1 and (got.pop() >= 0.5) == high


def plain_slot(gram: bytes) -> int:
    h = gram[0] + 1 + len(gram)
    for byte in gram[1:]:
        h = (h * 0x01000193 & 0xFFFFFFFF) ^ (byte + 1)
    h = h * 0x9E3779B1 & 0xFFFFFFFF
    return ((h ^ (h >> 15)) * 0x85EBCA77 & 0xFFFFFFFF) >> (32 - SLOTS_LOG2)


def test_scores_match_a_plain_sum_over_all_grams(spark):
    """The texts and weights are made up for the test."""
    weights = np.random.default_rng(2).normal(0, 0.1, 1 << SLOTS_LOG2)
    texts = [None, "", "a", "Some words, some WORDS", "日本語 text " * 30, "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in score(docs, ToxicityModel(weights, -0.5, (4, 5))).collect()}
    for i, text in enumerate(texts):
        t = b" " + (text or "").encode().lower() + b" "
        slots = {plain_slot(t[j:j + n]) for n in (4, 5) for j in range(len(t) - n + 1)}
        assert math.isclose(got[i], 1 / (1 + math.exp(0.5 - sum(weights[s] for s in slots))), rel_tol=1e-9)


def test_log_ratios_of_counts():
    seen = np.array([[0, 8, 0], [0, 0, 2]])
    unseen, other, toxic = log_ratios(seen, (8, 2))
    assert unseen == 0 and other < 0 < toxic
    # without the only text that has it, a slot says nothing
    assert log_ratios(np.array([[0], [1]]), (8, 2), without_one_of=1)[0] == 0
