"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from loadlens.llm.components import connected_components
from loadlens.llm.simhash import fingerprint, keep_one_per_group, linked_roots, near_duplicates


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    s = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def plain_components(prints):
    """Smallest reachable id per id, by repeated relaxation over all pairs."""
    comp = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 3 and comp[j] < comp[i]:
                    comp[i], changed = comp[j], True
    return comp


def invented_texts(seed=5):
    """Texts made up for the test: near copies, repeats, case changes and odd ones."""
    rnd = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [rnd.choice(["The", "É", "cat", "sat", "on", "mats", "x"]) + str(rnd.randint(0, 60))
                for _ in range(rnd.choice([3, 30, 300]))]
        for _ in range(rnd.randint(1, 9)):
            w = list(base)
            for _ in range(rnd.randint(0, 2)):
                w[rnd.randrange(len(w))] = "new" + str(rnd.randint(0, 9))
            texts.append(rnd.choice([" ", "\n "]).join(w))
    return [*texts, None, "", " \n", "one", "One", "two words", "É é", "a " * 70_000, "\x1f\x85"]


def test_groups_match_plain_version(spark):
    rows = list(enumerate(invented_texts(), start=10))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, bits int")
    want = {i: plain_fingerprint(t) for i, t in rows}
    comp = plain_components(want)
    for size in (200_000, 3):
        got = near_duplicates(docs.repartition(4), cell_size=size).collect()
        assert {r.doc_id: r.bits % (1 << 64) for r in got} == want
        assert {r.doc_id: r.component_id for r in got} == comp
    kept = {r.doc_id for r in keep_one_per_group(docs).collect()}
    assert kept == set(comp.values())


def test_index_finds_every_link():
    rnd = np.random.default_rng(1)
    near = (rnd.integers(0, 1 << 63, 40, np.uint64)[:, None]
            ^ (np.uint64(1) << rnd.integers(0, 64, (40, 20)).astype(np.uint64))).ravel()
    bits = np.unique(np.concatenate([near, rnd.integers(0, 1 << 63, 500, np.uint64)]))
    order, parent = linked_roots(bits, 3)
    s = bits[order]
    close = np.bitwise_count(s[:, None] ^ s[None, :]) <= 3
    label = np.arange(len(s))
    while True:
        new = np.where(close, label[None, :], len(s)).min(axis=1)
        if (new == label).all():
            break
        label = new
    assert (parent == label).all()


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
