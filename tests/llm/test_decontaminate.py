"""Leak search against a full edit-distance table."""

from __future__ import annotations

import random

from loadlens.llm.decontaminate import best_place, find_leaks, plain, without_leaks


def table_distance(item, text):
    """Least distance of item to any part of text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance_equals_table():
    rnd = random.Random(4)
    for _ in range(200):
        item = "".join(rnd.choices("ab c", k=rnd.randint(1, 90)))
        text = "".join(rnd.choices("ab c", k=rnd.randint(0, 120)))
        assert best_place(item, text) == table_distance(item, text)


def test_leaks_match_table(spark):
    """Invented items planted into invented documents with zero to many edits."""
    rnd = random.Random(8)
    words = lambda n: " ".join("".join(rnd.choices("etaoinsh", k=rnd.randint(2, 8))) for _ in range(n))
    items = [(i, words(rnd.randint(3, 40))) for i in range(12)] + [(50, None), (51, " "), (52, "Zq")]
    docs = []
    for d in range(60):
        text = list(rnd.choice(items[:12])[1].upper())
        for _ in range(rnd.randint(0, 12)):
            text[rnd.randrange(len(text))] = rnd.choice(["", "x", "yy"])
        docs.append((d, words(rnd.randint(0, 30)) + " \n" + "".join(text) + "\t" + words(5)))
    docs += [(90, None), (91, ""), (92, docs[0][1]), (93, "zq " * 3000)]
    want = set()
    for d, t in docs:
        for i, q in items:
            q = plain(q)
            cost = table_distance(q, plain(t))[0] if q and len(plain(t)) < 4000 else len(q)
            if q and (cost <= int(len(q) * 0.06) or q in plain(t)):
                want.add((d, i, cost if len(plain(t)) < 4000 else 0))
    dd = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bb = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for block in (4_000_000, 300):
        got = find_leaks(dd, bb, block_chars=block).collect()
        assert len(got) == len(want) and {(r.doc_id, r.item_id, r.distance) for r in got} == want
    clean = {r.doc_id for r in without_leaks(dd, bb).collect()}
    assert clean == {d for d, _ in docs} - {d for d, _, _ in want} and {90, 91} <= clean
    assert find_leaks(dd, bb.limit(0)).collect() == []
