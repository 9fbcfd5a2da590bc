"""Passage removal against a plain dictionary version."""

from __future__ import annotations

import random
import re

from loadlens.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window=13):
    """doc_id -> (n_words, n_removed, kept text), window by window."""
    owner = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        for j in range(len(w) - window + 1):
            k = tuple(w[j:j + window])
            owner[k] = min(owner.get(k, i), i)
    out = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for j in range(len(w) - window + 1):
            if owner[tuple(w[j:j + window])] < i:
                gone.update(range(j, j + window))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def sample_rows(seed=3):
    """Invented documents with shared passages at all offsets, copies and odd texts."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["the", "of", "é", "日本", "x" * rnd.randint(1, 9), str(rnd.randint(0, 999))])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 60)]
    rows = []
    for i in range(120):
        w = [word() for _ in range(rnd.randint(0, 40))]
        for p in rnd.sample(passages, rnd.randint(0, 3)):
            at = rnd.randint(0, len(w))
            w[at:at] = p
        rows.append((i, rnd.choice([" ", "\n", "\t \x0b", "  "]).join(w)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a " * 5000), (204, "a " * 40),
             (205, rows[5][1]), (206, rows[5][1]), (-7, rows[5][1]), (207, "y" * 2_000_000 + " z")]
    return rows


def test_matches_plain_version(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows],
                                 "doc_id long, text string, n_words string, other int").repartition(5)
    got = remove_repeated_passages(docs, respace=True)
    assert got.columns == ["doc_id", "text", "other", "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()}
    assert got == plain(rows)


def test_untouched_texts_keep_their_layout(spark):
    docs = spark.createDataFrame([(1, "a  b\n"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == {1: "a  b\n", 2: ""}
    assert remove_repeated_passages(docs.where("doc_id > 9")).collect() == []
