"""Winnowing against a plain version that looks at every window."""

from __future__ import annotations

import random

import numpy as np

from loadlens.llm import fingerprints as W


def plain(text, gram, window):
    """Positions of the rightmost smallest gram of every window, by the operator's own hashes."""
    if not text:
        return []
    gram = min(gram, len(text))
    rank = [int(W.hash_grams(np.frombuffer(text[i:i + gram], np.uint8), gram)[0]) >> 32
            for i in range(len(text) - gram + 1)]
    window = min(window, len(rank))
    return sorted({max(range(i, i + window), key=lambda j: (-rank[j], j)) for i in range(len(rank) - window + 1)})


def test_keeps_the_rightmost_smallest_gram_of_every_window():
    rnd = random.Random(1)
    texts = [bytes(rnd.choice(b"ab c") for _ in range(n)) for n in (1, 2, 5, 6, 7, 30, 400)] + [b"", b"a" * 100]
    for text in texts:
        for gram, window in ((1, 1), (5, 4), (7, 13), (16, 32), (3, 8)):
            hashes, at = W.winnow(text, gram, window)
            assert at.tolist() == plain(text, gram, window)
            assert len(hashes) == len(at)


def test_equal_grams_have_equal_hashes_and_others_differ():
    data = b"0123456789abcdefghij0123456789abcdefghij"
    for gram in range(1, 20):
        hashes = W.hash_grams(np.frombuffer(data, np.uint8), gram)
        assert len(hashes) == len(data) - gram + 1 and (hashes[:len(hashes) - 20] == hashes[20:]).all()
        assert len(set(hashes.tolist())) == 20 if gram <= 20 else True


def test_shared_stretches_are_found():
    rnd = random.Random(2)
    word = lambda n: bytes(rnd.randrange(97, 123) for _ in range(n))
    for _ in range(50):
        shared = word(W.GRAM + W.WINDOW - 1)
        one, other = (dict(zip(*map(np.ndarray.tolist, W.winnow(word(rnd.randrange(90)) + shared + word(70)))))
                      for _ in range(2))
        assert set(one) & set(other)


def test_columns_nulls_and_likeness(spark):
    long = "x" * 70_000 + "é and so on"
    rows = [(1, "the same words", "the same words", "mine"), (1, None, "", None), (2, "", "text", ""), (3, long, long, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, other string, Fingerprint string").repartition(2)
    got = W.add_fingerprints(docs, {"text": "fingerprint", "other": "second"})
    assert got.columns == ["doc_id", "text", "other", "fingerprint", "second"]
    got = got.select("doc_id", "text", W.likeness(got.fingerprint, got.second).alias("like"),
                     W.written(got.fingerprint).alias("written"))
    got = {(r.doc_id, (r.text or "")[:3]): (r.like, len(r.written) > 0) for r in got.collect()}
    assert got == {(1, "the"): (1.0, True), (1, ""): (1.0, False), (2, ""): (0.0, False), (3, "xxx"): (1.0, True)}
    assert W.add_fingerprints(docs.where("doc_id > 5")).collect() == []
