"""Byte-string removal against a plain dictionary version, and the merge against a plain sort."""

from __future__ import annotations

import os.path
import random

from loadlens.llm.suffix_dedup import merge_runs, remove_repeated_bytes


def plain(rows, window=50):
    owner = {}
    for i, t in rows:
        b = (t or "").encode()
        for j in range(len(b) - window + 1):
            k = b[j:j + window]
            owner[k] = min(owner.get(k, i), i)
    out = {}
    for i, t in rows:
        b, gone = (t or "").encode(), set()
        for j in range(len(b) - window + 1):
            if owner[b[j:j + window]] < i:
                gone.update(range(j, j + window))
        spans = sum(j in gone and j - 1 not in gone for j in range(len(b)))
        out[i] = (len(b), len(gone), spans, bytes(c for j, c in enumerate(b) if j not in gone))
    return out


def test_matches_plain_version(spark):
    """Invented documents with passages around the window's length, at all offsets."""
    rnd = random.Random(6)
    text = lambda n: "".join(rnd.choices("ab é\n日", k=n))
    passages = [text(n) for n in (30, 40, 45, 60, 90, 300)] + ["a" * 70]
    rows = []
    for i in range(150):
        t = text(rnd.randint(0, 80))
        for p in rnd.sample(passages, rnd.randint(0, 3)):
            cut = rnd.randint(0, 12)
            t = t[:rnd.randint(0, len(t))] + p[cut:len(p) - rnd.randint(0, 12)] + text(rnd.randint(0, 9))
        rows.append((i, t))
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "a" * 500), (204, rows[3][1]), (-5, rows[3][1]),
             (205, "\0" * 60), (206, "\0" * 55 + "x"), (207, "x" * 49), (208, "x" * 49), (209, rows[8][1] * 900),
             (210, rows[8][1] * 2)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    want = plain(rows)
    assert {i: got[i][:3] for i in got} == {i: want[i][:3] for i in want}
    assert got == want
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_merge_gives_sorted_strings_and_shared_lengths():
    rnd = random.Random(2)
    for count in (0, 1, 2, 3, 7):
        runs = [sorted(bytes(rnd.choices(b"ab", k=5)) for _ in range(rnd.randint(0, 20))) for _ in range(count)]

        def coded(run):
            before = b""
            for s in run:
                yield s, len(os.path.commonprefix([before, s]))
                before = s

        out = list(merge_runs([coded(r) for r in runs]))
        assert [s for _, s, _ in out] == sorted(s for r in runs for s in r)
        before = b""
        for _, s, same in out:
            assert same == len(os.path.commonprefix([before, s]))
            before = s
