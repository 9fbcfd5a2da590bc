"""Removal of byte strings that an earlier document has too, by a distributed merge of sorted suffixes.

Sorting every suffix would move the corpus many times over.  So only suffixes
at content-defined anchors are sorted: each 50-byte window picks the 24-byte
string with the smallest hash inside it, and neighbouring windows share their
pick.  Anchors that no other document has are left out first.  The others, each
with the stretch of text that its windows cover, are sorted within a task and
sent front-coded: the length of the prefix shared with the string before, then
the rest.  A loser tree merges the runs of a bucket.  It remembers how much each
head shares with the last string put out, so known prefixes are never compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.llm import runs as R
from loadlens.llm.common import bucket_count, text_groups, utf8, with_fields
from loadlens.llm.hashing import BASE, U64, mix, powers

ANCHOR = 24
CHUNK = 1 << 18
SUFFIXES = "bucket int, kind int, docs binary, keys binary, shared binary, sizes binary, tails binary"


def anchor_runs(joined: np.ndarray, fits: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with the same anchor: its place, the first and last window start, and its key.

    ``fits`` says which starts have a whole window of one document.
    """
    letter = mix(np.arange(1, 257, dtype=U64))
    span = window - ANCHOR + 1
    up, down = powers(CHUNK + window, BASE), powers(CHUNK + window, pow(BASE, -1, 1 << 64))
    out = []
    for lo in range(0, len(fits), CHUNK):
        ok = fits[lo:lo + CHUNK]
        if not ok.any():
            continue
        part = joined[lo:lo + len(ok) + window - 1]
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(letter[part] * up[:len(part)])])
        n = len(part) - ANCHOR + 1
        low = mix((sums[ANCHOR:] - sums[:n]) * down[:n]) & ~U64(63)
        low |= np.arange(n, dtype=U64) & U64(63)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < span:
            low = np.minimum(low[:len(low) - span + width], low[span - width:])
        p = np.arange(len(ok))
        place = p + (((low & U64(63)).astype(np.int64) - p) & 63)
        first = np.flatnonzero(ok & np.concatenate([[True], (place[1:] != place[:-1]) | ~ok[:-1]]))
        last = np.flatnonzero(ok & np.concatenate([(place[1:] != place[:-1]) | ~ok[1:], [True]]))
        out.append((place[first] + lo, first + lo, last + lo, mix(low[first] & ~U64(63))))
    if not out:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)
    return tuple(np.concatenate(x) for x in zip(*out))


class Texts:
    """Whole texts end to end, with the starts of all windows that fit."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, window: int):
        self.joined = np.frombuffer(b"".join([*texts, bytes(window)]), np.uint8)
        self.size = np.array([len(t) for t in texts], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.ids = ids
        edge = np.zeros(int(self.size.sum()) + 1, np.int8)
        long_ = self.size >= window
        np.add.at(edge, self.start[long_], 1)
        np.add.at(edge, (self.start + self.size - window + 1)[long_], -1)
        self.fits = np.cumsum(edge[:-1], dtype=np.int8) > 0

    def doc(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.start + self.size, place, side="right")


def suffix_strings(joined: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of bytes per anchor, and its length.

    A row is the anchor, the lengths of the text from the anchor on and before
    it, the rest from the anchor on, then the text before it.  No row is a prefix of another.
    """
    right, left = last + window - place - ANCHOR, place - first
    col = np.arange(2 * (window - ANCHOR))
    at = np.where(col < right[:, None], (place + ANCHOR)[:, None] + col, (first - right)[:, None] + col)
    rest = np.where(col < (right + left)[:, None], joined[np.minimum(at, len(joined) - 1)], 0)
    head = joined[place[:, None] + np.arange(ANCHOR)]
    rows = np.concatenate([head, right[:, None], left[:, None], rest], axis=1).astype(np.uint8)
    return rows, ANCHOR + 2 + right + left


def _spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (first.astype(U64) << U64(8)) | (last - first).astype(U64)


def _found_rows(ids: np.ndarray, spans: np.ndarray, buckets: int) -> list[tuple]:
    return [(*r, b"", b"", b"") for r in R._rows(R.bucket_of_ids(ids, buckets), ids, spans, R.FOUND, False)]


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    names = ["bucket", "kind", "docs", "keys", "shared", "sizes", "tails"]
    return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], names=names)


def sorted_runs(rows: np.ndarray, size: np.ndarray, target: np.ndarray, ids: np.ndarray,
                spans: np.ndarray, buckets: int) -> list[tuple]:
    """Front-coded runs of one task, one per bucket, and what is known within the task.

    Of documents with the same string, only the one with the smallest id travels.
    """
    if not len(rows):
        return []
    order = np.lexsort((np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), target))
    rows, size, target, ids, spans = (x[order] for x in (rows, size, target, ids, spans))
    differs = rows[1:] != rows[:-1]
    new = np.concatenate([[True], differs.any(axis=1) | (target[1:] != target[:-1])])
    start = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(ids, start), np.diff(np.append(start, len(ids))))
    known, kept = ids > least, np.flatnonzero(ids == least)
    out = _found_rows(ids[known], spans[known], buckets)
    rows, size, target, ids, spans = (x[kept] for x in (rows, size, target, ids, spans))
    differs = rows[1:] != rows[:-1]
    shared = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), size[1:])])
    cuts = np.flatnonzero(np.diff(target, prepend=-1))
    shared[cuts] = 0
    col = np.arange(rows.shape[1])
    tail = (col >= shared[:, None]) & (col < size[:, None])
    for a, b in zip(cuts, [*cuts[1:], len(target)]):
        out.append((int(target[a]), R.COMPARE, ids[a:b].tobytes(), spans[a:b].tobytes(),
                    shared[a:b].astype(np.uint8).tobytes(), size[a:b].astype(np.uint8).tobytes(),
                    rows[a:b][tail[a:b]].tobytes()))
    return out


def decode_run(shared: bytes, sizes: bytes, tails: bytes) -> Iterator[tuple[bytes, int]]:
    """Strings of a front-coded run, each with the length it shares with the one before."""
    text, at = b"", 0
    for same, size in zip(shared, sizes):
        end = at + size - same
        text = text[:same] + tails[at:end]
        at = end
        yield text, same


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two different strings that agree in ``known`` bytes."""
    n = min(len(a), len(b)) - known
    x = int.from_bytes(a[known:known + n], "big") ^ int.from_bytes(b[known:known + n], "big")
    return known + n - (x.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: (run, string, length shared with the string put out before).

    A loser tree.  Each waiting head knows its common prefix with the last winner
    it lost to; of two heads, the one that shares more is smaller, and only on a tie are
    bytes compared, from there on.
    """
    count = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple[bytes, int] | None] = [next(r, None) for r in runs] + [None] * (count - len(runs))
    text = [h[0] if h else b"" for h in heads]
    same = [0 if h else -1 for h in heads]       # -1: the run has ended

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser then knows what it shares with the winner."""
        if same[a] != same[b]:
            return (a, b) if same[a] > same[b] else (b, a)
        if same[a] < 0:
            return a, b
        x, y = text[a], text[b]
        if x == y:
            same[b] = len(y)
            return a, b
        common = _common(x, y, same[a])
        if x[common:common + 1] < y[common:common + 1]:
            same[b] = common
            return a, b
        same[a] = common
        return b, a

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while same[best] >= 0:
        yield best, text[best], same[best]
        head = next(runs[best], None)
        text[best], same[best] = head or (b"", -1)
        node = (best + count) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def judge(strings: list[tuple[bytes, list[tuple[int, int]]]], window: int) -> Iterator[tuple[int, int]]:
    """(document, span) of all windows that a document with a smaller id has, for one anchor.

    ``strings`` holds each different string with its (document, span) members.
    """
    owners: dict[bytes, int] = {}
    cut = []
    for text, members in strings:
        least = min(members)[0]
        if len(strings) > 1:
            right = ANCHOR + 2 + text[ANCHOR]
            plain = text[right:] + text[:ANCHOR] + text[ANCHOR + 2:right]
            windows = [plain[i:i + window] for i in range(len(plain) - window + 1)]
            for w in windows:
                if owners.get(w, least) >= least:
                    owners[w] = least
            cut.append(windows)
        for doc, span in members:
            if doc > least:
                yield doc, span
    for (_, members), windows in zip(strings, cut):
        least = min(members)[0]
        hits = [i for i, w in enumerate(windows) if owners[w] < least]
        if hits:
            for doc, span in members:
                if doc == least:
                    for i in hits:
                        yield doc, ((span >> 8) + i) << 8


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts in a document
    with a smaller doc_id.

    ``docs`` needs doc_id (unique; null counts as the smallest) and text, taken as
    UTF-8 bytes (null: empty).  Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``: the remaining bytes, which can end within a character.
    Strings are judged on the input, and matches never cross documents.
    """
    if not 2 * ANCHOR <= window <= ANCHOR + 63:
        raise ValueError(f"window must be {2 * ANCHOR} to {ANCHOR + 63} bytes")
    buckets = bucket_count(docs, per_shuffle=2, per_input=4)  # merged strings take more memory than keys
    docs = docs.select("doc_id", "text", R.document_bucket(F.col("doc_id"), buckets).alias("__bucket"))

    def anchors(batches):
        for table in text_groups(batches, size=4 << 20):
            t = Texts(utf8(table.column("text")), R.id_array(table.column("doc_id")), window)
            place, _, _, keys = anchor_runs(t.joined, t.fits, window)
            yield from R.make_runs(R.short_keys(keys, buckets), t.ids[t.doc(place)], buckets,
                                   short=True).to_batches()

    def suffixes(left: pa.Table, right: pa.Table) -> pa.Table:
        found, out = R.findings(right), []
        if len(found):
            for table in text_groups(iter(left.to_batches()), size=4 << 20):
                t = Texts(utf8(table.column("text")), R.id_array(table.column("doc_id")), window)
                place, first, last, keys = anchor_runs(t.joined, t.fits, window)
                doc, keys = t.doc(place), R.short_keys(keys, buckets)
                hit = np.flatnonzero(R.is_found(keys, t.ids[doc], found))
                for a in range(0, len(hit), 100_000):
                    h = hit[a:a + 100_000]
                    rows, size = suffix_strings(t.joined, place[h], first[h], last[h], window)
                    begin = t.start[doc[h]]
                    out += sorted_runs(rows, size, (keys[h] >> U64(32)).astype(np.int64), t.ids[doc[h]],
                                       _spans(first[h] - begin, last[h] - begin), buckets)
        return _table(out)

    def merge(table: pa.Table) -> pa.Table:
        kinds = table.column("kind").to_numpy()
        done, runs = (table.filter(pa.array(kinds == k)) for k in (R.FOUND, R.COMPARE))
        columns = [runs.column(c).to_pylist() for c in ("docs", "keys", "shared", "sizes", "tails")]
        members = [zip(np.frombuffer(d, np.int64).tolist(), np.frombuffer(k, U64).tolist())
                   for d, k in zip(*columns[:2])]
        hits: list[tuple[int, int]] = []
        group: list[tuple[bytes, list[tuple[int, int]]]] = []
        for run, text, same in merge_runs([decode_run(*x) for x in zip(*columns[2:])]):
            if same < ANCHOR and group:
                hits += judge(group, window)
                group = []
            if not group or same < len(text):
                group.append((text, []))
            group[-1][1].append(next(members[run]))
        if group:
            hits += judge(group, window)
        ids = np.array([h[0] for h in hits], np.int64)
        new = _table(_found_rows(ids, np.array([h[1] for h in hits], U64), buckets))
        return pa.concat_tables([done.select(new.column_names).cast(new.schema), new])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        texts, ids = utf8(left.column("text")), R.id_array(left.column("doc_id"))
        edges: dict[int, list[np.ndarray]] = {}
        for d, k in zip(right.column("docs").to_pylist(), right.column("keys").to_pylist()):
            d, k = R._from_planes(d), np.frombuffer(k, U64)
            at = np.flatnonzero(np.diff(d, prepend=d[0] - 1 if len(d) else 0))
            for a, b in zip(at, [*at[1:], len(d)]):
                edges.setdefault(int(d[a]), []).append(k[a:b])
        rows = []
        for i, text in zip(ids.tolist(), texts):
            if i not in edges:
                rows.append((len(text), 0, 0, text))
                continue
            spans = np.concatenate(edges[i])
            first = (spans >> U64(8)).astype(np.int64)
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, np.minimum(first, len(text)), 1)
            np.add.at(edge, np.minimum(first + (spans & U64(255)).astype(np.int64) + window, len(text)), -1)
            gone = np.cumsum(edge[:-1]) > 0
            n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0))
            rows.append((len(text), int(gone.sum()), n_spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        cols = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)]
        return pa.table([left.column("doc_id"), *cols], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_bucket = docs.groupBy("__bucket")
    shared = R.exchange(docs.select("doc_id", "text").mapInArrow(anchors, R.RUNS), buckets, short=True)
    runs = by_bucket.cogroup(shared.groupBy("bucket")).applyInArrow(suffixes, SUFFIXES)
    repeats = runs.groupBy("bucket").applyInArrow(merge, SUFFIXES).select("bucket", "docs", "keys")
    schema = with_fields(docs.select("doc_id").schema, *[(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
                         ("kept", T.BinaryType()))
    return by_bucket.cogroup(repeats.groupBy("bucket")).applyInArrow(cut, schema)
