"""Removal of word passages that an earlier document has too, by difference-cover anchors.

Seven consecutive words are hashed only where the word's number modulo 7 is in
the difference cover {0, 1, 3}.  For every pair of remainders some shift of at
most 6 takes both into the cover, so two equal passages of 13 words always
share an anchor at the same place of both.  Anchors that several documents
have are extended to the 13-word windows around them, and those windows are
compared exactly as 64-bit hashes: of 10^13 windows, about one in two million
would find a false partner.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.llm import runs as R
from loadlens.llm.common import bucket_count, text_groups, utf8, with_fields, without
from loadlens.llm.hashing import Words, hash_windows, hash_words, inside

PERIOD, COVER = 7, (0, 1, 3)


def _anchors(words: Words, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of the anchors and their keys."""
    length = window - PERIOD + 1
    ok = inside(words, length)
    number = np.arange(len(ok)) - words.first[words.doc[:len(ok)]]
    ok &= np.isin(np.arange(PERIOD), COVER)[number % PERIOD]
    ok &= words.count[words.doc[:len(ok)]] >= window
    at = np.flatnonzero(ok)
    return at, R.short_keys(hash_windows(words, length)[at], buckets)


def _spread(at: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Mask of ``n`` places covered by [x - before, x + after] for any x of ``at``."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, np.maximum(at - before, 0), 1)
    np.add.at(edge, np.minimum(at + after + 1, n), -1)
    return np.cumsum(edge)[:n] > 0


def remove_repeated_passages(docs: DataFrame, window: int = 13,
                             respace: bool = False) -> DataFrame:
    """Remove each word covered by a ``window``-word passage that also starts in a
    document with a smaller doc_id.

    ``docs`` needs doc_id and text; other columns stay.  ``text`` becomes the
    kept words joined by one space, or stays as it is where nothing is removed
    (``respace``: joined by one space there too).  Adds ``n_words`` and
    ``n_removed``; columns of those names are replaced.  A null text has no
    words and becomes empty; a null doc_id counts as the smallest; rows with the same
    doc_id never match each other.  Windows are judged on the input.
    """
    if window < 2 * PERIOD - 1:
        raise ValueError(f"window must be {2 * PERIOD - 1} words or more")
    buckets = bucket_count(docs)
    docs = without(docs, "n_words", "n_removed", "__bucket").withColumn(
        "__bucket", R.document_bucket(F.col("doc_id"), buckets))

    def anchor_runs(batches):
        for table in text_groups(batches):
            words = hash_words(utf8(table.column("text")))
            at, keys = _anchors(words, window, buckets)
            ids = R.id_array(table.column("doc_id"))[words.doc[at]]
            yield from R.make_runs(keys, ids, buckets, short=True).to_batches()

    def window_runs(left: pa.Table, right: pa.Table) -> pa.Table:
        found = R.findings(right)
        if not len(found):
            return R.make_runs(found, found.view(np.int64), buckets, short=False)
        hashes, owners = [], []
        for table in text_groups(left.to_batches()):  # no more than one group is cut into words at a time
            words = hash_words(utf8(table.column("text")))
            ids = R.id_array(table.column("doc_id"))
            at, keys = _anchors(words, window, buckets)
            at = at[R.is_found(keys, ids[words.doc[at]], found)]
            ok = inside(words, window)
            ok &= _spread(at, PERIOD - 1, 0, len(words.hashes))[:len(ok)]
            at = np.flatnonzero(ok)
            hashes.append(hash_windows(words, window)[at])
            owners.append(ids[words.doc[at]])
        if not hashes:
            return R.make_runs(found[:0], found[:0].view(np.int64), buckets, short=False)
        return R.make_runs(np.concatenate(hashes), np.concatenate(owners), buckets, short=False)

    schema = with_fields(without(docs, "__bucket").schema, ("n_words", T.LongType()),
                         ("n_removed", T.LongType()))

    def rewrite(left: pa.Table, right: pa.Table) -> pa.Table:
        found = R.findings(right)
        done = [rewrite_group(table, found) for table in text_groups(left.to_batches())]
        return pa.concat_tables(done or [rewrite_group(left, found)])

    def rewrite_group(table: pa.Table, found: np.ndarray) -> pa.Table:
        texts = utf8(table.column("text"))
        words = hash_words(texts)
        ids = R.id_array(table.column("doc_id"))
        hit = np.zeros(0, np.int64)
        if len(found):
            at = np.flatnonzero(inside(words, window))
            hit = at[R.is_found(hash_windows(words, window)[at], ids[words.doc[at]], found)]
        gone = _spread(hit, 0, window - 1, len(words.hashes))
        removed = np.bincount(words.doc[gone], minlength=len(texts))
        out = []
        for text, first, n, r in zip(texts, words.first, words.count, removed):
            if r:
                text = b" ".join(compress(text.split(), (~gone[first:first + n]).tolist()))
            elif respace:
                text = b" ".join(text.split())
            out.append(text)
        table = table.drop_columns(["__bucket"])
        at = table.column_names.index("text")
        table = table.set_column(at, "text", pa.array(out, pa.binary()).cast(pa.string()))
        return (table.append_column("n_words", pa.array(words.count, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())))

    by_bucket = docs.groupBy("__bucket")
    shared = R.exchange(docs.select("doc_id", "text").mapInArrow(anchor_runs, R.RUNS),
                        buckets, short=True)
    windows = by_bucket.cogroup(shared.groupBy("bucket")).applyInArrow(window_runs, R.RUNS)
    repeated = R.exchange(windows, buckets, short=False)
    return by_bucket.cogroup(repeated.groupBy("bucket")).applyInArrow(rewrite, schema)
