"""Exchange of hashed anchors and windows between documents, in sorted runs.

A task never sends a key of one document twice, and of several documents that
share a key within a task only the one with the smallest id travels: what is
known within the task is sent straight to the documents.  So a passage that a
third of all documents share costs each bucket one entry per task.

A *run* row has a destination ``bucket``, its ``kind`` (keys to compare, or
findings already made), the ids of the documents and one key for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.hashing import U64, mix

COMPARE, FOUND = 0, 1
RUNS = "bucket int, kind int, docs binary, keys binary"
SMALLEST = -(1 << 63)
LOW = U64(0xFFFFFFFF)


def document_bucket(doc_id: Column, buckets: int) -> Column:
    """Bucket that holds a document; a null id counts as the smallest id."""
    i = F.coalesce(doc_id.cast("long"), F.lit(SMALLEST))
    return F.pmod(i.bitwiseXOR(F.shiftright(i, 17)), F.lit(buckets)).cast("int")


def bucket_of_ids(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (ids ^ (ids >> 17)) % buckets


def id_array(column) -> np.ndarray:
    return np.asarray(column.cast(pa.int64()).fill_null(SMALLEST).to_numpy(zero_copy_only=False)
                      if isinstance(column, pa.Array) else
                      column.cast(pa.int64()).fill_null(SMALLEST).to_numpy())


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Keys of which 32 bits and the bucket number count: enough to filter by."""
    return (((hashes >> U64(32)) % U64(buckets)) << U64(32)) | (hashes & LOW)


def of_document(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Keys made specific to a document, so that one sorted lookup serves many documents."""
    return mix(keys ^ mix(ids.astype(np.int64).view(U64) + U64(1)))


def _planes(ids: np.ndarray) -> bytes:
    """Ascending ids as differences, bytes of equal weight together: compresses to a byte or two each."""
    gaps = np.diff(ids, prepend=np.int64(0))
    return np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64)
    return np.cumsum(gaps.ravel())


def _rows(target: np.ndarray, ids: np.ndarray, keys: np.ndarray, kind: int,
          short: bool) -> Iterator[tuple]:
    order = np.lexsort((ids, target))
    target, ids, keys = target[order], ids[order], keys[order]
    cuts = np.flatnonzero(np.diff(target, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(target)]):
        part = keys[a:b]
        data = (part & LOW).astype(np.uint32) if short and kind == COMPARE else part
        yield int(target[a]), kind, _planes(ids[a:b]), data.tobytes()


def _table(rows: list[tuple]) -> pa.Table:
    cols = list(zip(*rows)) or [(), (), (), ()]
    return pa.table([pa.array(cols[0], pa.int32()), pa.array(cols[1], pa.int32()),
                     pa.array(cols[2], pa.binary()), pa.array(cols[3], pa.binary())],
                    names=["bucket", "kind", "docs", "keys"])


def make_runs(keys: np.ndarray, ids: np.ndarray, buckets: int, short: bool) -> pa.Table:
    """Runs of one task's keys.

    ``short``: find keys that any other document has (32 bits travel);
    otherwise, find keys that a document with a smaller id has.
    """
    if not len(keys):
        return _table([])
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(start, len(keys)))
    least, most = np.minimum.reduceat(ids, start), np.maximum.reduceat(ids, start)
    known = np.repeat(least != most, size) if short else ids > np.repeat(least, size)
    unique = keys[start]
    at = (unique >> U64(32)) if short else ((unique >> U64(32)) % U64(buckets))
    rows = list(_rows(at.astype(np.int64), least, unique, COMPARE, short))
    rows += _rows(bucket_of_ids(ids[known], buckets), ids[known], keys[known], FOUND, short)
    return _table(rows)


def matcher(buckets: int, short: bool):
    """Function for one bucket's runs: says which documents' keys others have too."""

    def match(table: pa.Table) -> pa.Table:
        kinds = table.column("kind").to_numpy()
        bucket = table.column("bucket")[0].as_py()
        done = table.filter(pa.array(kinds == FOUND))
        runs = table.filter(pa.array(kinds == COMPARE))
        if not runs.num_rows:
            return done
        ids = np.concatenate([_from_planes(x) for x in runs.column("docs").to_pylist()])
        width = np.uint32 if short else U64
        keys = np.concatenate([np.frombuffer(x, width) for x in runs.column("keys").to_pylist()])
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(np.append(start, len(keys)))
        least = np.minimum.reduceat(ids, start)
        if short:
            hit = np.repeat(least != np.maximum.reduceat(ids, start), size)
        else:
            hit = ids > np.repeat(least, size)
        ids, keys = ids[hit], keys[hit].astype(U64)
        if short:
            keys |= U64(bucket) << U64(32)
        new = _table(list(_rows(bucket_of_ids(ids, buckets), ids, keys, FOUND, short)))
        return pa.concat_tables([done.select(new.column_names).cast(new.schema), new])

    return match


def exchange(runs: DataFrame, buckets: int, short: bool) -> DataFrame:
    """Findings of all runs, addressed to the documents' buckets."""
    return runs.groupBy("bucket").applyInArrow(matcher(buckets, short), RUNS)


def findings(table: pa.Table) -> np.ndarray:
    """The document-specific keys found for one bucket of documents."""
    parts = [of_document(np.frombuffer(k, U64), _from_planes(d))
             for d, k in zip(table.column("docs").to_pylist(), table.column("keys").to_pylist())]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, U64)


def is_found(keys: np.ndarray, ids: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which of the documents' keys are among ``found``."""
    if not len(found) or not len(keys):
        return np.zeros(len(keys), bool)
    own = of_document(keys, ids)
    return found[np.minimum(np.searchsorted(found, own), len(found) - 1)] == own
