"""Fingerprints of documents by winnowing.

A text is hashed in grams of ``gram`` consecutive bytes, and of every window
of ``window`` consecutive grams the one with the smallest hash is kept, the
rightmost if several are equal.  Texts that share a stretch of
``gram + window - 1`` bytes therefore share a hash, and its positions say where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.llm.common import text_groups, utf8, with_fields, without
from loadlens.llm.hashing import U64, mix

GRAM, WINDOW = 16, 32
BASE = 0x9E3779B97F4A7C15
FINGERPRINT = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()),
                                        T.StructField("position", T.IntegerType())]))


def hash_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes from each byte on, joined from hashes of half and quarter grams."""
    part, length, base = data.astype(U64) + U64(1), 1, BASE
    out, done, weight = None, 0, 1
    while True:
        if gram & length:  # the next ``length`` bytes of the gram
            if out is None:
                out = part
            else:
                n = len(part) - done
                out = out[:n] * U64(base) + part[done:]
            done += length
        if done == gram:
            return mix(out.copy())
        part = part[:-length] * U64(base) + part[length:]
        length, base = 2 * length, base * base % (1 << 64)


def winnow(text: bytes, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a text's fingerprint.

    A text shorter than a gram is one gram, one with fewer grams than a window
    is one window; an empty text has no fingerprint.
    """
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = hash_grams(np.frombuffer(text, np.uint8), min(gram, len(text)))
    # the upper half of a hash ranks a gram; the later of equal ones is smaller
    rank = hashes & U64(0xFFFFFFFF00000000) | U64(0xFFFFFFFF) - np.arange(len(hashes), dtype=U64)
    left, span = min(window, len(hashes)), 1
    while span < left:
        step = min(span, left - span)
        rank = np.minimum(rank[:-step], rank[step:])
        span += step
    at = (U64(0xFFFFFFFF) - (rank & U64(0xFFFFFFFF))).astype(np.int64)
    at = at[np.flatnonzero(np.diff(at, prepend=-1))]
    return hashes[at].view(np.int64), at.astype(np.int32)


def add_fingerprints(docs: DataFrame, columns: dict[str, str] | None = None, gram: int = GRAM,
                     window: int = WINDOW) -> DataFrame:
    """``docs`` with fingerprints, arrays of (hash, position), of its text columns.

    ``columns`` maps text columns to the names of their fingerprints (default:
    text to fingerprint); existing columns of these names are replaced.  Null
    and empty texts have empty fingerprints, equal texts have equal ones.
    """
    columns = columns or {"text": "fingerprint"}
    docs = without(docs, *columns.values())
    schema = with_fields(docs.schema, *[(name, FINGERPRINT) for name in columns.values()])

    def fingerprints(texts: list[bytes]) -> pa.Array:
        found = [winnow(t, gram, window) for t in texts]
        ends = np.cumsum([0, *[len(h) for h, _ in found]]).astype(np.int32)
        hashes, positions = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([hashes, positions], ["hash", "position"]))

    def run(batches):
        for table in text_groups(batches, next(iter(columns))):
            for text, name in columns.items():
                table = table.append_column(name, fingerprints(utf8(table.column(text))))
            yield from table.to_batches()

    return docs.mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes in two fingerprints, from 0 to 1 (Dice); 1 for two empty ones."""
    a, b = (F.array_distinct(F.transform(x, lambda g: g["hash"])) for x in (one, other))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: the leading 32 bits of each hash in order, as 8 hexadecimal digits."""
    lead = F.transform(fingerprint, lambda g: F.lpad(F.hex(F.shiftrightunsigned(g["hash"], 32)), 8, "0"))
    return F.lower(F.array_join(lead, ""))
