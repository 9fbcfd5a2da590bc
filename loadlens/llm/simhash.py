"""Near-duplicate groups by SimHash and a Gray-order hierarchical index.

Equal fingerprints collapse to one node first.  To spread the search, nodes
meet where one of ``max_bits`` + 1 bands of their bits agrees, which holds for
every pair within ``max_bits`` differing bits.  Within such a bucket the
fingerprints are sorted by Gray rank, where neighbours share most bits; groups
of neighbours become tree nodes that state which bits all members share.
Two groups whose shared bits already differ too often are left out with all
their members.  Only a spanning forest of each bucket's links leaves its task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common import bucket_count, saved, utf8
from loadlens.llm.components import connected_components

FAN = 8
PAIRS = 1 << 15


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit i is 1 if over half of the shingles' XXH64 have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends, at = [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    size, digest = min(shingle, len(words)), xxhash.xxh64_digest
    total = np.zeros(64, np.int64)
    n = len(words) - size + 1
    for a in range(0, n, 1 << 16):
        spans = zip(starts[a:min(n, a + (1 << 16))], ends[a + size - 1:])
        raw = b"".join([digest(joined[s:e], seed) for s, e in spans])
        lanes = np.unpackbits(np.frombuffer(raw, np.uint8)).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        total += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and ``bits`` (the 64-bit fingerprint as a signed long) of every document."""

    def run(batches):
        for batch in batches:
            bits = np.array([fingerprint(t, shingle, seed) for t in utf8(batch.column("text"))],
                            np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(bits)],
                                             names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray sequence."""
    for s in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(s))
    return x


def _hook(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs (a, b) in a forest of parent pointers that point to roots."""
    while True:
        pa_, pb = parent[a], parent[b]
        open_ = pa_ != pb
        if not open_.any():
            return parent
        a, b, pa_, pb = a[open_], b[open_], pa_[open_], pb[open_]
        np.minimum.at(parent, np.maximum(pa_, pb), np.minimum(pa_, pb))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up


def linked_roots(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Gray order of distinct fingerprints, and for each place in it the root of its links."""
    order = np.argsort(gray_rank(bits))
    levels = [(bits[order], bits[order])]           # per level: AND and OR of each group
    while len(levels[-1][0]) > FAN:
        cut = np.arange(0, len(levels[-1][0]), FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], cut),
                       np.bitwise_or.reduceat(levels[-1][1], cut)))
    parent = np.arange(len(bits))
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    work = [(top, a, b)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        all_, any_ = levels[level]
        shared = ~(all_[a] ^ any_[a]) & ~(all_[b] ^ any_[b])
        near = np.bitwise_count((all_[a] ^ all_[b]) & shared) <= max_bits
        a, b = a[near], b[near]
        if not level:
            parent = _hook(parent, a, b)
        elif len(a):
            kid = np.arange(FAN)
            n = len(levels[level - 1][0])
            x = np.broadcast_to(a[:, None, None] * FAN + kid[:, None], (len(a), FAN, FAN)).ravel()
            y = np.broadcast_to(b[:, None, None] * FAN + kid, (len(b), FAN, FAN)).ravel()
            ok = (x <= y) & (y < n)
            work.append((level - 1, x[ok], y[ok]))
    return order, parent


def _links(nodes: DataFrame, max_bits: int, buckets: int, cell_size: int) -> DataFrame:
    """Pairs of node ids that span each bucket's linked fingerprints."""
    width = -(-64 // (max_bits + 1))
    bands = F.array(*[F.struct(F.lit(i).alias("band"),
                               F.shiftrightunsigned("bits", i * width).bitwiseAND((1 << width) - 1)
                               .alias("value"))
                      for i in range(max_bits + 1) if i * width < 64])
    rows = nodes.select("node", "bits", F.explode(bands).alias("b")).select("node", "bits", "b.*")
    # a band value that too many fingerprints share is dealt out as pairs of slices
    large = (rows.groupBy("band", "value").count().where(F.col("count") > cell_size)
             .select("band", "value", F.ceil(F.col("count") / cell_size).cast("int").alias("slices")))
    rows = (rows.join(large, ["band", "value"], "left")
            .withColumn("slices", F.coalesce("slices", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("slices")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn("bucket", F.pmod(F.xxhash64("band", "value", F.least("own", "other"),
                                                    F.greatest("own", "other")), F.lit(buckets)).cast("int")))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        bits, at = np.unique(table.column("bits").to_numpy().view(np.uint64), return_index=True)
        order, parent = linked_roots(bits, max_bits)
        ids = ids[at][order]
        tied = parent != np.arange(len(parent))
        return pa.table({"high": ids[tied], "low": ids[parent[tied]]})

    return (rows.select("bucket", "node", "bits").groupBy("bucket")
            .applyInArrow(search, "high long, low long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, seed: int = 42,
                    cell_size: int = 200_000) -> DataFrame:
    """Every document's fingerprint and group.

    ``docs`` needs doc_id and text.  Returns doc_id, ``bits`` and
    ``component_id``: the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, itself included.  A null, empty or blank text
    has fingerprint zero and links like any other; a null doc_id never names a
    group (its component_id is null if no other document shares its fingerprint).
    """
    buckets = bucket_count(docs)
    prints = saved(fingerprints(docs, shingle, seed), "fingerprints")
    nodes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    links = _links(nodes.where("node is not null"), max_bits, buckets, cell_size)
    groups = nodes.join(connected_components(links), "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without those whose group has one with a smaller doc_id."""
    out = near_duplicates(docs, **options)
    gone = out.where("doc_id <> component_id").select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")
