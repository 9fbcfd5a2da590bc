"""Collocations: phrases whose words keep company more often than chance, per language.

The corpus is a weighted de Bruijn graph.  Its nodes are phrases, its edges the
longest phrases (up to five words) that start at each word, and an edge's
weight is how often it occurs.  Only these edges are counted over the corpus;
the count of a shorter phrase is the flow through its node: the edges that
continue it, and those that end with it because its piece of text does.
A node whose whole flow takes one edge lies on an unary path and is compacted
into the longer phrase.

Edges are also cut between two words that follow each other too rarely for any
phrase across them to matter.  A first pass finds the pairs that may be
frequent and keeps them as a bitmap of fixed size, in which a rare pair can
only seem frequent: that costs time, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common import bucket_count, saved, text_groups
from loadlens.llm.hashing import U64, mix

LONGEST = 5
FILTER_BITS = 27
HELD_PAIRS = 1 << 22
# A-Z to lower case, tab to space, and the characters that end a piece to a full stop
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


def split_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Every word of the texts as a number of the returned vocabulary, with 0 wherever a piece ends."""
    clean = b"\n".join([b"", *texts, b""]).translate(CLEAN).replace(b".", b" . ")
    words = pc.ascii_split_whitespace(pa.array([clean], pa.large_binary()).cast(pa.large_string())).flatten()
    coded = pa.concat_arrays([pa.array(["."], pa.large_string()), words.filter(pc.not_equal(words, ""))])
    coded = coded.dictionary_encode()
    return coded.indices.to_numpy()[1:], coded.dictionary


def by_language(table: pa.Table) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """The words of each language's texts, with their vocabulary."""
    languages = table.column("lang").combine_chunks().dictionary_encode()
    texts = table.column("text").cast(pa.binary()).combine_chunks()
    for i, lang in enumerate(languages.dictionary.to_pylist()):
        some = texts.filter(pc.equal(languages.indices, i)).drop_null()
        yield lang, *split_words(some.to_pylist())


def pair_keys(lang: str, codes: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """A hash of each word with its successor; 0 where a piece ends between them."""
    words = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    words = mix(words ^ pd.util.hash_array(np.array([lang], object))[0])[codes]
    keys = mix(words[:-1] * U64(0x9E3779B97F4A7C15) + words[1:])
    return np.where((codes[:-1] > 0) & (codes[1:] > 0), keys, U64(0))


def frequent_pairs(docs: DataFrame, least: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap of 2^bits hashed word pairs, set for every pair that occurs ``least`` times or more.

    The leading bits of a key name its bucket, which counts by the 32 bits after
    them and gives one slice of the bitmap.
    """
    lead = min(bits - 3, (bucket_count(docs) - 1).bit_length())

    def runs(keys: np.ndarray) -> list[pa.RecordBatch]:
        keys, times = np.unique(keys[keys > 0], return_counts=True)
        bucket = (keys >> U64(32) >> U64(32 - lead)).astype(np.int32)
        start = np.flatnonzero(np.diff(bucket, prepend=-1))
        pairs = np.split((keys >> U64(32 - lead)).astype(np.uint32), start[1:])
        times = np.split(times.astype(np.uint32), start[1:])
        return pa.table([pa.array(bucket[start]), pa.array([x.tobytes() for x in pairs[:len(start)]], pa.binary()),
                         pa.array([x.tobytes() for x in times[:len(start)]], pa.binary())],
                        names=["bucket", "pairs", "times"]).to_batches()

    def count(batches):
        held, size = [], 0
        for table in text_groups(batches):
            for found in by_language(table):
                held.append(pair_keys(*found))
                size += len(held[-1])
            if size > HELD_PAIRS:
                yield from runs(np.concatenate(held))
                held, size = [], 0
        if held:
            yield from runs(np.concatenate(held))

    def merge(table: pa.Table) -> pa.Table:
        pairs = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("pairs").to_pylist()])
        times = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("times").to_pylist()])
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order].astype(np.int64)
        start = np.flatnonzero(np.diff(pairs.astype(np.int64), prepend=-1))
        often = pairs[start[np.add.reduceat(times, start) >= least]]
        part = np.zeros(1 << bits - lead, bool)
        part[often >> np.uint32(32 - bits + lead)] = True
        return pa.table([table.column("bucket")[:1], pa.array([np.packbits(part).tobytes()], pa.binary())],
                        names=["bucket", "part"])

    found = np.zeros((1 << lead, 1 << bits - lead - 3), np.uint8)
    runs_of = docs.mapInArrow(count, "bucket int, pairs binary, times binary")
    for row in runs_of.groupBy("bucket").applyInArrow(merge, "bucket int, part binary").toLocalIterator():
        found[row["bucket"]] = np.frombuffer(row["part"], np.uint8)
    return found.ravel()


def count_edges(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """How often each longest phrase starts at a word: ``lang``, ``phrase``, ``words`` and ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)  # 2^FILTER_BITS bits
    shift = U64(64 - (len(frequent) * 8).bit_length() + 1)

    def edges(lang: str, codes: np.ndarray, vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
        keys = pair_keys(lang, codes, vocabulary)
        slot = keys >> shift
        linked = (keys > 0) & (shared.value[slot >> U64(3)] << (slot & U64(7)).astype(np.uint8) & 128 > 0)
        linked = np.append(linked, [False] * LONGEST)
        at = np.flatnonzero(codes)
        node = codes[at].astype(np.int64)
        for length in range(1, LONGEST + 1):  # phrases of this length: those that end here, those that go on
            goes_on = linked[at + length - 1] & (length < LONGEST)
            ending, first, times = np.unique(node[~goes_on], return_index=True, return_counts=True)
            words = [vocabulary.take(pa.array(codes[at[~goes_on][first] + i])) for i in range(length)]
            yield from pa.table([
                pa.array([lang] * len(ending), pa.string()),
                (pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if length > 1 else words[0]).cast(pa.string()),
                pa.array(np.full(len(ending), length, np.int32)), pa.array(times.astype(np.int64))],
                names=["lang", "phrase", "words", "times"]).to_batches()
            at = at[goes_on]
            _, node = np.unique(node[goes_on], return_inverse=True)
            _, node = np.unique(node << 32 | codes[np.minimum(at + length, len(codes) - 1)], return_inverse=True)

    def run(batches):
        for table in text_groups(batches):
            for found in by_language(table):
                yield from edges(*found)

    counted = docs.mapInArrow(run, "lang string, phrase string, words int, times long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))


def node_flow(edges: DataFrame) -> DataFrame:
    """Occurrences ``f`` of every phrase: the weights of all edges that begin with it, itself included."""
    return (edges.select("lang", "phrase", "times", F.explode(F.sequence(F.lit(1), "words")).alias("words"))
            .groupBy("lang", "words", F.expr("substring_index(phrase, ' ', words)").alias("phrase"))
            .agg(F.sum("times").alias("f")))


def compact(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those whose whole flow passes into one longer phrase, on either side."""
    longer = phrases.where("words > 2").select("lang", "f", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"),
        F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    whole = longer.groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    return phrases.join(whole, ["lang", "phrase", "f"], "left_anti")


def collocations(docs: DataFrame, least: int = 100) -> DataFrame:
    """Phrases of two to five words that occur ``least`` times or more, with their scores.

    ``docs`` has text and lang; other columns play no part.  Words are what
    lies between spaces and tabs, with A-Z in lower case, and phrases don't cross
    ``.,;:!?`` or line ends.  Everything counts per language (null: ``und``);
    null and empty texts have no words, repeated rows count each time.  Of the
    places where a phrase can be cut in two, the one with the lowest score
    counts (then the first): ``score`` is floor(1000 a n / (l r)), for ``a``, ``l``
    and ``r`` occurrences of the phrase and its two parts, of ``n`` words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    edges = saved(count_edges(docs, frequent_pairs(docs, least)), "phrase_edges")
    total = edges.groupBy("lang").agg(F.sum("times").alias("n"))
    counts = saved(node_flow(edges).where(F.col("f") >= least), "phrase_counts")
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0]))
                   for side in ("left", "right"))
    cuts = compact(counts.where("words > 1")).select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = (cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang"))
    a, n, l, r = (F.col(c).cast("decimal(38,0)") for c in "fnlr")
    score = F.call_function("div", a * n * F.lit(1000).cast("decimal(38,0)"), l * r)
    return (cuts.withColumn("cut", F.struct(score.alias("score"), "k", "l", "r"))
            .groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(F.min("cut").alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
