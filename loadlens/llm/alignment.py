"""Alignment of two tokenizers, and how often each pair of their tokens meets in a corpus.

Both tokenizers cut a text at every space that follows other text, so each
stretch between such cuts is tokenized and aligned once per block of documents.
Two tokens are linked when their bytes overlap.  The links of a pair are kept
as an inverted index: per block, one compressed bitmap of documents for each
binary digit of the pair's number of links (its planes).  Bit counts of the
planes give the corpus-wide counts, and the same postings carry these counts
back to the documents.  No row holds more than one pair in one block, so a pair
that every document has is no hot key.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loadlens.llm.common import saved, text_groups, with_fields, without

# The split pattern that belongs to the vocabulary of the byte-level tokenizer.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_SPACE = re.compile(r"^ |\s(?= )")
CUT = re.compile(r"(?<=\S)(?= )")
BLOCK_BYTES = 1 << 22  # so at most 2^22 documents with tokens: a posting holds plane, place and bits in 32 bits
DOCUMENTS = "block long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "a int, b int, docs long, links long, planes binary"


@dataclass
class Files:
    """Contents of the two vocabulary files: byte-level ranks (A) and a SentencePiece model (B)."""

    ranks: bytes
    model: bytes


def load_files(ranks: str | None = None, model: str | None = None) -> Files:
    """Read both files, by default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names."""
    contents = []
    for path, name in ((ranks, "byte_bpe_50k.tiktoken"), (model, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            contents.append(f.read())
    return Files(*contents)


class Aligner:
    """Both tokenizers, ready to align stretches of text."""

    def __init__(self, files: Files):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, files.ranks.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.model)
        self.space = self.second.piece_to_id("▁")
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # decimal ids with what follows them: the next token, the other tokenizer's tokens or the next group
        self.labels = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(max(len(self.a_size), len(self.b_size)))]
        self.label_size = np.array([len(x) for x in self.labels])

    def align(self, stretches: list[str]) -> "Aligned":
        """Align stretches of text, each meant to follow a space."""
        a = [self.first.encode_ordinary(" " + s) for s in stretches]
        b = [ids or [self.space] for ids in self.second.encode(stretches, num_threads=1)]
        for i, text in enumerate(stretches):
            raw = b" " + text.encode()
            if (b"".join(map(self.a_bytes.__getitem__, a[i])) != raw
                    or b"".join(map(self.b_bytes.__getitem__, b[i])) != raw):
                a[i] = b[i] = ()
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.union1d(a_ends, b_ends)  # between two neighbouring ends lies one token of each side: one link
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        pairs = a[np.searchsorted(a_ends, ends)] << 16 | b[np.searchsorted(b_ends, ends)]
        stretch_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        until = np.searchsorted(ends, stretch_ends, "right")
        groups = np.searchsorted(group_ends, stretch_ends, "right")

        # labels in order: the A tokens of a group, then its B tokens
        group = np.concatenate([np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)])
        side = group * 2 + (np.arange(len(group)) >= len(a))
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)[:len(side)]
        label = np.concatenate([a, b])[order] + np.where(last, 1 + side % 2, 0) * (len(self.labels) // 3)
        written = b"".join(map(self.labels.__getitem__, label.tolist()))
        at = np.concatenate([[0], np.cumsum(self.label_size[label])])[np.cumsum(n_a + n_b)].tolist()
        return Aligned(n_a, n_b, np.diff(groups, prepend=0), np.diff(until, prepend=0), pairs,
                       [written[i:j] for i, j in zip([0, *at], at)])


@dataclass
class Aligned:
    """Alignment of several stretches; one without tokens could not be spelled by both tokenizers."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray      # of every link: the A id, shifted by 16 bits, and the B id
    written: list[bytes]   # groups as a1,a2|b1;a3|b2,b3;


def stretches(text: str) -> list[str]:
    """What lies between the spaces at which both tokenizers cut ``text``."""
    return [s[1:] for s in CUT.split(" " + text)] if ODD_SPACE.search(text) else text.split(" ")


def align_texts(texts: list[str | None], aligner: Aligner) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Four counts and the written groups of every text, and each link as pair << 32 | number of the text."""
    parts = [stretches(t) if t else [] for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    coded = pa.array([s for p in parts for s in p], pa.large_string()).dictionary_encode()
    found = aligner.align(coded.dictionary.to_pylist())
    codes = coded.indices.to_numpy().astype(np.int64)

    def per_text(x: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(x[codes])])[np.concatenate([[0], ends])]
        return np.diff(total)

    spelled = per_text(found.n_a == 0) == 0
    counts = np.stack([per_text(x) for x in (found.n_a, found.n_b, found.n_groups, found.n_links)]) * spelled
    code_list, written = codes.tolist(), []
    for ok, i, j in zip(spelled.tolist(), [0, *ends.tolist()], ends.tolist()):
        written.append(b"".join([found.written[c] for c in code_list[i:j]])[:-1] if ok else b"")
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    codes, text = codes[spelled[text]], text[spelled[text]]
    size = found.n_links[codes]
    first = (np.cumsum(found.n_links) - found.n_links)[codes] - (np.cumsum(size) - size)
    links = found.pairs[np.repeat(first, size) + np.arange(size.sum())]
    return counts, written, links << 32 | np.repeat(text, size)


def make_postings(links: np.ndarray) -> pa.Table:
    """One row per pair: its bitmaps of documents, and the counts of documents and links that they give.

    A posting is 5 bits for the plane, 19 for the place of a byte in the bitmap, and that byte.
    """
    entry, times = np.unique(links, return_counts=True)
    planes = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        some = entry[times >> plane & 1 > 0]
        start = np.flatnonzero(np.diff(some >> 3, prepend=-1))
        bits = np.bitwise_or.reduceat(1 << (some & 7), start) if len(start) else start
        at = some[start]
        planes.append(np.stack([at >> 32, plane << 27 | (at & 0xFFFFFFFF) >> 3 << 8 | bits]))
    pair, posting = np.concatenate(planes, axis=1) if planes else np.zeros((2, 0), np.int64)
    order = np.argsort(pair, kind="stable")
    pair, posting = pair[order], posting[order]
    start = np.flatnonzero(np.diff(pair, prepend=-1))
    links_of = np.bitwise_count(posting & 0xFF).astype(np.int64) << (posting >> 27)
    # a document is in some plane of its pair: merge the planes by OR, then count bits
    order = np.lexsort((posting >> 8 & 0x7FFFF, pair))
    place = pair[order] << 19 | posting[order] >> 8 & 0x7FFFF
    edge = np.flatnonzero(np.diff(place, prepend=-1))
    merged = np.bitwise_or.reduceat(posting[order] & 0xFF, edge) if len(edge) else edge
    docs = np.bincount(np.searchsorted(pair[start], place[edge] >> 19), np.bitwise_count(merged), len(start))
    ends = np.append(start, len(pair))[:len(start) + 1].astype(np.int32) * 4
    data = pa.py_buffer(posting.astype(np.uint32).tobytes())
    return pa.table({
        "a": pa.array(pair[start] >> 16, pa.int32()), "b": pa.array(pair[start] & 0xFFFF, pa.int32()),
        "docs": pa.array(docs.astype(np.int64)),
        "links": pa.array(np.add.reduceat(links_of, start) if len(start) else start, pa.int64()),
        "planes": pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends.tobytes()), data])})


def build_index(docs: DataFrame, files: Files) -> tuple[DataFrame, DataFrame]:
    """Tokenize, align and index all texts in one pass.

    Returns the documents (their columns but the text, and DOCUMENTS; ``block``
    and ``row`` tell those with tokens apart), and the inverted index
    (``block`` and POSTINGS).  Texts that are null, empty or not spelled exactly
    by both tokenizers have no tokens: zeros, a null row and an empty digest.
    Repeated rows and ids count as rows of their own; columns named like the
    new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)  # two vocabulary files: bounded
    new = T.StructType.fromDDL(f"{DOCUMENTS}, {POSTINGS}")
    docs = without(docs, *new.names)
    own = [c for c in docs.columns if c != "text"]
    schema = with_fields(docs.select(own).schema, *[(f.name, f.dataType) for f in new])
    kinds = to_arrow_schema(schema)

    def padded(columns: dict, block: int) -> list[pa.RecordBatch]:
        n = len(next(iter(columns.values())))
        columns = columns | {"block": pa.array(np.full(n, block))}
        return pa.table([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in kinds],
                        names=kinds.names).to_batches()

    def run(batches):
        aligner, block = Aligner(shared.value), TaskContext.get().partitionId() << 32
        for table in text_groups(batches, size=BLOCK_BYTES):
            counts, written, links = align_texts(table.column("text").to_pylist(), aligner)
            there = counts[0] > 0
            row = np.cumsum(there) - 1
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts)))
            columns["row"] = pa.array(row, mask=~there)
            columns["groups_sha256"] = pa.array([hashlib.sha256(w).hexdigest() if w else "" for w in written])
            yield from padded({c: table.column(c) for c in own} | columns, block)
            postings = make_postings(links >> 32 << 32 | row[links & 0xFFFFFFFF])
            yield from padded(dict(zip(postings.column_names, postings.columns)), block)
            block += 1

    both = saved(docs.mapInArrow(run, schema), "alignment")
    postings = T.StructType.fromDDL(POSTINGS).names
    return both.where("n_a is not null").drop(*postings), both.where("a is not null").select("block", *postings)


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of every pair (``a``, ``b``) in the corpus, and whether no other
    pair of its B token has more links (``best``)."""
    pairs = index.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
    return pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_documents(documents: DataFrame, index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``documents`` with ``n_best`` (links of pairs that are the best of their B token) and
    ``count_sum`` (the corpus-wide counts of all links); the postings carry both back."""
    scored = index.select("block", "a", "b", "planes").join(
        pairs.select("a", "b", F.col("links").alias("total"), "best"), ["a", "b"])

    def run(table: pa.Table) -> pa.Table:
        planes = table.column("planes").to_pylist()
        size = np.array([len(p) // 4 for p in planes])
        posting = np.frombuffer(b"".join(planes), np.uint32).astype(np.int64)
        first, times = (posting >> 8 & 0x7FFFF) * 8, 1 << (posting >> 27)
        total = np.repeat(table.column("total").to_numpy(), size) * times
        best = np.repeat(table.column("best").to_numpy().astype(np.int64), size) * times
        sums = np.zeros((2, int(first.max()) + 8), np.int64)
        for bit in range(8):
            there = np.flatnonzero(posting >> bit & 1)
            np.add.at(sums[0], first[there] + bit, best[there])
            np.add.at(sums[1], first[there] + bit, total[there])
        row = np.flatnonzero(sums[1])
        return pa.table([np.full(len(row), table.column("block")[0].as_py()), row, sums[0][row], sums[1][row]],
                        names=["block", "row", "n_best", "count_sum"])

    sums = scored.groupBy("block").applyInArrow(run, "block long, row long, n_best long, count_sum long")
    return without(documents, "n_best", "count_sum").join(sums, ["block", "row"], "left").fillna(
        0, ["n_best", "count_sum"])
