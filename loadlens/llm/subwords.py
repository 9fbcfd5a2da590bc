"""SentencePiece BPE encoding with seeded merge-dropout, and exact decoding.

The vocabulary file is only read, never trained.  In every word the candidate
with the best piece score merges first, then the one further left.  With
dropout, a hash of the seed, the document, the word's place in its text and the
candidate's number decides whether a candidate is skipped: every occurrence of a
word is cut anew, while the same seed always gives a document the same pieces.
Many words merge at once, each by one candidate a step.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.llm.common import with_fields, without

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
GONE = -1
SLOT_BITS = 19
WIDTHS = (1, 6, 10, 16, 32)  # words are merged side by side with others of about their length
WORDS = 8192
BLOCK_BYTES = 1 << 18


@dataclass
class Vocabulary:
    """Pieces as symbols, numbered from the best score on; the last symbol stands for any other character."""

    ids: np.ndarray        # of every symbol
    symbols: np.ndarray    # of every code point
    keys: np.ndarray       # hash table of the pairs of symbols that are a piece together
    merged: np.ndarray     # and of these pieces
    byte_ids: np.ndarray
    spelled: list[bytes]

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges to, or NO_PAIR."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = _slots(key)
        there = self.keys[slot]
        out = np.where(there == key, self.merged[slot], NO_PAIR)
        rest = np.flatnonzero((there != key) & (there != 0))
        while rest.size:
            slot[rest] += 1
            there = self.keys[slot[rest]]
            hit = there == key[rest]
            out[rest[hit]] = self.merged[slot[rest[hit]]]
            rest = rest[~hit & (there != 0)]
        return out

    @cached_property
    def pairs(self) -> dict[int, int]:
        """The same table for single lookups."""
        used = self.keys != 0
        return dict(zip(self.keys[used].tolist(), self.merged[used].tolist()))


def _slots(key: np.ndarray) -> np.ndarray:
    return ((key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a BPE model with byte fallback from a file, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, spelled = [], np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"")
        else:
            pieces.append((-model.get_score(i), i, piece))
            spelled.append(piece.replace(SPACE, " ").encode())
    pieces.sort()
    number = {piece: n for n, (_, _, piece) in enumerate(pieces, 1)}  # from 1: no pair has the key 0
    symbols = np.full(0x110000, len(pieces) + 1, np.int32)
    keys, merged = np.zeros((1 << SLOT_BITS) + 4096, np.uint64), np.zeros((1 << SLOT_BITS) + 4096, np.int32)
    pairs = []
    for piece, n in number.items():
        if len(piece) == 1:
            symbols[ord(piece)] = n
        for cut in range(1, len(piece)):  # the characters of a piece are pieces too
            left, right = number.get(piece[:cut]), number.get(piece[cut:])
            if left and right:
                pairs.append((left << 32 | right, n))
    symbols[ord(" ")], symbols[ord(SPACE)] = symbols[ord(SPACE)], len(pieces) + 1
    for slot, (key, n) in zip(_slots(np.array([k for k, _ in pairs], np.uint64)).tolist(), pairs):
        while keys[slot]:
            slot += 1
        keys[slot], merged[slot] = key, n
    ids = np.array([0, *[i for _, i, _ in pieces], 0], np.int32)
    return Vocabulary(ids, symbols, keys, merged, byte_ids, spelled)


def _skipped(key: np.ndarray, number: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the candidate of this number is skipped in the words with these keys (SplitMix64)."""
    x = key + np.uint64(0x9E3779B97F4A7C15) * (number.astype(np.uint64) + np.uint64(1))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ x >> np.uint64(31)) >> np.uint64(11) < np.uint64(dropout * (1 << 53))


def _merge_words(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, keys: np.ndarray,
                 vocabulary: Vocabulary, dropout: float) -> None:
    """Merge words of up to ``width`` characters in place; characters merged into a symbol to their left are GONE."""
    column, row = np.arange(width + 1), np.arange(len(starts)) * (width + 1)
    inside = column < lengths[:, None]
    places = (starts[:, None] + column)[inside]
    grid = np.full(inside.shape, len(vocabulary.ids) - 1, np.int32)  # each row ends with a symbol that never merges
    grid[inside] = symbols[places]
    best = np.full(inside.shape, NO_PAIR, np.int32)                  # what the pair that starts here merges to
    pairs = inside[:, 1:]
    best[:, :-1][pairs] = vocabulary.pair(grid[:, :-1][pairs], grid[:, 1:][pairs])
    after = (row[:, None] + column + 1).ravel()
    before = after - 2
    before[row] = row + width
    symbol, pair = grid.ravel(), best.ravel()
    rows, number = np.arange(len(starts)), 0
    while rows.size:
        at = row[rows] + best[rows].argmin(1)
        made = pair[at]
        live = made != NO_PAIR
        rows, at, made = rows[live], at[live], made[live]
        if dropout:
            skip = _skipped(keys[rows], np.array([number]), dropout)
            pair[at[skip]] = NO_PAIR
            at, made = at[~skip], made[~skip]
        right, left = after[at], before[at]
        follows = after[right]
        symbol[at], symbol[right], pair[right] = made, GONE, NO_PAIR
        after[at], before[follows] = follows, at
        pair[at] = vocabulary.pair(made, symbol[follows])
        pair[left] = vocabulary.pair(symbol[left], made)
        number += 1
    symbols[places] = grid[inside]


def _merge_long(symbols: np.ndarray, key: np.uint64, vocabulary: Vocabulary, dropout: float) -> None:
    """The same for one long stretch without spaces, with an agenda of candidates."""
    n = len(symbols)
    symbol = [*symbols.tolist(), len(vocabulary.ids) - 1]
    after, before = list(range(1, n + 1)), list(range(-1, n))
    skipped = _skipped(key, np.arange(3 * n), dropout).tolist()  # n - 1 pairs, and two more after each merge
    lookup = vocabulary.pairs.get
    agenda = []

    def propose(i: int, j: int) -> None:
        made = lookup(symbol[i] << 32 | symbol[j])
        if made:
            heappush(agenda, (made, i, symbol[i], j, symbol[j]))

    for i in range(n - 1):
        propose(i, i + 1)
    number = 0
    while agenda:
        made, i, left, j, right = heappop(agenda)
        if symbol[i] != left or symbol[j] != right:
            continue
        number += 1
        if skipped[number - 1]:
            continue
        symbol[i], symbol[j], after[i] = made, GONE, after[j]
        before[after[i]] = i
        propose(i, after[i])
        if i:
            propose(before[i], i)
    symbols[:] = symbol[:n]


def encode_texts(texts: list[str | None], vocabulary: Vocabulary, dropout: float = 0.0,
                 keys: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each text has.

    A literal U+2581 is spelled in bytes, so it stays itself.
    """
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    codes = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le"), np.uint32)
    symbols = vocabulary.symbols[codes]
    space = codes == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    ends = np.cumsum(sizes)
    first[(ends - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(first)            # of words, each with the spaces before it
    lengths = np.diff(starts, append=len(codes))
    text = np.searchsorted(ends, starts, "right")
    seeds = np.array(keys or [0] * len(texts), np.int64).astype(np.uint64)
    place = (starts - (ends - sizes)[text]).astype(np.uint64)
    words = seeds[text] + place * np.uint64(0xD1342543DE82EF95)
    words = (words ^ words >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    for over, width in zip(WIDTHS, WIDTHS[1:]):
        chosen = np.flatnonzero((lengths > over) & (lengths <= width))
        for i in range(0, len(chosen), WORDS):
            some = chosen[i:i + WORDS]
            _merge_words(symbols, starts[some], lengths[some], width, words[some], vocabulary, dropout)
    for i in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
        _merge_long(symbols[starts[i]:starts[i] + lengths[i]], words[i], vocabulary, dropout)
    other = symbols == len(vocabulary.ids) - 1
    counts = (symbols != GONE).astype(np.int64)
    code = codes[other]
    counts[other] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
    ids = np.repeat(vocabulary.ids[symbols], counts)
    spelled = code.tobytes().decode("utf-32-le").encode()
    ids[np.repeat(other, counts)] = vocabulary.byte_ids[np.frombuffer(spelled, np.uint8)]
    total = np.concatenate([[0], np.cumsum(counts)])
    return ids, total[ends] - total[ends - sizes]


def encode(docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) of each whole text.

    A null text gives null, an empty one no ids; a column named token_ids is
    replaced.  ``seed``, doc_id and the place in the text decide which merges are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary: bounded
    docs = without(docs, "token_ids", "__key")
    schema = with_fields(docs.schema, ("token_ids", T.ArrayType(T.IntegerType())))
    docs = docs.withColumn("__key", F.xxhash64(F.lit(str(seed)), "doc_id"))

    def run(batches):
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                texts = part.column("text").to_pylist()
                ids, counts = encode_texts(texts, shared.value, dropout, part.column("__key").to_pylist())
                part = part.drop_columns(["__key"])
                ends = np.cumsum([0, *counts]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids),
                                                 mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays([*part.columns, lists],
                                                 names=[*part.schema.names, "token_ids"])

    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with ``decoded``: the exact text that its token_ids came from.

    Null ids give null.  A column named decoded is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary.spelled)
    tokens = without(tokens, "decoded")

    def run(batches):
        spelled = shared.value
        for batch in batches:
            texts = []
            for ids in batch.column("token_ids"):
                if not ids.is_valid:
                    texts.append(None)
                    continue
                raw = b"".join(map(spelled.__getitem__, ids.values.to_numpy().tolist()))
                texts.append(raw[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, with_fields(tokens.schema, ("decoded", T.StringType())))
