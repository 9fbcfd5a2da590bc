"""Vectorised hashes of words and of runs of consecutive words.

Words are the maximal runs of bytes other than space and the ASCII controls
tab to carriage return.  All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
STEP = 0xD6E8FEB86659FD93
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


@dataclass
class Words:
    """Words of several texts laid end to end."""

    hashes: np.ndarray
    doc: np.ndarray       # index of the text that holds the word
    first: np.ndarray     # per text: index of its first word
    count: np.ndarray     # per text: its number of words


def hash_words(texts: list[bytes]) -> Words:
    """Hash every word of every text; memory beyond the texts is 20 bytes per word."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    letter = mix(np.arange(1, 257, dtype=U64) * U64(STEP))
    letter[space] = 0
    joined = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    gap = space[joined]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    hashes = np.empty(len(start), U64)
    up = down = np.ones(1, U64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(start, start[at] + CHUNK)))
        lo, hi = int(start[at]), int(end[to - 1])
        if len(up) < hi - lo:
            up, down = powers(hi - lo, BASE), powers(hi - lo, pow(BASE, -1, 1 << 64))
        sums = np.add.reduceat(letter[joined[lo:hi]] * up[:hi - lo], start[at:to] - lo)
        hashes[at:to] = sums * down[start[at:to] - lo]
        at = to
    hashes = mix(hashes + (end - start).astype(U64) * U64(STEP))
    bounds = np.cumsum([1, *[len(t) + 1 for t in texts]])
    first = np.searchsorted(start, bounds)
    count = np.diff(first)
    return Words(hashes, np.repeat(np.arange(len(texts), dtype=np.int32), count), first[:-1], count)


def hash_windows(words: Words, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; only valid where ``inside`` is true."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = words.hashes[:n].copy()
    for j in range(1, length):
        out *= U64(BASE)
        out += words.hashes[j:j + n]
    return mix(out)


def inside(words: Words, length: int) -> np.ndarray:
    """Whether the ``length`` words from each word on lie in one text."""
    n = max(0, len(words.hashes) - length + 1)
    return words.doc[:n] == words.doc[length - 1:length - 1 + n]
