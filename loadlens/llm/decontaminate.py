"""Benchmark items leaked into documents, found by pigeonhole edit matching.

An item may differ from a passage by a budget of edits.  Cut into one piece
more than the budget allows edits, at least one piece must occur unchanged, so
all pieces are looked up at once (Aho-Corasick) and only the places around
their hits are verified, with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHES = "doc_id long, item_id long, distance int, start long, end long"


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def best_place(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, cost = full, 0, len(item)
    best, end = cost, 0
    get = masks.get
    for j, c in enumerate(text, 1):
        eq = get(c, 0)
        flat = (((eq & up) + up) ^ up) | eq | down
        rise = down | (full & ~(flat | up))
        fall = up & flat
        if rise & top:
            cost += 1
        elif fall & top:
            cost -= 1
            if cost < best:
                best, end = cost, j
        rise, fall = rise << 1, fall << 1
        up = (fall | ~(flat | rise)) & full
        down = rise & flat & full
    return best, end


class Matcher:
    """Finds the items of one bounded block in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items = [(i, t, math.floor(len(t) * edit_rate)) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * p // (budget + 1) for p in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places[text[a:b]].append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str):
        """(item_id, distance, start, end) of each item's best place within its budget."""
        starts = defaultdict(set)
        for end, (size, where) in self.automaton.iter(text):
            for n, offset in where:
                starts[n].add(end + 1 - size - offset)
        for n, found in starts.items():
            item_id, item, budget = self.items[n]
            best = None
            regions: list[list[int]] = []
            for s in sorted(found):
                lo, hi = max(0, s - budget), min(len(text), s + len(item) + budget)
                if regions and lo <= regions[-1][1]:
                    regions[-1][1] = hi
                else:
                    regions.append([lo, hi])
            for lo, hi in regions:
                cost, end = best_place(item, text[lo:hi])
                if cost <= budget and (best is None or cost < best[0]):
                    _, back = best_place(item[::-1], text[lo:lo + end][::-1])
                    best = cost, lo + end - back, lo + end
            if best:
                yield item_id, *best


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06,
               block_chars: int = 4_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; case and
    white space do not count.  An item matches where a part of the text is within
    ``edit_rate`` edits per character of the item.  Returns, once per pair, the
    edit ``distance`` of the best (then first) place and its span in the plain
    text.  Null, empty and blank texts match nothing.  Items reach the tasks in blocks
    of about ``block_chars`` characters; each block is one pass over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(
        F.length(F.trim("text")) > 0).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))

    def pass_over(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        texts = sorted(((r.item_id, plain(r.text)) for r in part.collect()), key=repr)
        texts = [(i, t) for i, t in texts if t]

        def run(batches):
            matcher = Matcher(texts, edit_rate) if texts else None
            for batch in batches:
                rows = []
                if matcher:
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                        rows += [(doc_id, *m) for m in matcher.find(plain(text.as_py()))]
                cols = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds)],
                                                 names=["doc_id", "item_id", "distance", "start", "end"])

        return docs.select("doc_id", "text").mapInArrow(run, MATCHES)

    out = pass_over(0)
    for block in range(1, blocks):
        out = out.unionByName(pass_over(block))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["__leak"], "left_anti")
