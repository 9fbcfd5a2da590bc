"""Tokenizer alignment against a plain version that tokenizes whole texts and compares all token pairs."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import sentencepiece
import tiktoken

from loadlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def tokens(texts):
    """(id, bytes) of every token of both tokenizers, whole texts at once."""
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    spelled = {i: t for t, i in ranks.items()}
    first = tiktoken.Encoding("plain", pat_str=alignment.WORDS, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    for text in texts:
        if not text:
            yield [], []
            continue
        a = [(i, spelled[i]) for i in first.encode_ordinary(" " + text)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text) for p in [second.id_to_piece(i)]]
        raw = (" " + text).encode()
        same = b"".join(t for _, t in a) == raw == b"".join(t for _, t in b)
        yield (a, b) if same else ([], [])


def spans(side):
    at, out = 0, []
    for i, t in side:
        out.append((i, at, at + len(t)))
        at += len(t)
    return out


def plain(texts):
    found, counts = [], Counter()
    for a, b in tokens(texts):
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in (a, b))
                  for lo, hi in zip([0, *ends], ends)]
        found.append((len(a), len(b), len(ends), links, ";".join(groups)))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n, links, groups in found]


TEXTS = ["the cat sat", None, "", " ", "a  b", " lead", "trail ", "line\n  two \n\n three\t", "<s> </s> <|endoftext|>",
         "a▁b", "日本語 テキスト", "naïve café", "the the the the the", "x" * 3000, "\x00 \x1f \x85   　x  y",
         "don't   stop 12345 !!!", "é̀ 🙂🙂 👩‍👩‍👧", "the cat sat", "\n", "  \n  ", "word " * 700, "a  b   c"]


def test_matches_plain_version(spark):
    rows = [(i % 20, t, "mine") for i, t in enumerate(TEXTS)]  # two ids are there twice
    docs = spark.createDataFrame(rows, "doc_id int, text string, Links string").repartition(3)
    documents, index = alignment.build_index(docs, alignment.load_files())
    got = alignment.score_documents(documents, index, alignment.pair_counts(index))
    assert "Links" not in got.columns
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
                 for r in got.collect())
    assert got == sorted((i, *x) for (i, _, _), x in zip(rows, plain(TEXTS)))


def test_counts_documents_and_links_of_every_pair(spark):
    texts = ["the cat"] * 30 + ["the the the cat", "the"]
    _, index = alignment.build_index(spark.createDataFrame(enumerate(texts), "doc_id int, text string").coalesce(2),
                                     alignment.load_files())
    assert sorted((r.docs, r.links, r.best) for r in alignment.pair_counts(index).collect()) == [
        (31, 31, True), (32, 34, True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    documents, index = alignment.build_index(docs, alignment.load_files())
    assert alignment.score_documents(documents, index, alignment.pair_counts(index)).collect() == []
