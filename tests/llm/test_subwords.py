"""Subword encoding against the sentencepiece library and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from loadlens.llm.subwords import decode, encode, encode_texts, load_vocabulary

TEXTS = ["The cat sat on the mat.", "  two  spaces\n\nand\tlines ", "é ü 日本語 \U0001f600", "a" * 300, " ",
         "<s> <0x0A> <unk>", "running runner's 12345 re-run", "\x00 \x85 　 end", "       x       "]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_without_dropout_equals_library(vocabulary):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rnd = random.Random(2)
    words = ["".join(rnd.choices("etaoinshrdlu éß", k=rnd.randint(1, 40))) for _ in range(400)]
    for t in [*TEXTS, *words]:
        assert encode_texts([t], vocabulary)[0].tolist() == model.encode(t), t


def test_round_trip_and_seeds(spark, vocabulary):
    texts = [*TEXTS, "▁ a▁▁b ▁", "▁", "", None, "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "x y", "x")],
                                 "doc_id long, text string, decoded string").repartition(3)
    runs = {}
    for seed in (0, 0, 1):
        out = decode(encode(docs, vocabulary, dropout=0.3, seed=seed), vocabulary)
        assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
        rows = out.collect()
        assert all(r.text == r.decoded for r in rows) and len(rows) == len(texts) + 1
        ids = {r.doc_id: r.token_ids for r in rows}
        assert ids == runs.setdefault(seed, ids)
    assert runs[0] != runs[1]
    assert runs[0][len(texts) - 3] == [] and runs[0][len(texts) - 2] is None
    assert encode(docs.limit(0), vocabulary).collect() == []


def test_dropout_cuts_every_occurrence_anew(spark, vocabulary):
    repeats = 5000
    rows = [(0, " of" * repeats), (1, " international" * repeats)] + [(i, "international") for i in range(2, 502)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = [{r.doc_id: r.token_ids for r in encode(docs.repartition(n), vocabulary, dropout=0.1).collect()}
            for n in (1, 7)]
    assert runs[0] == runs[1]
    ids = runs[0]

    def cuts(tokens):  # the pieces of each occurrence, which starts with a space
        words = []
        for i in tokens:
            if vocabulary.spelled[i].startswith(b" "):
                words.append(())
            words[-1] += (i,)
        return words

    assert len(set(cuts(ids[1][1:]))) > 20
    assert len({tuple(ids[i]) for i in range(2, 502)}) > 10
    whole = sum(len(word) == 1 for word in cuts(ids[0][1:])) / repeats
    assert 0.8 < whole < 0.95
