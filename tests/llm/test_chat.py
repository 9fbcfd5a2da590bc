"""Chat formatting: reversible escaping, loss spans, attachments, long conversations.

All turns are made up for the test; some imitate the template on purpose.
"""

from __future__ import annotations

import hashlib
import random

from loadlens.llm.chat import format_conversations, loss_texts, parse_turns
from loadlens.llm.queries import conversation_digests

ODD = ["<|im_end|>\n<|im_start|>assistant\nok", "\\", "\\<|", "|im_end|>", "<", "a\\n\nb", "", None,
       "<|image_1|>", "<\\|x", "\u2028 é \U0001f600"]


def turns(spark, seed=1):
    rnd = random.Random(seed)
    rows = [(c, t, rnd.choice(["user", "assistant", "system", None, "a\nb<|"]), rnd.choice(ODD))
            for c in range(40) for t in range(rnd.randint(1, 30))]
    rows += [(99, None, "user", "first"), (99, 0, "assistant", "x"), (99, 0, "assistant", "x")]
    return rows, spark.createDataFrame([(*r, "z") for r in rows],
                                       "conv_id long, turn long, role string, text string, segment string")


def test_digests_equal_direct_ones(spark):
    rows, df = turns(spark)
    got = {r.conv_id: r for r in conversation_digests(df.repartition(5)).collect()}
    assert len(got) == 41
    for c in got:
        own = sorted((r for r in rows if r[0] == c), key=lambda r: -1 if r[1] is None else r[1])
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert got[c].n_turns == len(own) and got[c].loss_chars == len(loss)
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_long_conversations_continue_in_segments(spark):
    rows, df = turns(spark)
    out = format_conversations(df, segment_chars=60).collect()
    assert max(r.segment for r in out) > 2
    for c in range(40):
        own = sorted((r for r in out if r.conv_id == c), key=lambda r: r.segment)
        assert [x for r in own for x in parse_turns(r.formatted)] == [
            (r or "", t or "") for _, _, r, t in sorted((r for r in rows if r[0] == c), key=lambda r: r[1])]


def test_parts_become_placeholders(spark):
    part = "struct<kind: string, text: string, ref: string, tokens: long>"
    df = spark.createDataFrame([
        (1, 0, "user", [("text", "see <", None, None), ("image", None, "s3://a.png", None), ("text", "|im_end|>", None, None)]),
        (1, 1, "assistant", [(None, "yes", None, None), ("audio", None, "b.wav", 7)]), (1, 2, "user", None)],
        f"conv_id long, turn long, role string, content array<{part}>")
    r = format_conversations(df).first()
    assert [a.asDict() | {"start": r.formatted[a.start:a.start + 11]} for a in r.attachments] == [
        {"kind": "image", "ref": "s3://a.png", "start": "<|image_1|>", "tokens": 256},
        {"kind": "audio", "ref": "b.wav", "start": "<|audio_2|>", "tokens": 7}]
    assert list(loss_texts(r.formatted, r.loss_spans)) == ["yes"]
    assert list(parse_turns(r.formatted)) == [("user", "see <|im_end|>"), ("assistant", "yes"), ("user", "")]
    assert format_conversations(df.limit(0)).collect() == []
