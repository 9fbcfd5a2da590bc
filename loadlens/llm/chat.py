"""Chat formatting of turns with typed content parts.

A visitor flattens each turn's parts in order: text is escaped, and images,
audio and documents become numbered placeholders whose references and token
counts are recorded.  Escaping puts a backslash into every ``<|`` of a text,
so only the template itself can contain its control strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = re.compile(r"<\|(image|audio|document)_\d+\|>")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
ESCAPE = re.compile(r"\\(.)", re.S)
TOKENS = {"image": 256, "audio": 128, "document": 1024}

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
ATTACHMENT = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())])
SEGMENTS = ("conv_id long, segment int, formatted string, loss_spans array<struct<start: long, end: long>>, "
            "attachments array<struct<kind: string, ref: string, start: long, tokens: long>>")


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\").replace("<|", "<\\|")
    return "\\" + text if text.startswith("|") else text  # the part before may end in "<"


def unescape(text: str) -> str:
    return ESCAPE.sub(lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


class PartVisitor:
    """Flattens the turns of one conversation into a growing text."""

    def __init__(self, tokens: dict[str, int]):
        self.tokens, self.number = tokens, 0
        self.clear()

    def clear(self) -> None:
        self.pieces, self.size, self.spans, self.attachments = [], 0, [], []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)

    def visit_turn(self, role: str, parts: list[dict], trained: bool) -> None:
        self.write(f"<|im_start|>{escape(role).replace(chr(10), chr(92) + 'n')}\n")
        for part in parts:
            kind = part["kind"] or "text"
            if kind == "text":
                self.visit_text(part["text"] or "", trained)
            elif kind in self.tokens:
                self.visit_attachment(kind, part)
            else:
                raise ValueError(f"unknown kind of content part: {kind!r}")
        self.write("<|im_end|>\n")

    def visit_text(self, text: str, trained: bool) -> None:
        start = self.size
        self.write(escape(text))
        if trained:
            self.spans.append({"start": start, "end": self.size})

    def visit_attachment(self, kind: str, part: dict) -> None:
        self.number += 1
        count = part["tokens"] if part["tokens"] is not None else self.tokens[kind]
        self.attachments.append({"kind": kind, "ref": part["ref"], "start": self.size, "tokens": count})
        self.write(f"<|{kind}_{self.number}|>")


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",),
                         tokens: dict[str, int] | None = None, segment_chars: int = 1 << 24) -> DataFrame:
    """Conversations as training texts, with the spans that the loss covers.

    ``turns`` needs conv_id, turn, role, and either text or ``content``: an
    array of parts (kind text, image, audio or document; text; ref; tokens, null
    for the kind's default in ``tokens``).  Turns follow in order of turn (null
    first), then role and content.  A null role or text counts as empty.  A conversation gives
    one row; beyond ``segment_chars`` characters it continues in further segments, so a task
    never holds a long one whole.  The rows of a conversation are adjacent and in order.
    """
    sizes = {**TOKENS, **(tokens or {})}
    body = "content" if "content" in turns.columns else "text"
    rows = (turns.select("conv_id", "turn", "role", body).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", body))

    def run(batches):
        held, segment, visitor = None, 0, None

        def emit():
            return pa.RecordBatch.from_arrays(
                [pa.array([held[0]], pa.int64()), pa.array([segment], pa.int32()),
                 pa.array(["".join(visitor.pieces)]), pa.array([visitor.spans], pa.list_(SPAN)),
                 pa.array([visitor.attachments], pa.list_(ATTACHMENT))],
                names=["conv_id", "segment", "formatted", "loss_spans", "attachments"])

        for batch in batches:
            done = []
            for conv_id, _, role, content in zip(*[c.to_pylist() for c in batch.columns]):
                if held != (conv_id,):
                    if held and (visitor.size or not segment):
                        done.append(emit())
                    held, segment, visitor = (conv_id,), 0, PartVisitor(sizes)
                parts = [{"kind": "text", "text": content}] if body == "text" else content or []
                visitor.visit_turn(role or "", parts, role in trained_roles)
                if visitor.size >= segment_chars:
                    done.append(emit())
                    segment += 1
                    visitor.clear()
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if held and (visitor.size or not segment):
            yield emit()

    return rows.mapInArrow(run, SEGMENTS)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted segment, placeholders left out."""
    for m in TURN.finditer(formatted):
        yield unescape(m[1]), unescape(PIECE.sub("", m[2]))


def loss_texts(formatted: str, spans: list[dict]) -> Iterator[str]:
    """The texts under the loss mask, unescaped."""
    for s in spans:
        yield unescape(formatted[s["start"]:s["end"]])
