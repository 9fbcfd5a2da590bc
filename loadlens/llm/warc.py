"""WARC records in seekable Zstandard bundles.

A bundle is a complete ``.warc.zst`` file: independent frames of some records
each, a skippable frame that maps record ids to a frame and the offset within
it, and the seekable format's footer table, which gives each frame's sizes.
Any record can be read by decompressing one frame.  Bundles are rows of a
table, so Spark's commit protocol covers lost executors and any file system.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common import saved

SKIPPABLE_INDEX, SKIPPABLE_SEEK, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
RECORDS = ("page_id long, record_type string, target_uri string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%!#$&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Collects records into frames of about ``frame_bytes``."""

    def __init__(self, frame_bytes: int, level: int):
        self.codec = zstandard.ZstdCompressor(level=level)
        self.frame_bytes = frame_bytes
        self.frames, self.sizes, self.index = [], [], []
        self.open, self.filled, self.size = [], 0, 0

    def add(self, page_id: int | None, data: bytes) -> None:
        self.index.append([page_id, len(self.frames), self.filled])
        self.open.append(data)
        self.filled += len(data)
        if self.filled >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        frame = self.codec.compress(b"".join(self.open))
        self.frames.append(frame)
        self.sizes.append((len(frame), self.filled))
        self.size += len(frame)
        self.open, self.filled = [], 0

    def finish(self) -> bytes:
        if self.open:
            self._close_frame()
        index = self.codec.compress(json.dumps(self.index).encode())
        index = struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index
        entries = [*self.sizes, (len(index), 0)]
        table = b"".join(struct.pack("<II", *e) for e in entries)
        table += struct.pack("<IBI", len(entries), 0, SEEK_MAGIC)
        return b"".join([*self.frames, index, struct.pack("<II", SKIPPABLE_SEEK, len(table)), table])


class BundleReader:
    """Reads records of one bundle by way of its footer."""

    def __init__(self, content: bytes):
        count, _, magic = struct.unpack("<IBI", content[-9:])
        if magic != SEEK_MAGIC:
            raise ValueError("no seek table at the end of the bundle")
        sizes = list(struct.iter_unpack("<II", content[-9 - 8 * count:-9]))
        self.content, self.starts = content, [0]
        for packed, _ in sizes:
            self.starts.append(self.starts[-1] + packed)
        self.codec = zstandard.ZstdDecompressor()
        index = content[self.starts[-2] + 8:self.starts[-1]]
        self.index = json.loads(self.codec.decompress(index))

    def frame(self, number: int) -> bytes:
        return self.codec.decompress(self.content[self.starts[number]:self.starts[number + 1]])

    def read(self, page_id: int) -> dict:
        """One record, by its id; only its frame is decompressed."""
        number, at = next((f, o) for i, f, o in self.index if i == page_id)
        return parse(self.frame(number), at)

    def __iter__(self) -> Iterator[dict]:
        held, data = -1, b""
        for _, number, at in self.index:
            if number != held:
                held, data = number, self.frame(number)
            yield parse(data, at)


def parse(data: bytes, at: int) -> dict:
    """The record that starts at ``at``."""
    start = data.index(b"\r\n\r\n", at) + 4
    head = dict(x.split(": ", 1) for x in data[at:start - 4].decode().split("\r\n")[1:])
    block = data[start:start + int(head["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    number = lambda x: int(x[10:-1]) if x and x != "<urn:page:>" else None
    revisit = head["WARC-Type"] == "revisit"
    return {"page_id": number(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
            "target_uri": head.get("WARC-Target-URI"),
            "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
            "payload_digest": head["WARC-Payload-Digest"][5:],
            "refers_to": number(head.get("WARC-Refers-To")), "payload": None if revisit else payload}


def write_bundles(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = 256 << 10, bundle_bytes: int = 8 << 20, level: int = 3) -> DataFrame:
    """Write one record per page; returns the written table of ``bundle`` name and ``content``.

    ``pages`` needs page_id, url and html (null: empty payload).  Of equal
    payloads of ``min_revisit_bytes`` or more, the page with the smallest
    page_id keeps the payload and the others refer to it; rows that repeat that
    page_id keep theirs too.  Empty input gives an empty table.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html").withColumn(
        "hash", F.when(F.length(payload) >= min_revisit_bytes, F.sha1(payload)))
    owners = (pages.where("hash is not null").groupBy("hash")
              .agg(F.min("page_id").alias("owner"), F.count("*").alias("n"))
              .where("n > 1 and owner is not null").select("hash", "owner"))
    rows = pages.join(owners, "hash", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("owner").eqNullSafe(F.col("page_id")), F.col("owner")).alias("refers_to"))

    def run(batches):
        part, number, writer = TaskContext.get().partitionId(), 0, BundleWriter(frame_bytes, level)

        def emit():
            return pa.RecordBatch.from_pydict({"bundle": [f"pages-{part:06d}-{number:05d}.warc.zst"],
                                               "content": [writer.finish()]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                writer.add(page_id, record(page_id, url, (html or "").encode(), refers_to, date))
                if writer.size >= bundle_bytes:
                    yield emit()
                    number, writer = number + 1, BundleWriter(frame_bytes, level)
        if writer.index:
            yield emit()

    return saved(rows.mapInArrow(run, "bundle string, content binary"), "warc")


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles, with the payload of responses."""

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for r in BundleReader(content.as_py()):
                    rows.append(r)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])
    return bundles.select("content").mapInArrow(run, RECORDS)
