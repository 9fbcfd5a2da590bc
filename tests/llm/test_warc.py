"""WARC bundles: exact round trips, revisits, and single-record reads."""

from __future__ import annotations

import base64
import hashlib

import zstandard
from loadlens.llm.warc import BundleReader, read_bundles, write_bundles


def test_round_trip(spark):
    """Invented pages, some equal, some with bytes that look like record ends."""
    rows = [(i, f"http://a.example/{i}", f"<p>{i % 7}\r\n\r\nWARC/1.1 é</p>" * (i % 5)) for i in range(1, 200)]
    rows += [(500, None, None), (501, "http://x/ é\r\nX: y", ""), (502, "", "z" * 3_000_000), (503, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, hash string")
    for least in (0, 40):
        bundles = write_bundles(pages.repartition(3), min_revisit_bytes=least, frame_bytes=1000, bundle_bytes=4000)
        got = {r.page_id: r for r in read_bundles(bundles).collect()}
        assert len(got) == len(rows) and bundles.count() > 3
        first = {}
        for i, _, html in sorted(rows, key=lambda r: r[0]):
            data = (html or "").encode()
            r = got[i]
            owner = first.setdefault(data, i) if len(data) >= least else i
            assert r.payload_bytes == len(data)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (r.record_type, r.refers_to) == (("response", None) if owner == i else ("revisit", owner))
            assert r.payload == (data if owner == i else None)
    one = next(b.content for b in bundles.collect() if b.content)
    reader = BundleReader(bytes(one))
    for page_id, _, _ in reader.index:
        assert reader.read(page_id)["page_id"] == page_id
    plain = zstandard.ZstdDecompressor().stream_reader(bytes(one), read_across_frames=True).read()
    assert plain.count(b"WARC-Record-ID") == len(reader.index)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_bundles(write_bundles(pages)).collect() == []
