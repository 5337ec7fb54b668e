"""Web archives: exact round trips, and archives that are damaged on purpose."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from hirelens.llm.warc import SEGMENT, archived_pages, describe_archived, from_chunks, page_records, parse_records, read_archives, to_chunks, write_archives
from hirelens.llm.warc import _join_segments


def expected(pages):
    """pages: (page_id, payload or None)."""
    last = {}
    for i, p in pages:
        last[p] = max(i, last.get(p, i))
    out = []
    for i, p in pages:
        data = p or b""
        revisits = last[p] if len(data) >= 1000 and last[p] != i else None
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if revisits is None else "revisit", revisits))
    return sorted(out)


def test_round_trip_of_odd_pages(spark):
    rng = random.Random(4)
    long = rng.randbytes(5 * SEGMENT + 17)
    edge = b"\r\n0\r\n\r\nWARC/1.1\r\n" * 100
    payloads = [None, b"", b"x" * 999, b"x" * 999, b"y" * 1000, b"y" * 1000, b"y" * 1000, long, long, edge, b"z" * SEGMENT]
    pages = [(i * 7 - 5, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame([(i, None if i % 2 else "http://a/\r\nb c", bytearray(p) if p is not None else None) for i, p in pages], "page_id long, url string, payload binary")
    assert sorted(tuple(r) for r in describe_archived(df.repartition(3)).collect()) == expected(pages)
    assert describe_archived(df.limit(0)).count() == 0


def test_whole_table(spark, sf0001):
    pages = [(r.page_id, None if r.html is None else r.html.encode()) for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()]
    assert sorted(tuple(r) for r in archived_pages(spark, sf0001).collect()) == expected(pages)


def test_payloads_come_back_whole(spark, tmp_path):
    text = bytearray(("é" * SEGMENT).encode())
    write_archives(spark.createDataFrame([(1, "u", text)], "page_id long, url string, payload binary"), str(tmp_path / "a"))
    assert [r.payload for r in read_archives(spark, str(tmp_path / "a")).collect()] == [text]


def test_segments_and_chunks_are_checked():
    payload = bytes(range(256)) * 400
    data = b"".join(page_records(3, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2000-01-01T00:00:00Z"))
    records = list(parse_records(gzip.open(io.BytesIO(data))))
    assert [h["warc-type"] for h, _ in records] == ["response"] + ["continuation"] * (len(records) - 1) and len(records) > 2
    parts = [{"segment": int(h["warc-segment-number"]), "block": b} for h, b in records]
    total = int(records[-1][0]["warc-segment-total-length"])
    assert from_chunks(_join_segments("r", parts, total).partition(b"\r\n\r\n")[2]) == payload
    for damaged in (parts[1:], parts[:-1], [*parts, parts[-1]]):
        with pytest.raises(ValueError):
            _join_segments("r", damaged, total)
    with pytest.raises(ValueError):
        from_chunks(to_chunks(payload).replace(b"4000\r\n", b"3fff\r\n"))
