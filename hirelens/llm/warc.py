"""Web archives with segmented records: write them, and put the segments together again.

The archives follow the published WARC 1.1 format, one gzip member for each
record. A response holds an HTTP message whose body is sent in chunks. A record
longer than the segment size is split: the first part keeps the record's type
and segment number 1, the others are continuation records that name the first
as their origin, and the last one states the length of the whole. A payload that
was archived already is written as a revisit, which refers to that record.

Reading joins what belongs together: continuation records are grouped by their
origin, ordered by segment number and checked for gaps and for the total length;
then the chunked framing is taken off. Only segments are shuffled; whole records
stay where they are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import file_system, materialise, read_table, text_chunks
from hirelens.session import scratch_path

SEGMENT = 32 << 10  # bytes of a record's block before it is split
HTTP_CHUNK = 16 << 10
REVISIT_FROM = 1000  # bytes; shorter payloads are always written out
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n"
_FILE_BYTES = 8 << 20

Batches = Iterable[pa.RecordBatch]
RECORD = "record_id string, type string, segment int, origin string, total long, refers_to string, digest string, uri string, block binary"
PAYLOAD = pa.schema([*((n, pa.string()) for n in ("record_id", "type", "refers_to", "digest", "uri")), ("payload", pa.binary())])


def record_id(page_id: int, segment: int = 1) -> str:
    """A record's URN, made from the page's id and the segment's number."""
    return f"<urn:uuid:{uuid.UUID(int=(segment << 64) | (page_id & 0xFFFFFFFFFFFFFFFF))}>"


def to_chunks(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = [payload[i : i + HTTP_CHUNK] for i in range(0, len(payload), HTTP_CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; extensions and trailing headers are passed over."""
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != END:
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2 : at])
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items() if v is not None), b"Content-Length: %d" % len(block)]
    return gzip.compress(END.join(lines) + 2 * END + block + 2 * END, compresslevel=1, mtime=0)


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, revisits: int | None, date: str) -> Iterator[bytes]:
    """The archive records of one page: a response in one or more segments, or a revisit."""
    uri = "".join((url or "urn:unknown").split())  # a line break would end the header
    headers = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    first = record_id(page_id)
    if revisits is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": first, "WARC-Refers-To": record_id(revisits), "WARC-Profile": SAME_PAYLOAD} | headers, http)
        return
    block = http + to_chunks(payload)
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    for n, part in enumerate(parts, 1):
        kind = {"WARC-Type": "response" if n == 1 else "continuation", "WARC-Record-ID": record_id(page_id, n)}
        if len(parts) > 1:
            kind |= {"WARC-Segment-Number": n, "WARC-Segment-Origin-ID": first if n > 1 else None, "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}
        yield _record(kind | headers, part)


def _writer(folder: str, date: str) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def write(batches: Batches) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        for batch in text_chunks(batches, "payload", _FILE_BYTES):
            # A repeated task writes a file of its own; the manifest names the one that counts.
            name, records = f"{uuid.uuid4().hex}.warc.gz", 0
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                for page in batch.to_pylist():
                    for record in page_records(**page, date=date):
                        out.write(record)
                        records += 1
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([records], pa.int64())})

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, payload) as archives to ``folder``.

    Among pages with the same payload of at least REVISIT_FROM bytes, the one
    with the largest page_id is the response and the others revisit it. A null
    payload is an empty one. ``page_id`` must be there and differ between rows.
    Returns the manifest (file, records), also stored as ``manifest`` in ``folder``.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= REVISIT_FROM
    repeated = rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = F.when(long_enough & (F.col("kept") != F.col("page_id")), F.col("kept"))
    marked = rows.join(repeated, "digest", "left").select("page_id", "url", F.when(revisits.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"), "digest", revisits.alias("revisits"))
    written = marked.mapInArrow(_writer(f"{folder}/data", date), "file string, records long")
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(written.schema).parquet(f"{folder}/manifest")


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin where the one before it ends")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError("the archive ends inside a record")
        yield headers, block


def _reader(folder: str, segmented: bool) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [("record_id", pa.string()), ("type", pa.string()), ("segment", pa.int32()), ("origin", pa.string()), ("total", pa.int64())]
        + [(n, pa.string()) for n in ("refers_to", "digest", "uri")]
        + [("block", pa.binary())]
    )

    def row(headers: dict[str, str], block: bytes) -> dict:
        number = lambda name: int(headers[name]) if name in headers else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        return {
            "record_id": headers["warc-record-id"], "type": headers["warc-type"], "segment": number("warc-segment-number"),
            "origin": headers.get("warc-segment-origin-id"), "total": number("warc-segment-total-length"), "refers_to": headers.get("warc-refers-to"),
            "digest": base64.b32decode(digest).hex() if digest else None, "uri": headers.get("warc-target-uri"), "block": block,
        }

    def read(batches: Batches) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            with system.open_input_stream(f"{path}/{name}", compression=None) as source, gzip.open(source) as stream:
                rows, size = [], 0
                for headers, block in parse_records(stream):
                    if ("warc-segment-number" in headers) != segmented:
                        continue
                    rows.append(row(headers, block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def _join_segments(record: str, parts: list[dict], total: int | None) -> bytes:
    if len(parts) == 1 and parts[0]["segment"] is None:
        return parts[0]["block"]
    block = b"".join(p["block"] for p in parts)
    if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != total:
        raise ValueError(f"segments of {record} are missing or repeated")
    return block


def _payloads(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Join segments, take HTTP headers and chunked framing off, and check payloads against their digests."""
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in PAYLOAD.names}
        for record, parts, total in zip(*(c.to_pylist() for c in batch.columns)):
            first, block = parts[0], _join_segments(record, parts, total)
            head, _, body = block.partition(2 * END)
            payload = None if first["type"] == "revisit" else from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body
            if payload is not None and first["digest"] and hashlib.sha1(payload).hexdigest() != first["digest"]:
                raise ValueError(f"the payload of {record} does not match its digest")
            for name, value in zip(PAYLOAD.names, (record, first["type"], first["refers_to"], first["digest"], first["uri"], payload)):
                rows[name].append(value)
        yield pa.RecordBatch.from_pydict(rows, PAYLOAD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records of the archives in ``folder``: record_id, type, refers_to, digest, uri, payload.

    ``payload`` is null for revisits. A missing segment, a wrong total length, a
    broken chunk or a payload unlike its digest raises an error.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.repartitionByRange(max(1, manifest.count()), "file")
    part = F.struct("segment", "type", "refers_to", "digest", "uri", "block")
    whole = files.mapInArrow(_reader(f"{folder}/data", False), RECORD).select("record_id", F.array(part).alias("parts"), "total")
    segments = files.mapInArrow(_reader(f"{folder}/data", True), RECORD).groupBy(F.coalesce("origin", "record_id").alias("record_id"))
    joined = segments.agg(F.sort_array(F.collect_list(part)).alias("parts"), F.max("total").alias("total"))
    return whole.unionByName(joined).mapInArrow(_payloads, "record_id string, type string, refers_to string, digest string, uri string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: each page's payload size and digest, and which page it revisits."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("string").cast("binary").alias("payload"))
    return describe_archived(pages)


def describe_archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to the shared folder as archives, read them, and describe each record by its page."""
    spark = pages.sparkSession
    target = scratch_path(spark, "archives")
    write_archives(pages, target)
    page = lambda c: F.conv(F.substring(F.regexp_replace(c, "[^0-9a-f]", ""), -16, 16), 16, -10).cast("long")
    found = read_archives(spark, target).select(
        page(F.regexp_extract("record_id", "uuid:([^>]*)", 1)).alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.sha1("payload").alias("own_digest"), F.col("type").alias("record_type"), page(F.regexp_extract("refers_to", "uuid:([^>]*)", 1)).alias("refers_to"),
    )
    found = materialise(found, "archived-pages")
    referred = found.where("refers_to IS NOT NULL").select("refers_to").distinct()
    origins = found.select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("bytes"), F.col("own_digest").alias("sha1")).join(referred, "refers_to", "left_semi")
    return found.join(origins, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "bytes").alias("payload_bytes"), F.coalesce("own_digest", "sha1").alias("payload_digest"), "record_type", "refers_to"
    )
