"""Web archives: writing pages as WARC records and reading archives in parallel.

Every record is a gzip member of its own. A reader can therefore start anywhere: it looks for the next place
at which a member with a WARC header begins, and takes the records that start within its range of bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style location; ``file:`` locations are local or mounted folders."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record; with ``original`` a revisit, which has the headers of its payload only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        *([] if url is None else ["WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)]),
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        *([] if original is None else [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, smallest: int = 0, level: int = 4) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to gzipped WARC files in ``folder``; returns ``(path, bytes, records)``.

    Of pages whose payloads are equal and have at least ``smallest`` bytes, the one with the largest ``page_id`` is
    stored in full and the others refer to it. A null ``html`` is an empty payload. Rows that repeat the largest
    id, and rows without an id, are stored in full. Each attempt of a task writes a file of its own, and only the returned
    list, which is kept in ``folder`` too, says which files count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.length("payload"))
    last = rows.groupBy("digest", "size").agg(F.max("page_id").alias("last"))
    refers = F.when((F.col("size") >= smallest) & (F.col("page_id") != F.col("last")), F.col("last"))
    rows = rows.join(last, ["digest", "size"]).select("page_id", "url", "payload", refers.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, records = None, 0, 0
        for batch in batches:
            for page, url, payload, original in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                    where, name = _open(path)
                    where.create_dir(name.rpartition("/")[0], recursive=True)
                    out = where.open_output_stream(name, compression=None)
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = packer.compress(_record(page.as_py(), url.as_py(), payload.as_py(), original.as_py(), date)) + packer.flush()
                out.write(member)
                size, records = size + len(member), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})

    return write_parquet(rows.mapInArrow(write, "path string, bytes long, records long"), f"{folder}/files")


def _next_member(file, start: int, end: int) -> int | None:
    """The first place from ``start`` and before ``end`` at which a gzip member with a WARC header begins."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(CHUNK)
        place = data.find(MAGIC)
        while place >= 0 and at + place < end:
            file.seek(at + place)
            try:
                if zlib.decompressobj(31).decompress(file.read(1024), 7) == b"WARC/1.":
                    return at + place
            except zlib.error:
                pass
            place = data.find(MAGIC, place + 1)
        if len(data) < len(MAGIC):
            return None
        at += len(data) - len(MAGIC) + 1
    return None


def _members(file, start: int, end: int) -> Iterator[bytes]:
    """The contents of all members that start in a range of bytes; damaged ones are passed over."""
    at = _next_member(file, start, end)
    while at is not None and at < end:
        file.seek(at)
        data, size, parts, unpacker = file.read(CHUNK), 0, [], zlib.decompressobj(31)
        while True:
            try:
                while data and not unpacker.eof:
                    parts.append(unpacker.decompress(data))
                    size += len(data) - len(unpacker.unused_data)
                    data = unpacker.unused_data if unpacker.eof else file.read(CHUNK)
            except zlib.error:
                break
            if not unpacker.eof:
                break
            yield b"".join(parts)
            at, size, parts, unpacker = at + size, 0, [], zlib.decompressobj(31)
            data = data or file.read(CHUNK)
            if at >= end or not data:
                return
        at = _next_member(file, at + 1, end)


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[: int(fields.get("Content-Length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("WARC-Type")
    told = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    page, original = (re.search(r"<urn:page:(\d+|-\d+)>", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    whole = kind != "revisit"
    return (
        page and int(page[1]), fields.get("WARC-Target-URI"), kind, original and int(original[1]),
        len(payload) if whole else told and int(told[1]),
        _digest(payload) if whole else fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        payload if whole else None,
    )


def read_archives(files: DataFrame, split_bytes: int = 32 << 20, keep_payload: bool = True) -> DataFrame:
    """Read the records of WARC files ``(path, bytes)``, many tasks to a file.

    Returns ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``. The digest is
    the bare base32 SHA-1 of the payload, computed from what was read; a revisit has no payload and
    passes on the size and digest of the page that it refers to. Damaged records are passed over. Without
    ``keep_payload`` the payload is null.
    """
    splits = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path, size, start in zip(*(x.to_pylist() for x in batch.columns)):
                where, name = _open(path)
                with where.open_input_file(name) as file:
                    rows = []
                    for record in _members(file, start, min(start + split_bytes, size)):
                        row = _parse(record)
                        rows.append(row if keep_payload else (*row[:-1], None))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    tasks = splits.count()
    types = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return splits.repartition(max(1, tasks)).mapInArrow(read, types)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive the table ``pages`` and list what the archives hold: a row for each page."""
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, "archives"))
    return read_archives(files, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
