"""Write web pages as WARC archives in which repeated payloads are stored once.

Headers are grouped by payload digest to find the original of each repeated payload.  The
original is written as a response; every other page becomes a revisit record that names it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from email.utils import format_datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.working import new_folder, stored

#: An archive is closed once it holds this many bytes, and batches read back are cut at as many.
ARCHIVE_BYTES, BATCH_BYTES = 256 << 20, 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:x-page:"
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def resolve_revisits(pages: DataFrame, least_bytes: int, page_id: str, url: str, payload: str) -> DataFrame:
    """Pages with their payload's digest and length, and for revisits the page that holds the payload.

    Of equal payloads of at least ``least_bytes`` bytes the one with the largest id is the
    original.  A revisit has no payload any more.  A null payload is an empty one.  Rows that
    repeat the original's id are originals too; a page without an id may be a revisit but never an original.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.sha1(body).alias("payload_digest"), F.octet_length(body).cast("long").alias("payload_bytes"),
                        body.alias("payload"))
    headers = rows.select("page_id", "payload_digest").where(F.col("payload_bytes") >= least_bytes)
    originals = stored(headers.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "originals")
    revisit = ~F.col("original").eqNullSafe(F.col("page_id"))
    joined = rows.join(originals, "payload_digest", "left").withColumn("refers_to", F.when(revisit, F.col("original")))
    kept = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    return joined.select("page_id", "url", "payload_digest", "payload_bytes", "refers_to", kept)


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it; Spark's names for S3 are understood too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", address))


def _record(row: dict, date: datetime) -> bytes:
    """One WARC 1.1 record around the page's HTTP response; a revisit has the HTTP headers only."""
    http = (f"HTTP/1.1 200 OK\r\nDate: {format_datetime(date, usegmt=True)}\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"")
    name = lambda page: f"<{RECORD_URN}{'' if page is None else page}>"
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    headers = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit", "WARC-Record-ID": name(row["page_id"]),
        "WARC-Date": date.strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if row["url"] is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", row["url"])
    if row["refers_to"] is not None:
        headers |= {"WARC-Refers-To": name(row["refers_to"]), "WARC-Profile": REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{key}: {value}\r\n" for key, value in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 1000, page_id: str = "page_id",
                   url: str = "url", payload: str = "html") -> DataFrame:
    """Write deduplicated ``.warc.gz`` archives and return their list: ``archive`` and ``records``.

    Each record is its own gzip member.  ``folder`` is a path or URI that driver and executors
    share, by default a new one in the working folder.  A task that is lost may leave an archive
    behind; only those in the returned list belong to the set.  An empty table gives an empty list.
    """
    folder, date = folder or new_folder(pages, "archives"), datetime.now(timezone.utc).replace(microsecond=0)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist())
        row = next(rows, None)
        while row is not None:
            name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and out.tell() < ARCHIVE_BYTES:
                    out.write(gzip.compress(_record(row, date), 3))
                    row, records = next(rows, None), records + 1
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    resolved = resolve_revisits(pages, least_bytes, page_id, url, payload)
    return stored(resolved.mapInArrow(write, "archive string, records long"), "archive-list")


def _headers(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def read_records(stream) -> Iterator[dict]:
    """The records of one opened archive; a payload that doesn't match its digest is an error."""
    page_of = lambda name: int(name[len(RECORD_URN) + 1:-1]) if name and name != f"<{RECORD_URN}>" else None
    while stream.readline():
        headers = _headers(stream)
        block_bytes, before = int(headers["Content-Length"]), stream.tell()
        stream.readline()
        http = _headers(stream)
        payload = stream.read(block_bytes - (stream.tell() - before))
        stream.read(4)
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield {"page_id": page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
               "record_type": headers["WARC-Type"], "refers_to": page_of(headers.get("WARC-Refers-To")),
               "payload_digest": digest, "payload_bytes": int(http["Content-Length"]), "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read back the archives of a list that ``write_archives`` returned, one task an archive."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            store, path = open_store(archive)
            rows, size = [], 0
            with gzip.open(store.open_input_stream(path, compression=None)) as stream:
                for row in read_records(stream):
                    rows.append(row if payloads else row | {"payload": None})
                    size += len(rows[-1]["payload"] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    names = archives.select("archive")
    return names.repartition(max(1, names.count()), "archive").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
