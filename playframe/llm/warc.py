"""Write pages to WARC archives, read archives, and assemble each capture's records.

A capture is a request, a response and a metadata record.  The request and the metadata
name the response in ``WARC-Concurrent-To``, and reading brings the three together again.
Of captures with the same payload only one stores it; the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.storage import new_file, open_store, persisted
from playframe.session import run_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, capture_id string, type string, url string, payload_digest string, payload binary, fields map<string, string>"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, block: bytes, content_type: str, **headers: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"Content-Type: {content_type}"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def capture_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, first_url: str | None, date: str) -> Iterator[bytes]:
    """Request, response or revisit, and metadata of one page; ``first_id`` names the page that a revisit repeats."""
    uri = lambda u: None if u is None else quote(u, safe="!#$%&'()*+,/:;=?@[]~")
    response, digest = f"urn:uuid:{uuid.uuid4()}", payload_digest(payload)
    own = {"WARC_Target_URI": uri(url), "WARC_Date": date}
    parts = re.match(r"(?:[^:/?#]*:)?(?://([^/?#]*))?([^#]*)", own["WARC_Target_URI"] or "")
    request = f"GET {parts[2] or '/'} HTTP/1.1\r\nHost: {parts[1] or ''}\r\n\r\n"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"page-id": page_id, "payload-bytes": len(payload), "repeats-page-id": first_id}
    note = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    yield _record("request", f"urn:uuid:{uuid.uuid4()}", request.encode(), "application/http;msgtype=request", WARC_Concurrent_To=f"<{response}>", **own)
    kind, block, more = "response", http + payload, {}
    if first_id is not None:
        kind, block, more = "revisit", http, {"WARC_Profile": REVISIT_PROFILE, "WARC_Refers_To_Target_URI": uri(first_url)}
    yield _record(kind, response, block, "application/http;msgtype=response", WARC_Payload_Digest=f"sha1:{digest}", **own, **more)
    yield _record("metadata", f"urn:uuid:{uuid.uuid4()}", note.encode(), "application/warc-fields", WARC_Concurrent_To=f"<{response}>", **own)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all pages to ``.warc.gz`` files in ``folder``; returns the list of files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is stored and the others are revisits of it.  Null html is an empty payload.  Rows
    that repeat the stored page's id and payload are stored again; a page without an id is a
    revisit if its payload is stored under one.  Other columns are not read.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    stored = persisted(rows.groupBy(digest.alias("digest")).agg(F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first")), "warc")
    joined = rows.withColumn("digest", digest).join(stored, "digest").select("page_id", "url", "html", "first.page_id", "first.url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date, n = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), 0
        with new_file(folder, ".warc.gz") as (name, out):
            for batch in batches:
                for page_id, url, html, first_id, first_url in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = html.encode()
                    again = first_id is not None and first_id != page_id and len(payload) >= least_bytes
                    for record in capture_records(page_id, url, payload, first_id if again else None, first_url, date):
                        out.write(record)
                    n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], names=["path", "captures"])

    joined = joined.toDF("page_id", "url", "html", "first_id", "first_url")
    return persisted(joined.mapInArrow(write, "path string, captures long"), "warc")


def parse_archive(stream) -> Iterator[tuple]:
    """Records of one archive, compressed record by record or as a whole."""
    with gzip.GzipFile(fileobj=stream) as f:
        while line := f.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := f.readline()).strip():
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            block = f.read(int(headers["content-length"]))
            kind, record_id = headers.get("warc-type"), headers.get("warc-record-id", "").strip("<>")
            payload, fields = None, {}
            if headers.get("content-type", "").startswith("application/http"):
                payload = block.partition(b"\r\n\r\n")[2]
            elif headers.get("content-type") == "application/warc-fields":
                fields = {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in block.decode(errors="replace").splitlines()) if k.strip()}
            capture = headers.get("warc-concurrent-to", "").strip("<>") or record_id
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
            yield record_id, capture, kind, headers.get("warc-target-uri"), digest, payload, list(fields.items())


def read_records(files: DataFrame) -> DataFrame:
    """One row per record of the archives listed in ``files.path``."""
    types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.map_(pa.string(), pa.string()))
    names = [c.strip().split()[0] for c in re.sub(r"<.*>", "", RECORDS).split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_store(path)
                rows, size = [], 0
                with store.open_input_file(name) as f:
                    for record in parse_archive(f):
                        rows.append(record)
                        size += len(record[5] or b"")
                        if size > 4_000_000 or len(rows) >= 3000:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with the request and metadata concurrent to it."""
    kinds = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    columns = {"response": ["record_id", "type", "url", "payload_digest", "payload"], "request": ["record_id", "url"], "metadata": ["record_id", "fields"]}
    part = lambda k: F.first(F.when(F.col("type").isin(*kinds[k]), F.struct(*columns[k])), ignorenulls=True).alias(k)
    return records.groupBy("capture_id").agg(*(part(k) for k in kinds)).where("response is not null")


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives in a new shared folder and describe each page as read back."""
    spark: SparkSession = pages.sparkSession
    files = write_archives(pages, run_dir(spark, "archives"), least_bytes)
    field = lambda name: F.col("metadata.fields")[name].cast("long")
    stored = F.col("response.type") == "response"
    return captures(read_records(files)).select(
        field("page-id").alias("page_id"),
        F.when(stored, F.octet_length("response.payload").cast("long")).otherwise(field("payload-bytes")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        field("repeats-page-id").alias("refers_to"),
    )
