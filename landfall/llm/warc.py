"""WARC archives of pages: a deterministic sharded writer and a reader.

Records are sorted by page id over all shards and written as separate gzip members,
so a reader can start at any record. Headers and digests are made anew from the
payloads. Files roll over at a compressed size, are written under temporary names and
count once they are in the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import filesystem, new_folder, stored, write_once

DATE = "1970-01-01T00:00:00Z"
RECORD_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the URL name space of RFC 4122
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "part long, path string, records long, bytes long"

PIECE = 1 << 14  # bytes given to the decompressor at once; what it leaves of them is read again


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit keeps headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = lambda i: f"<urn:uuid:{uuid.uuid5(RECORD_NAMES, f'page:{i}')}>"
    target = "".join(c for c in url or "" if c > " ") or f"urn:page:{page_id}"
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {'' if page_id is None else page_id}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {name(refers_to)}", f"X-Refers-To-Page: {refers_to}"]
        payload = b""
    else:
        headers.append(f"WARC-Block-Digest: sha1:{digest}")
    headers += ["Content-Type: text/html", f"Content-Length: {len(payload)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", 6, mtime=0)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive's bytes."""
    at = 0
    while at < len(data):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            piece = data[at:at + PIECE]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(piece))
            at += len(piece)
        at -= len(inflate.unused_data)
        text = b"".join(parts)
        head, _, rest = text.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        size = int(headers["Content-Length"])
        if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
            raise ValueError("not a whole WARC record")
        yield headers, rest[:size]


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, file_bytes: int = 64 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and return the manifest: part, path, records, bytes.

    Among equal payloads of at least ``revisit_bytes`` bytes the smallest page id is the
    response and the others revisit it. A null html is an empty payload. Rows that repeat the
    smallest id are responses too; a page without id revisits one that has an id. An
    empty table gives an empty manifest.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).filter(
        F.col("size") >= revisit_bytes).select("page_id", "digest")
    # One stored row per payload that occurs more than once: a plain join side that can be split.
    firsts = stored(digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "first-pages")
    again = digests.join(firsts, "digest").filter(~F.col("page_id").eqNullSafe(F.col("first")))
    marks = again.select("page_id", F.lit(0).alias("kind"), F.col("first").alias("refers_to"),
                         F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    whole = pages.select("page_id", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("refers_to"), "url", payload.alias("payload"))
    # Payloads cross the network compressed.
    packed = whole.mapInArrow(_deflated, whole.schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, no, held, size, count = TaskContext.get().partitionId(), 0, [], 0, 0
        marked: dict = {}

        def close() -> pa.RecordBatch:
            nonlocal no, held, size, count
            path = write_once(folder, f"pages-{part:07d}-{no:05d}.warc.gz", b"".join(held))
            row = pa.RecordBatch.from_pylist([{"part": part, "path": path, "records": count, "bytes": size}],
                                             pa.schema([("part", pa.int64()), ("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))
            no, held, size, count = no + 1, [], 0, 0
            return row

        for batch in batches:
            for row in batch.to_pylist():
                page = row["page_id"]
                if not row["kind"]:
                    marked = {page: row["refers_to"]}
                    continue
                held.append(record(page, row["url"], zlib.decompress(row["payload"]), marked.get(page)))
                size, count = size + len(held[-1]), count + 1
                if size >= file_bytes:
                    yield close()
        if held:
            yield close()

    ordered = packed.unionByName(marks).repartitionByRange("page_id").sortWithinPartitions("page_id", "kind")
    return stored(ordered.mapInArrow(write, FILES), "archive-manifest")


def _deflated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        small = pa.array([zlib.compress(x.as_buffer() if x.is_valid else b"", 1) for x in b.column(4)], pa.binary())
        yield pa.RecordBatch.from_arrays([*b.columns[:4], small], b.schema.names)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the manifest's files; digests are checked against the blocks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, inner = filesystem(path)
                with fs.open_input_file(inner) as source:
                    data = source.read()
                rows = []
                for h, block in records(data):
                    digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = h["WARC-Type"] == "response"
                    if response and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
                        raise ValueError(f"damaged record {h['WARC-Record-ID']} in {path}")
                    rows.append({
                        "page_id": int(h["X-Page-ID"]) if h["X-Page-ID"] else None, "payload_bytes": int(h["X-Payload-Length"]),
                        "payload_digest": digest, "record_type": h["WARC-Type"],
                        "refers_to": None if response else int(h["X-Refers-To-Page"]), "url": h["WARC-Target-URI"]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    tasks = max(1, min(manifest.count(), 4 * manifest.sparkSession.sparkContext.defaultParallelism))
    return manifest.select("path").repartition(tasks).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new folder of archives and read the records back."""
    return read_archives(write_archives(pages, new_folder(pages.sparkSession, "archives")))
