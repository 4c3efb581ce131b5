"""Web archives: one gzip member per record, written and read by tasks on shared storage."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import read_table, scratch_dir

CHUNK_BYTES = 1 << 18
RECORD_URI = "urn:page:"
RECORDS = "page_id bigint, record_type string, url string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_URI}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_URI}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(level=4, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the ``path`` of each archive.

    Payloads are the html in UTF-8 (null: empty). Of equal payloads of at least
    ``min_revisit_bytes``, that with the smallest page id is stored and the others refer to it; rows
    that share this id, or have none, are all stored. ``folder`` must be shared by all executors. Each
    attempt of a task writes a file of its own, and only the files of successful ones are returned.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    seen = pages.where(F.length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = seen.join(first, "digest").where("page_id <> refers_to").distinct()
    records = pages.join(revisits, ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                for row in batch.to_pylist():
                    out.write(_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date))
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    return records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string").checkpoint()


class MemberReader:
    """Bytes of one gzip member after another, decompressed as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.ready = source, b"", bytearray()
        self.member = None

    def next_member(self) -> bool:
        """Go on to the next member; false at the end of the file."""
        self.packed = self.packed or self.source.read(CHUNK_BYTES)
        self.member, self.ready = zlib.decompressobj(wbits=31), bytearray()
        return bool(self.packed)

    def _more(self) -> bool:
        if self.member.eof:
            return False
        self.packed = self.packed or self.source.read(CHUNK_BYTES)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.ready += self.member.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def head(self) -> bytes:
        """Everything before the next empty line."""
        at = 0
        while (end := self.ready.find(b"\r\n\r\n", at)) < 0:
            at = max(0, len(self.ready) - 3)
            if not self._more():
                raise ValueError("a record has no end of its header")
        head = bytes(self.ready[:end])
        del self.ready[: end + 4]
        return head

    def take(self, count: int) -> bytes:
        while len(self.ready) < count:
            if not self._more():
                raise ValueError("a record is shorter than its content length")
        out = bytes(self.ready[:count])
        del self.ready[:count]
        return out

    def finish(self) -> None:
        """Read the rest of the member, which is the record's closing empty lines."""
        while self._more():
            pass
        if bytes(self.ready) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verify(name: str, stated: str | None, content: bytes) -> None:
    if stated and stated.startswith("sha256:") and stated[7:] != hashlib.sha256(content).hexdigest():
        raise ValueError(f"the {name} doesn't match its digest")


def _page(uri: str | None) -> int | None:
    m = re.fullmatch(f"<{RECORD_URI}(-?[0-9]+)>", uri or "")
    return int(m[1]) if m else None


def read_records(source: BinaryIO) -> Iterator[tuple]:
    """The records of an archive in order, as ``RECORDS`` has them; damaged ones raise ValueError.

    The payload is the body of an HTTP response, and of other records the whole block. A revisit has
    none; its length and digest are those that the record states.
    """
    reader = MemberReader(source)
    while reader.next_member():
        fields = _fields(reader.head())
        block = reader.take(int(fields["content-length"]))
        reader.finish()
        _verify("block", fields.get("warc-block-digest"), block)
        digest, payload, size = fields.get("warc-payload-digest"), block, len(block)
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            size = int(_fields(head).get("content-length", len(payload)))
        if fields["warc-type"] == "revisit":
            payload = None
        else:
            _verify("payload", digest, payload)
            size, digest = len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}"
        yield _page(fields.get("warc-record-id")), fields["warc-type"], fields.get("warc-target-uri"), _page(fields.get("warc-refers-to")), size, (digest or "").removeprefix("sha256:"), payload


def read_archives(paths: DataFrame, batch_bytes: int = 16_000_000) -> DataFrame:
    """The records of all archives in the column ``path``, each read from front to end by one task."""

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORD_SCHEMA.types)], schema=RECORD_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for record in read_records(source):
                        rows.append(record)
                        size += len(record[-1] or b"") + 500
                        if size > batch_bytes:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    return paths.select("path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record without its payload."""
    folder = scratch_dir(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    records = read_archives(write_archives(read_table(spark, base_dir, "pages"), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
