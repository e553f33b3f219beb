"""WARC archives of web pages: one gzip member per record, written and read one record at a time.

A page whose payload an earlier page has too is stored as a revisit, without
the payload.  Reading never holds more than one record: compressed bytes are
inflated piece by piece, the content length tells where a record ends, and the
payload is hashed as it passes and compared with the digest in the header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.plans.stage import write_stage

#: Payload bytes after which a task starts its next archive.
ARCHIVE_BYTES = 256 << 20
#: Compressed bytes inflated at a time.
CHUNK = 1 << 16
#: zlib's setting for a gzip member.
GZIP = 31
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder or file: a local path or a URI that pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def sha1_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = re.search(r"urn:page:(-?\d+)", uri or "")
    return int(number[1]) if number else None


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The bytes of one record, before compression."""
    http = HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_uri(page_id)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_uri(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Inflated:
    """The inflated bytes of one file of gzip members after another."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.ready, self.member = source, b"", bytearray(), None

    def more(self) -> bool:
        """Inflate some more bytes; false at the end of the file."""
        while True:
            if not self.packed:
                self.packed = self.source.read(CHUNK)
                if not self.packed:
                    if self.member is not None:
                        raise ValueError("the archive ends within a record")
                    return False
            self.member = self.member or zlib.decompressobj(GZIP)
            out = self.member.decompress(self.packed, 1 << 20)
            self.packed = self.member.unconsumed_tail or self.member.unused_data
            if self.member.eof:
                self.member = None
            if out:
                self.ready += out
                return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to ``mark``, which is passed over; None at the end of the file."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive ends within a record")
                return None
        found = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("the archive ends within a record")
            piece = bytes(self.ready[:size])
            del self.ready[:size]
            size -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(source: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, in order."""
    stream = _Inflated(source)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        warc = _fields(head)
        sha, kept, http, size = hashlib.sha1(), [], None, 0
        pending = b""
        for piece in stream.take(int(warc["content-length"])):
            if http is None:
                pending += piece
                if (at := pending.find(b"\r\n\r\n")) < 0:
                    continue
                http, piece = _fields(pending[:at]), pending[at + 4 :]
            sha.update(piece)
            size += len(piece)
            if with_payload:
                kept.append(piece)
        for _ in stream.take(4):  # the two line ends after each record
            pass
        revisit = warc["warc-type"] == "revisit"
        stated = warc.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "page_id": _page_id(warc.get("warc-record-id")),
            "url": warc.get("warc-target-uri"),
            "record_type": warc["warc-type"],
            "refers_to": _page_id(warc.get("warc-refers-to")),
            "payload_bytes": int((http or {}).get("content-length", size)) if revisit else size,
            "payload_digest": stated if revisit else sha1_base32(sha.digest()),
            "digest_matches": revisit or stated == sha1_base32(sha.digest()),
            "payload": None if revisit or not with_payload else b"".join(kept),
        }


def _write_batches(batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int, size: int) -> Iterator[pa.RecordBatch]:
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    task = TaskContext.get()
    out, held, files = None, 0, []
    for batch in batches:
        for page_id, url, html, sha1, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "sha1", "refers_to"))):
            if out is None:
                # A task that runs again writes files of its own; only those of the run that counts are listed.
                name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(files):04d}.warc.gz"
                out, held = store.open_output_stream(f"{root}/{name}", compression=None), 0
                files.append(name)
            record = format_record(page_id, url, html or b"", sha1_base32(bytes.fromhex(sha1)), refers_to, date)
            packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
            out.write(packer.compress(record) + packer.flush())
            held += len(record)
            if held >= size:
                out.close()
                out = None
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["file"])


def write_archives(pages: DataFrame, folder: str, level: int = 3, archive_bytes: int = ARCHIVE_BYTES, date: datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id long, url, html) under ``folder``; returns the table of archives.

    Of rows with equal html the one with the smallest page_id is stored as a
    response; the others revisit it.  A null html is an empty payload, and a
    row with a null page_id is always a response.  ``folder`` must be one that
    all executors share.
    """
    day = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html")).withColumn("sha1", F.sha1("html"))
    keys = hashed.select("page_id", "sha1")
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = keys.join(first, "sha1").filter("page_id > refers_to").distinct()
    marked = hashed.join(revisits, ["page_id", "sha1"], "left").select("page_id", "url", "html", "sha1", "refers_to")
    files = marked.mapInArrow(lambda batches: _write_batches(batches, f"{folder}/archives", day, level, archive_bytes), "file string")
    return write_stage(files, f"{folder}/files").select(F.concat(F.lit(f"{folder}/archives/"), "file").alias("file"))


RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, digest_matches boolean, payload binary"
_ARROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("digest_matches", pa.bool_()), ("payload", pa.binary()),
])


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``files`` (file) lists, each archive read from start to end by one task.

    A revisit has the digest and size of the payload that it refers to, and no payload.
    ``digest_matches`` is false where a payload is not what its header says.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                store, inner = open_store(path)
                with store.open_input_stream(inner, compression=None) as source:
                    rows, held = [], 0
                    for record in read_records(source, with_payload):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)

    # One file a row: dealt out one by one, they are read by as many tasks as there are archives.
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, RECORD_SCHEMA)
