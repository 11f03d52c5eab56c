"""Write pages to WARC archives and read them back.

Every record is a gzip member of its own, so archives can be joined, cut and read from
any record on.  The reader goes through an archive once: it inflates piece by piece,
frames records by their Content-Length and checks their digests.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import pieces, raw_bytes

#: Payloads of fewer bytes are stored again each time.
LEAST_SHARED = 100
#: Records in an archive file at most.
FILE_RECORDS = 10_000
ID_PREFIX = "urn:page:"
DATE = "2024-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
GZIP = 16 + zlib.MAX_WBITS


def _member(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers)]
    lines += [f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: str | None, url: str | None, payload: bytes, digest: str, response_id: str | None) -> bytes:
    """A response, or a revisit of the page ``response_id`` that had the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Record-ID", f"<{ID_PREFIX}{page_id or ''}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if response_id is None:
        return _member("response", headers, http + payload)
    return _member("revisit", [*headers, ("WARC-Refers-To", f"<{ID_PREFIX}{response_id}>"), ("WARC-Profile", SAME_PAYLOAD)], http)


@dataclass
class Record:
    headers: dict[str, str]  # by lower-case name
    http: dict[str, str]
    payload: bytes

    def page_id(self, header: str) -> str | None:
        return self.headers.get(header, "").strip("<>").removeprefix(ID_PREFIX) or None


class Archive:
    """The bytes of an archive, inflated as they are asked for."""

    def __init__(self, packed: bytes):
        self.packed, self.at, self.ready = memoryview(packed), 0, bytearray()
        self.inflater = zlib.decompressobj(GZIP)

    def _more(self) -> bool:
        if self.inflater.eof:
            self.at -= len(self.inflater.unused_data)
            self.inflater = zlib.decompressobj(GZIP)
        rest = self.inflater.unconsumed_tail or self.packed[self.at : self.at + CHUNK]
        if not len(rest):
            return False
        if not self.inflater.unconsumed_tail:
            self.at += len(rest)
        self.ready += self.inflater.decompress(rest, 4 * CHUNK)
        return True

    def read(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("an archive ends inside a record")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def header(self) -> list[str] | None:
        """Lines up to the next empty one; None at the end of the archive."""
        seen = 0
        while (end := self.ready.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.ready)
            if not self._more():
                if seen:
                    raise ValueError("an archive ends inside a header")
                return None
        return self.read(end + 4)[:-4].decode().split("\r\n")


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(packed: bytes) -> Iterator[Record]:
    """The records of an archive in order; ValueError for broken framing or a digest that doesn't fit."""
    archive = Archive(packed)
    while (lines := archive.header()) is not None:
        if not lines[0].startswith("WARC/"):
            raise ValueError("no WARC record where one is due")
        headers = _fields(lines[1:])
        block = archive.read(int(headers["content-length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        if headers.get("warc-block-digest") not in (None, f"sha256:{hashlib.sha256(block).hexdigest()}"):
            raise ValueError(f"the block of {headers.get('warc-record-id')} doesn't fit its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] == "response" and headers.get("warc-payload-digest") != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError(f"the payload of {headers.get('warc-record-id')} doesn't fit its digest")
        yield Record(headers, _fields(http.decode("latin-1").split("\r\n")[1:]), payload)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write page_id, url and html of every row as one record each to archives in the new folder ``path``.

    Null html is an empty payload.  Of equal payloads of ``LEAST_SHARED`` bytes or more, only that
    of the smallest page_id is stored; the others are revisits of it.  Rows that repeat that
    page_id are stored again, as are rows without page_id if no other has the payload.

    Spark's text writer puts the archives into any file system that Spark knows.  It ends each
    row with a separator; that is the last byte of each record here, which is a zero for all
    below 16 MB.  A longer record is followed by a short one of metadata.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    full = full.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    first = (
        full.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "response_id")
    )
    ready = full.join(first, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"),
        "url",
        "html",
        "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")).cast("string").alias("response_id"),
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            out = []
            rest = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "response_id"))
            for payload, page_id, url, digest, response_id in zip(raw_bytes(batch.column("html")), *rest):
                member = page_record(page_id, url, payload, digest, response_id)
                if member[-1]:
                    about = [("WARC-Record-ID", f"<{ID_PREFIX}{page_id or ''}#long>"), ("WARC-Date", DATE)]
                    member += _member("metadata", about, b"")
                out.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    packed = ready.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per page record in the archives of the folder ``path``.

    page_id and refers_to are text, null if the record names none; payload is binary, and null for
    revisits, or for all if ``payloads`` is false.  payload_bytes and payload_digest are those of
    the full payload for revisits too.  A damaged archive fails the read.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

        def made(rows):
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in records(archive.as_buffer()):
                    kind = record.headers["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    rows.append(
                        (
                            record.page_id("warc-record-id"),
                            record.headers.get("warc-target-uri") or None,
                            kind,
                            record.page_id("warc-refers-to"),
                            int(record.http.get("content-length", len(record.payload))),
                            record.headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                            record.payload if payloads and kind == "response" else None,
                        )
                    )
                    size += len(record.payload) if payloads else 0
                    if size > 8 << 20 or len(rows) >= 10_000:
                        yield made(rows)
                        rows, size = [], 0
                yield made(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
    return files.mapInArrow(unpack, schema)
