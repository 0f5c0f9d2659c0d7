"""Web archives (WARC 1.1): pages written as records, and records read as a table of chunks.

No step holds a whole payload.  Writing cuts a page into segments, which the
format provides for (a ``response`` and its ``continuation`` records).  Reading
unpacks an archive piece by piece into rows of record identifier, chunk number
and bytes; each row carries the length and SHA-1 digest of the payload so far,
so the last row of a record describes it whole.

Spark writes and reads the files, so archives can be in any store it reaches.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored
from cartwheel.session import scratch_path

#: Characters of a written segment and bytes of a chunk row, at most.
SEGMENT_CHARS = 1 << 19
CHUNK_BYTES = 1 << 20
#: Payloads from this size on are stored once.
REVISIT_BYTES = 1_000
BROADCAST_ROWS = 500_000

_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column | str) -> Column:
    value = F.lit(value) if isinstance(value, str) else value
    # no line for a NULL value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _record_id(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of rows with the same payload of ``REVISIT_BYTES`` or more, the one with the
    largest id is written in full; the others become ``revisit`` records that
    refer to it.  NULL html is an empty payload, a NULL id an empty record name.
    ``date`` is the time of capture, which the table does not hold.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"bytes": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    same = stored(rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest", "bytes")
                  .agg(F.count("*").alias("n"), F.max("page_id").alias("latest")).where("n > 1").drop("n"),
                  "warc-copies")
    few = same.count() <= BROADCAST_ROWS
    rows = rows.join(F.broadcast(same) if few else same, ["digest", "bytes"], "left")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))

    count = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("html") / SEGMENT_CHARS))).cast("int")
    parts = (rows.withColumn("revisit", revisit).withColumn("count", count)
             .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("count")))))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END * 2))
    body = F.when(F.col("revisit"), F.lit("")).when(F.col("count") == 1, F.col("html")).otherwise(
        F.substr("html", (F.col("k") - 1) * SEGMENT_CHARS + 1, F.lit(SEGMENT_CHARS)))
    block = F.when(F.col("k") == 1, F.concat(http, body)).otherwise(body)
    first, split = F.col("k") == 1, F.col("count") > 1
    name = F.when(first, _record_id("page_id")).otherwise(
        F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":"), F.col("k").cast("string"), F.lit(">")))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").when(first, "response").otherwise("continuation")),
        _header("WARC-Record-ID", F.coalesce(name, F.lit("<urn:page:>"))),
        _header("WARC-Date", date), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Profile", F.when(F.col("revisit"), _REVISIT)),
        _header("WARC-Refers-To", F.when(F.col("revisit"), _record_id("latest"))),
        _header("WARC-Segment-Number", F.when(split, F.col("k").cast("string"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, _record_id("page_id"))),
        _header("Content-Type", F.when(first, "application/http;msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_END), F.col("block"), F.lit(_END))
    # the writer ends each row with the second of the two line ends that close a record
    parts.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END).option(
        "compression", "gzip").text(path)


class _Archive:
    """An archive file unpacked as it is read."""

    def __init__(self, data: bytes) -> None:
        self.packed, self.ready = data, bytearray()
        self.reader = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else None

    def more(self) -> bool:
        """Unpack some bytes; False at the end."""
        if self.reader is None:
            part, self.packed = self.packed[:CHUNK_BYTES], self.packed[CHUNK_BYTES:]
            self.ready += part
            return bool(part)
        while self.packed:
            part = self.reader.decompress(self.packed, CHUNK_BYTES)
            self.packed = self.reader.unconsumed_tail
            if self.reader.eof:  # each record may be packed by itself
                self.packed, self.reader = self.reader.unused_data, zlib.decompressobj(31)
            if part:
                self.ready += part
                return True
        return False

    def until(self, end: bytes) -> bytes | None:
        """Bytes up to ``end``, which is taken too; None if it does not come."""
        start = 0
        while (at := self.ready.find(end, start)) < 0:
            start = max(0, len(self.ready) - len(end) + 1)
            if not self.more():
                return None
        found = bytes(self.ready[:at])
        del self.ready[:at + len(end)]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("the archive ends within a record")
            part = bytes(self.ready[:min(size, CHUNK_BYTES)])
            del self.ready[:len(part)]
            size -= len(part)
            yield part


def read_chunks(data: bytes) -> Iterator[tuple]:
    """``(record_id, chunk, type, refers_to, data, length, digest, open)`` for each chunk of an archive.

    ``open`` tells that the record goes on: in a further chunk or a continuation.
    """
    archive, waiting = _Archive(data), None
    sha, length, chunk = hashlib.sha1(), 0, 0
    while (head := archive.until(b"\r\n\r\n")) is not None:
        lines = head.decode("utf-8", "replace").lstrip("\r\n").split(_END)
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        kind, size = fields["warc-type"], int(fields["content-length"])
        if kind != "continuation":
            if waiting:
                yield *waiting, False
            waiting, sha, length, chunk = None, hashlib.sha1(), 0, 0
            name, refers = fields["warc-record-id"], fields.get("warc-refers-to")
            opened = kind
            if fields.get("content-type", "").startswith("application/http"):
                http = archive.until(b"\r\n\r\n") or b""
                size -= len(http) + 4
            if kind == "revisit":
                # the payload lies elsewhere; the headers describe it
                length = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
                waiting = (name, 0, kind, refers, b"", length, fields["warc-payload-digest"].removeprefix("sha1:"))
                size = -1
        for part in archive.take(size) if size > 0 else [b""] * (size == 0):
            if waiting:
                yield *waiting, True
            sha.update(part)
            length += len(part)
            waiting = (name, chunk, opened, refers, part, length, sha.hexdigest())
            chunk += 1
        for _ in archive.take(4):
            pass
    if waiting:
        yield *waiting, False


_CHUNKS = ("record_id string, chunk int, type string, refers_to string, data binary, length long, digest string, "
           "open boolean")


def chunk_table(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All archives below ``path`` as chunk rows; without ``payloads`` the ``data`` column is NULL.

    The row of a record that is not ``open`` is its last: ``length`` and
    ``digest`` are those of the whole payload.
    """
    names = [field.split()[0] for field in _CHUNKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("type", pa.string()),
                            ("refers_to", pa.string()), ("data", pa.binary()), ("length", pa.int64()),
                            ("digest", pa.string()), ("open", pa.bool_())])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in read_chunks(content.as_py()):
                    rows.append(row if payloads else (*row[:4], None, *row[5:]))
                    size += len(row[4]) if payloads else 64
                    if size >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content").mapInArrow(run, _CHUNKS))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, read them back, and describe each record.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``; a
    ``revisit`` has the length and digest of the payload that it refers to.
    Repeated rows are records of their own.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "warc")
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType

    def page(column: str) -> Column:
        return F.nullif(F.regexp_extract(column, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)

    return chunk_table(spark, path, payloads=False).where("not open").select(
        page("record_id").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
