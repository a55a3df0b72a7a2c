"""Web archives: converting legacy ARC files to WARC, and reading WARC files.

An ARC file starts with a block that names its version, which decides the
fields of every header line. Records follow each other by their declared
lengths. Each becomes a WARC record with an identifier, timestamp, type and
digests of its own; a payload that another record has too is stored once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.work import BROADCAST_ROWS, stored

#: Fields of a header line by ARC version; the URL comes first, the length last.
ARC_FIELDS = {1: 5, 2: 10}
#: Payloads of at least this many bytes are stored once.
LEAST_SHARED = 1000
#: Records of one WARC file, and bytes that a task hands to Spark at a time.
FILE_RECORDS, BATCH_BYTES = 10_000, 16 << 20

_INDEX = ("record_id string, record_type string, uri string, date string, http_head string, payload_bytes long, "
          "payload_digest string, refers_to string")


@dataclass(frozen=True)
class Capture:
    """One record of an ARC file."""

    uri: str
    address: str
    date: str
    mime: str
    block: bytes
    offset: int
    whole: bool

    @property
    def kind(self) -> str:
        """The WARC record type: ``warcinfo`` for the version block, ``response`` for HTTP, else ``resource``."""
        return "warcinfo" if self.uri.startswith("filedesc:") else "response" if self.block[:5] == b"HTTP/" else "resource"

    @property
    def timestamp(self) -> str:
        """The 12 or 14 digits of the date as ISO 8601."""
        d = self.date.ljust(14, "0")
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"

    def parts(self) -> tuple[bytes, bytes]:
        """The HTTP head with its empty line, and the payload."""
        if self.kind != "response":
            return b"", self.block
        end = re.search(rb"\r?\n\r?\n", self.block)
        return (self.block[:end.end()], self.block[end.end():]) if end else (self.block, b"")


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def arc_captures(data: bytes) -> Iterator[Capture]:
    """The records of an ARC file, the version block included.

    A line that isn't a header is skipped, up to the next one that is. A
    record whose declared length goes beyond the file is cut there.
    """
    version = re.match(rb"filedesc:[^\n]*\n(\d+) ", data)
    fields = ARC_FIELDS.get(int(version[1]) if version else 1, ARC_FIELDS[1])
    at = 0
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            return
        # The version block's own line has 5 fields in either version. A URL may contain spaces.
        line = data[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", (ARC_FIELDS[1] if at == 0 else fields) - 1)
        if len(line) < ARC_FIELDS[1] or not line[-1].isdecimal() or not re.fullmatch(r"\d{12}(\d\d)?", line[2]):
            at = end + 1
            continue
        stop = end + 1 + int(line[-1])
        yield Capture(*line[:4], data[end + 1:stop], at, stop <= len(data))
        at = stop


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _warc(capture: Capture, name: str) -> tuple[str, bytes, bytes, bytes]:
    """Identifier, header lines without type and length, HTTP head and payload of the WARC record."""
    head, payload = capture.parts()
    record = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{capture.offset}')}>"
    lines = [f"WARC-Record-ID: {record}", f"WARC-Date: {capture.timestamp}"]
    if capture.kind != "warcinfo":
        lines += [f"WARC-Target-URI: {capture.uri}", f"WARC-IP-Address: {capture.address}", f"WARC-Payload-Digest: {_digest(payload)}"]
    if not capture.whole:
        lines.append("WARC-Truncated: unspecified")
    lines.append("Content-Type: " + ("application/http; msgtype=response" if capture.kind == "response" else capture.mime))
    return record, "\r\n".join(lines).encode(), head, payload


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``BATCH_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield path.as_py(), _unpacked(content.as_py())


_INDEX_SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in _INDEX.split(", ")])
_RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("lines", pa.binary()), ("head", pa.binary()), ("payload", pa.binary())])


def _arc_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for path, data in _files(batches):
            for c in arc_captures(data):
                head, payload = c.parts()
                record = _warc(c, path)[0] if c.kind == "response" else None
                if record:
                    yield (record, c.kind, c.uri, c.timestamp, head.decode("latin-1"), len(payload), hashlib.sha1(payload).hexdigest(), None)
    yield from _batches(rows(), _INDEX_SCHEMA)


def _arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for path, data in _files(batches):
            for c in arc_captures(data):
                record, lines, head, payload = _warc(c, path)
                yield record, c.kind, lines, head, payload
    yield from _batches(rows(), _RECORD_SCHEMA)


def convert(spark: SparkSession, source: str, target: str, rank: Column | None = None) -> None:
    """Write the ARC files in the folder ``source`` as gzipped WARC files into the new folder ``target``.

    Of HTTP responses with equal payloads of at least ``LEAST_SHARED`` bytes,
    the one with the largest ``rank`` keeps the payload, by default the
    latest; the others become revisit records that refer to it. ``rank`` may
    use the columns ``uri, date, http_head``; ties go to the larger record
    identifier. A folder of empty files gives no records.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    index = stored(files.mapInArrow(_arc_index, _INDEX).withColumn("rank", F.col("date") if rank is None else rank))
    shared = index.filter(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("rank", "record_id", "uri", "date")).alias("kept")).filter("n > 1")
    revisits = stored(index.select("record_id", "payload_digest").join(stored(shared), "payload_digest").filter(
        "record_id != kept.record_id").select("record_id", F.col("kept.record_id").alias("first"), "kept.uri", "kept.date"))
    if revisits.count() <= BROADCAST_ROWS // 10:  # rows of some 200 bytes; with more, both sides are shuffled
        revisits = F.broadcast(revisits)
    again = F.col("first").isNotNull()
    text = lambda *parts: F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
    lines = F.when(again, text("WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                               "\r\nWARC-Refers-To: ", F.col("first"), "\r\nWARC-Refers-To-Target-URI: ", F.col("uri"),
                               "\r\nWARC-Refers-To-Date: ", F.col("date"))).otherwise(text("WARC-Type: ", F.col("kind")))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    records = files.mapInArrow(_arc_records, "record_id string, kind string, lines binary, head binary, payload binary").join(
        revisits, "record_id", "left")
    # Text files with the end of a WARC record as their line end hold the bytes as they are.
    records.select(F.concat(
        text("WARC/1.1\r\n", lines, "\r\n").cast("binary"), "lines",
        text("\r\nContent-Length: ", F.octet_length(block).cast("string"), "\r\n\r\n").cast("binary"), block,
    ).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(target)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record, by declared lengths."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
        stop = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:stop]
        at = stop


def _warc_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for _, data in _files(batches):
            for fields, block in warc_records(data):
                kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")
                head, payload = Capture("", "", "", "", block, 0, True).parts()
                if kind == "response" and _digest(payload) != digest:
                    raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
                yield (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"], head.decode("latin-1"),
                       None if kind == "revisit" else len(payload), base64.b32decode(digest[5:]).hex() or None, fields.get("warc-refers-to"))
    yield from _batches(rows(), _INDEX_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the WARC files in ``folder``, payloads checked against their digests.

    Columns: ``record_id, record_type, uri, date, http_head, payload_bytes``
    (NULL for a revisit), ``payload_digest`` (hexadecimal SHA-1) and
    ``refers_to`` (a record identifier, for a revisit).
    """
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_warc_index, _INDEX)
