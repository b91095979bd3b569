"""Web archives: a writer of compressed WARC records and a reader that salvages.

The writer makes every record a gzip member of its own; the reader also
takes members of many records, and plain files. Where a record fails its
checks (of the header, the length or the payload's digest) the reader goes
on from the next version line. Where compressed data fails, it keeps the
records before the fault and goes on from the next start of a member. What
was passed over is logged as a gap. One broken record so costs only itself,
and a fault in compressed data what its member holds from there on.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared import SharedFile, new_folder, open_file, stored, with_package

VERSION = b"WARC/1.1"
#: What a revisit of an equal payload names as its profile.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = b"\x1f\x8b\x08"
#: An archive is closed, and another begun, when it reaches this size.
ARCHIVE_BYTES = 256 << 20
#: Payloads of at least so many bytes are stored once.
REVISIT_FROM = 100
_CHUNK = 1 << 16


class BadRecord(ValueError):
    """A record fails a check."""


class Unfinished(BadRecord):
    """The data ends before the record does, which says to end at ``stop`` if that is known."""

    def __init__(self, reason: str, stop: int = 0):
        super().__init__(reason)
        self.stop = stop


@dataclass
class Record:
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    """A record as bytes; the header values must not hold line ends."""
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record that begins at place ``at`` and the place where it ends, after all checks."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at):
        raise BadRecord("no record header")
    if end < 0:
        raise Unfinished("no record header")
    headers = {}
    for line in data[at:end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise BadRecord("a header line without a colon")
        headers[name.decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise BadRecord("no content length")
    block = data[end + 4:end + 4 + int(length)]
    stop = end + 4 + int(length) + 4
    if stop > len(data):
        raise Unfinished("the block is not as long as it says", stop)
    if data[stop - 4:stop] != b"\r\n\r\n":
        raise BadRecord("the block is not as long as it says")
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest != block_digest(block):
        raise BadRecord("the block's digest differs")
    return Record(headers, block), stop


def block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


class _Window:
    """A file seen through a buffer that grows only as far as a record needs."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.data, self.at, self.ended = file, b"", 0, False
        self.size = file.seek(0, 2)
        file.seek(0)

    def more(self) -> bool:
        chunk = self._file.read(max(_CHUNK, len(self.data)))
        self.data += chunk
        self.ended = not chunk
        return bool(chunk)

    def skip(self, n: int) -> None:
        """Goes on; what a long or wrong record has read far ahead is let go and read again when due."""
        self.at += n
        if len(self.data) - n > 4 * _CHUNK:
            self.data = self.data[n:n + _CHUNK]
            self._file.seek(self.at + len(self.data))
        else:
            self.data = self.data[n:]


def _member(window: _Window) -> tuple[bytes, int, str]:
    """The first member's content, its compressed size, and what is wrong with it.

    Of a broken member the content is what comes before the fault, and the
    size is 0, for its end is not known.
    """
    unzip, parts, fed = zlib.decompressobj(wbits=31), [], 0
    while not unzip.eof:
        if fed == len(window.data) and not window.more():
            return b"".join(parts), 0, "the member has no end"
        part, before = window.data[fed:fed + _CHUNK], unzip.copy()
        try:
            parts.append(unzip.decompress(part))
        except zlib.error as e:
            # Byte by byte, all that comes before the fault is had.
            try:
                for i in range(len(part)):
                    parts.append(before.decompress(part[i:i + 1]))
            except zlib.error:
                pass
            return b"".join(parts), 0, str(e)
        fed += len(part)
    return b"".join(parts), fed - len(unzip.unused_data), ""


def _records(content: bytes, fault: str) -> tuple[list[Record], str]:
    """The good records of a member's content, and the first fault of the member or a record."""
    # Where only the checksum at the end is wrong, any record may be the changed one, unless its digest speaks for it.
    doubtful = fault.endswith(("incorrect data check", "incorrect length check"))
    records, at = [], 0
    while 0 <= at < len(content):
        try:
            record, at = parse_record(content, at)
            if not doubtful or record.headers.get("warc-block-digest", "").startswith("sha1:"):
                records.append(record)
        except BadRecord as e:
            fault = fault or str(e)
            at = content.find(b"\nWARC/1.", at) + 1 or -1
    return records, fault


def _plain(window: _Window) -> tuple[Record, int]:
    while True:
        try:
            return parse_record(window.data)
        except Unfinished as e:
            if window.at + e.stop > window.size or not window.more():
                raise


def _next_start(window: _Window) -> int:
    """Where, behind the first byte, a member or version line may begin next."""
    searched = 1
    while True:
        found = [i for mark in (MEMBER, b"WARC/1.") if (i := window.data.find(mark, searched)) >= 0]
        if found:
            return min(found)
        searched = max(1, len(window.data) - 6)
        if not window.more():
            return len(window.data)


def read_records(file: pa.NativeFile) -> Iterator[tuple[int, int, Record | None, str]]:
    """``start, end, record, reason`` of every record and gap of an archive.

    For a gap the record is None, and the reason is that of its first byte.
    Records of one member share its place, also with the gap if it has one.
    """
    window, gap, why = _Window(file), None, ""
    while window.data or window.more():
        start = window.at
        if len(window.data) < 8:
            window.more()
        if window.data.startswith(MEMBER):
            content, size, fault = _member(window)
            records, fault = _records(content, fault)
        else:
            try:
                record, size = _plain(window)
                records, fault = [record], ""
            except BadRecord as e:
                records, size, fault = [], 0, str(e)
        if fault and gap is None:
            gap, why = start, fault
        elif gap is not None and not fault:
            yield gap, start, None, why
            gap = None
        window.skip(size or _next_start(window))
        for record in records:
            yield start, window.at, record, ""
    if gap is not None:
        yield gap, window.at, None, why


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` for ``page_id, url, html``.

    Of equal payloads of REVISIT_FROM bytes or more, the smallest page_id is
    a response and the others refer to it. NULL html is an empty payload;
    rows equal in page_id and payload are copies of one capture.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    slim = full.where(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only payloads that occur again are here; most pages find none.
    joined = full.join(slim.select("digest", "first"), "digest", "left")
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(captures: DataFrame) -> DataFrame:
    """Writes a record for each row of ``with_revisits``; returns ``folder, name`` of the archives.

    All records are dated with the time of the call.
    """
    folder = new_folder(with_package(captures.sparkSession), "archives")
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                page, url, payload, digest, refers_to = (value.as_py() for value in row)
                if out and out.bytes >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"folder": [folder], "name": [out.name]})
                    out = None
                out = out or SharedFile(folder, ".warc.gz")
                block = b"" if refers_to is not None else payload
                headers = {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Date": date,
                    "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
                    "WARC-Target-URI": " ".join((url or "").split()),
                    "WARC-Block-Digest": block_digest(block),
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "WARC-Payload-Length": str(len(payload))}
                if refers_to is not None:
                    headers["WARC-Profile"] = SAME_PAYLOAD
                    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
                zipped = zlib.compressobj(1, wbits=31)
                out.write(zipped.compress(build_record(headers, block)) + zipped.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"folder": [folder], "name": [out.name]})

    return stored(captures.select("page_id", "url", "payload", "digest", "refers_to")
                  .mapInArrow(write, "folder string, name string"), "archive-list")


_READ = ("archive string, start long, end long, gap string, record_type string, record_id string, url string, "
         "refers_to string, payload_digest string, payload_bytes long, payload binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of the listed archives, and one for each gap.

    For a gap, ``gap`` says why its first byte was refused and only the
    archive, start and end are set besides.
    """
    with_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                            for n, t in (column.split() for column in _READ.split(", "))])
        for batch in batches:
            for archive in batch.to_pylist():
                rows, held = [], 0
                with open_file(archive["folder"], archive["name"]) as f:
                    for start, end, record, why in read_records(f):
                        row = {"archive": archive["name"], "start": start, "end": end}
                        if record is None:
                            row["gap"] = why
                        else:
                            get = record.headers.get
                            row |= {
                                "record_type": get("warc-type"), "record_id": get("warc-record-id"),
                                "url": get("warc-target-uri"), "refers_to": get("warc-refers-to"),
                                "payload_digest": get("warc-payload-digest"), "payload": record.block,
                                "payload_bytes": int(get("warc-payload-length", len(record.block)))}
                            held += len(record.block)
                        rows.append(row)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # A task for each archive: the list is short, but what it names is large.
    return archives.repartitionByRange(max(1, archives.count()), "name").mapInArrow(read, _READ)
