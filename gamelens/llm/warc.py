"""Web archives: pages written as WARC records and read back with salvage.

Writing is a plain Spark text write of one record per row, so archives land on
any file system that Spark can write. Reading parses whole archive files,
plain or with one gzip member per record. Where a record fails its checks
(version line, header, length, record end, payload digest), the reader searches
for the next version line or gzip member that starts a valid record, goes on
from there, and reports the skipped bytes as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once
from gamelens.sources.workspace import run_folder

VERSION = b"WARC/1.1\r\n"
LEAST_REVISIT_BYTES = 100
# Largest page in bytes and records per archive file: no file grows beyond some 256 MB, or one page.
FILE_SHAPES = ((1 << 16, 4000), (1 << 22, 64), (1 << 40, 1))
UNPACK_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = """archive string, start bigint, length bigint, record_type string, record_id string,
target_uri string, refers_to string, payload binary, payload_bytes bigint, payload_digest string, gap string"""


def header(name: str, value: Column) -> Column:
    """One header line; line ends inside a value would break the record."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))


def first_copies(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` for pages that repeat an earlier page's payload."""
    large = (pages.where((F.octet_length("html") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
             .select("page_id", F.unhex(F.sha2(F.col("html").cast("binary"), 256)).alias("digest")))
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (large.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``).

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one
    with the smallest id becomes a response and the others revisit records
    without payload. Null html is an empty payload, a null url becomes a name
    made of the id, and rows with a null id are responses without a number.
    Rows that repeat an id give one record each. Other columns are not read.
    """
    source = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.coalesce(F.col("html"), F.lit("")).alias("html"))
    revisits = write_once(first_copies(source), "revisits")
    rows = source.join(revisits, "page_id", "left")
    name = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(VERSION.decode()),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", name(F.col("page_id"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.coalesce(F.col("url"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("html").cast("binary"), 256))),
        F.when(revisit, F.concat(header("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 header("WARC-Refers-To", name(F.col("refers_to"))),
                                 header("Payload-Length", F.octet_length("html").cast("string"))))
        .otherwise(F.lit("")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n"))
    smallest = 0
    for largest, records in FILE_SHAPES:
        alike = rows.where(F.octet_length("html").between(smallest, largest - 1))
        # Each row ends with one more line end: the blank line that closes a record.
        (alike.select(record.alias("value")).write
         .option("lineSep", "\r\n").option("maxRecordsPerFile", records).text(f"{folder}/pages-below-{largest}"))
        smallest = largest


@dataclass(frozen=True)
class Record:
    """A parsed record and where it ends in the data it was read from."""
    headers: dict[str, str]
    payload: bytes
    end: int

    @property
    def is_revisit(self) -> bool:
        return self.headers["warc-type"] == "revisit"


class BadRecord(ValueError):
    """The bytes at a position are not a complete and unchanged record."""


HEADER_LINE = re.compile(r"([!-9;-~]+):[ \t]*(.*)")


def parse_record(data: bytes, at: int) -> Record:
    """The record that starts at ``at``, if it passes all checks."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]):
        raise BadRecord("no version line")
    split = data.find(b"\r\n\r\n", at)
    if split < 0:
        raise BadRecord("header without end")
    headers = {}
    for line in data[at + 10:split].decode("utf-8", "replace").split("\r\n"):
        if not (found := HEADER_LINE.fullmatch(line)):
            raise BadRecord("malformed header line")
        headers[found[1].lower()] = found[2]
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or "warc-type" not in headers:
        raise BadRecord("no type or length")
    begin, end = split + 4, split + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise BadRecord("wrong length")
    body = data[begin:end]
    if headers.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    method, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if method == "sha256" and headers["warc-type"] != "revisit" and hashlib.sha256(body).hexdigest() != digest.lower():
        raise BadRecord("wrong payload digest")
    return Record(headers, body, end + 4)


def parse_member(data: bytes, at: int) -> Record:
    """The record in the gzip member that starts at ``at``."""
    unpack, view, text = zlib.decompressobj(wbits=31), memoryview(data), bytearray()
    try:
        while not unpack.eof and at < len(data):
            text += unpack.decompress(view[at:at + UNPACK_BYTES])
            at = min(at + UNPACK_BYTES, len(data))
    except zlib.error as error:
        raise BadRecord("damaged gzip member") from error
    record = parse_record(bytes(text), 0)
    if not unpack.eof or record.end != len(text):
        raise BadRecord("incomplete gzip member")
    return Record(record.headers, record.payload, at - len(unpack.unused_data))


def read_records(data: bytes) -> Iterator[tuple[int, Record | str, int]]:
    """``start, record or the reason of a gap, end`` over a whole archive."""
    at, gap, reason = 0, None, ""
    # The next place of each mark, searched for again only once it has been passed.
    ahead = {b"WARC/1.": -1, b"\x1f\x8b\x08": -1}
    while at < len(data):
        try:
            record = (parse_member if data[at:at + 2] == b"\x1f\x8b" else parse_record)(data, at)
        except BadRecord as error:
            if gap is None:
                gap, reason = at, str(error)
            for mark, place in ahead.items():
                if place <= at:
                    found = data.find(mark, at + 1)
                    ahead[mark] = len(data) if found < 0 else found
            at = min(ahead.values())
            continue
        if gap is not None:
            yield gap, reason, at
            gap = None
        yield at, record, record.end
        at = record.end
    if gap is not None:
        yield gap, reason, len(data)


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of archive files given as ``path, content``.

    A gap has its reason in ``gap`` and nulls for the record's columns; for a
    record ``gap`` is null. A revisit has no payload, but the length and digest
    that its header states. Files without a record give one gap, empty files
    nothing.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                            ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("gap", pa.string())])
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for start, record, end in read_records(content.as_py() or b""):
                    row = {"archive": path.as_py(), "start": start, "length": end - start}
                    if isinstance(record, str):
                        row["gap"] = record
                    else:
                        row |= describe(record)
                        size += len(record.payload)
                    rows.append(row)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def describe(record: Record) -> dict:
    """The columns of one record."""
    headers, revisit = record.headers, record.is_revisit
    stated = headers.get("payload-length", "")
    return {"record_type": headers["warc-type"], "record_id": headers.get("warc-record-id"),
            "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
            "payload": None if revisit else record.payload,
            "payload_bytes": (int(stated) if stated.isdigit() else None) if revisit else len(record.payload),
            "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2] if revisit
            else hashlib.sha256(record.payload).hexdigest()}


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read them back."""
    folder = run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    files = (pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/*"))
    return read_archives(files)
