"""WARC archives as a Spark data source, and archiving of pages with repeated payloads stored once.

``read_records`` reads archives; ``register`` makes format ``warc`` available for writing.  Archives are read and written through Arrow's file
systems (local, HDFS, S3, GCS), one gzip member for each record.  Members written here tell their
length, so a reader jumps from record to record and inflates no payload that it does not want.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Columns of a record.  payload_length and payload_digest describe the full payload, which a
#: revisit record leaves out.
SCHEMA = (
    "record_id string, record_type string, target_uri string, record_date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: The header behind each column that filters can use before a payload is looked at.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_archives"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def encode_record(row: dict) -> bytes:
    """One WARC record holding an HTTP response; a revisit keeps the HTTP headers only."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    length = len(payload) if row.get("payload_length") is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        if row.get(column) is not None:
            lines.append(f"{name}: {_UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', row[column])}")
    if revisit:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


#: Start of a gzip member: magic and flags, length of the extra field, then in it the subfield "sl"
#: of 8 bytes with the member's compressed length and its length when inflated.
_MEMBER = struct.Struct("<4s6sH2sHII")
_MAGIC, _SKIP_LENGTHS = b"\x1f\x8b\x08\x04", b"sl"


def compress_record(record: bytes) -> bytes:
    """A gzip member that tells its own length."""
    deflate = zlib.compressobj(4, wbits=-zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    length = _MEMBER.size + len(body) + 8
    start = _MEMBER.pack(_MAGIC, b"\0\0\0\0\0\xff", 12, _SKIP_LENGTHS, 8, length, len(record))
    return start + body + struct.pack("<II", zlib.crc32(record), len(record))


def member_length(start: bytes) -> int | None:
    """The compressed length that the start of a gzip member tells, if it does."""
    if len(start) < _MEMBER.size:
        return None
    magic, _, _, name, _, length, _ = _MEMBER.unpack(start)
    return length if (magic, name) == (_MAGIC, _SKIP_LENGTHS) else None


class Member(io.RawIOBase):
    """The gzip member at a file's position, inflated no further than it is read."""

    def __init__(self, file) -> None:
        self.file, self.inflater, self.position = file, zlib.decompressobj(zlib.MAX_WBITS | 16), 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def readinto(self, out) -> int:
        while not self.inflater.eof:
            data = self.inflater.unconsumed_tail or self.file.read(1 << 16)
            if not data:
                raise EOFError("archive ends within a record")
            if inflated := self.inflater.decompress(data, len(out)):
                out[: len(inflated)] = inflated
                self.position += len(inflated)
                return len(inflated)
        return 0


def read_headers(stream) -> dict[str, str] | None:
    """Header lines up to the empty one, by lower-case name; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _value(headers: dict[str, str], column: str) -> str | None:
    return headers.get(HEADERS[column].lower())


@dataclass
class ArchiveFiles(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads the columns asked for; payloads are decoded only for records that pass all filters."""

    def __init__(self, path: str, schema: StructType, split_bytes: int) -> None:
        self.path, self.columns, self.split_bytes = path, schema.names, split_bytes
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, EqualTo | In | StringStartsWith):
                value = set(test.value) if isinstance(test, In) else test.value
                self.tests.append((column, type(test).__name__, value))
            else:
                yield test

    def partitions(self) -> list[ArchiveFiles]:
        """Archives in groups of about ``split_bytes``; a folder written here lists its own."""
        store, folder = open_folder(self.path)
        info = store.get_file_info(folder)
        if info.type == fs.FileType.File:
            return [ArchiveFiles([folder])]
        files = {x.path: x.size for x in store.get_file_info(fs.FileSelector(folder, recursive=True)) if x.type == fs.FileType.File}
        listed = f"{folder}/{MANIFEST}"
        if listed in files:
            with store.open_input_stream(listed) as lines:
                names = {f"{folder}/{x}" for x in lines.read().decode().splitlines()}
            files = {p: size for p, size in files.items() if p in names}
        groups, room = [], 0
        for path in sorted(p for p in files if p.endswith((".warc", ".warc.gz"))):
            if room < files[path] or not groups:
                groups.append(ArchiveFiles([]))
                room = self.split_bytes
            groups[-1].paths.append(path)
            room -= files[path]
        return groups or [ArchiveFiles([])]

    def _passes(self, headers: dict[str, str]) -> bool:
        for column, kind, wanted in self.tests:
            have = _value(headers, column)
            if have is None or not (
                have == wanted if kind == "EqualTo" else have in wanted if kind == "In" else have.startswith(wanted)
            ):
                return False
        return True

    def _records(self, stream, alone: bool = False) -> Iterator[dict]:
        """Wanted records of a stream; when it holds one ``alone``, what is not wanted is left unread."""
        inner = "payload" in self.columns or "payload_length" in self.columns
        while (headers := read_headers(stream)) is not None:
            left = int(headers.get("content-length", 0))
            if self._passes(headers):
                row = {c: _value(headers, c) for c in self.columns if c in HEADERS}
                if inner and headers.get("content-type", "").startswith("application/http"):
                    start = stream.tell()
                    http = read_headers(stream) or {}
                    left -= stream.tell() - start
                    row["payload_length"] = int(http.get("content-length", left))
                elif inner:
                    row["payload_length"] = left
                if "payload" in self.columns and headers.get("warc-type") != "revisit":
                    row["payload"], left = stream.read(left), 0
                yield row
            if alone and left:
                return
            if left:
                stream.seek(left, io.SEEK_CUR)

    def _archive(self, file, compressed: bool) -> Iterator[dict]:
        if not compressed:
            yield from self._records(file)
            return
        start = 0
        while (length := member_length(file.read(_MEMBER.size))) is not None:
            file.seek(start)
            yield from self._records(io.BufferedReader(Member(file), 1024), alone=True)
            start += length
            file.seek(start)
        file.seek(start)
        with gzip.GzipFile(fileobj=file) as rest:  # members from elsewhere do not tell their length
            yield from self._records(rest)

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(self.path)
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                for row in self._archive(file, path.endswith(".gz")):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    """Archives that a successful task wrote."""

    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Writes each partition to archives of its own.

    Only archives of successful tasks enter the folder's manifest, so what a lost or repeated task
    left behind is never read.
    """

    def __init__(self, path: str, archive_bytes: int) -> None:
        self.path, self.archive_bytes = path, archive_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        done, out, size = Written(), None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or size > self.archive_bytes:
                    if out is not None:
                        out.close()
                    done.names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{done.names[-1]}", compression=None), 0
                row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                size += out.write(compress_record(encode_record(row))) or 0
        if out is not None:
            out.close()
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        names = sorted(name for message in messages if message for name in message.names)
        if store.get_file_info(f"{folder}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{folder}/{MANIFEST}") as old:
                names = old.read().decode().splitlines() + names
        with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write("\n".join(names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: archives outside the manifest don't count."""


class WarcDataSource(DataSource):
    """Format ``warc``.  Options: path, splitBytes (reading), archiveBytes (writing)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("splitBytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder or use mode('append')")
        return WarcWriter(self.options["path"], int(self.options.get("archiveBytes", 1 << 30)))


def register(spark: SparkSession) -> None:
    """Make format ``warc`` and its filters available in a session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(spark: SparkSession, path: str, condition: Column | None = None, schema: str = SCHEMA) -> DataFrame:
    """The columns ``schema`` of the records in an archive or folder that meet ``condition``.

    Header columns compared with constants in ``condition`` are tested before a payload is looked at.
    Spark keeps the filters that it last handed to a loaded table for all its other uses, which would
    then lack rows.  So each call loads anew, and filters put on its result later stay above the scan.
    """
    register(spark)
    records = spark.read.format("warc").schema(schema).load(path)
    wanted = records if condition is None else records.where(condition)
    return wanted.select(F.inline(F.array(F.struct("*"))))  # no filter moves below a generator


def page_records(pages: DataFrame, min_shared_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records of pages (page_id, url, html), in the columns of SCHEMA.

    Of the pages with equal payloads of ``min_shared_bytes`` or more, the one with the largest
    page_id is the response and the others revisit it.  A row that repeats the response's page_id
    is a response too.  A null html is an empty payload.  Pages without page_id have no record id;
    they revisit a page that has one.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "payload_length": F.length("payload").cast("long")}
    )
    originals = (
        rows.where(F.col("payload_length") >= min_shared_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").select("digest", "original")
    )
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    urn = "<urn:page:%d>"
    return rows.join(originals, "digest", "left").select(
        F.when(F.col("page_id").isNotNull(), F.format_string(urn, "page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("record_date"),
        F.when(revisit, F.format_string(urn, "original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in a new folder and return what the archives say of each page.

    payload_bytes and payload_digest of responses are taken from the payload as read back.
    """
    spark = pages.sparkSession
    register(spark)
    page_records(pages).write.format("warc").mode("append").save(folder)

    def number(column: str):
        return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")

    return read_records(spark, folder).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
