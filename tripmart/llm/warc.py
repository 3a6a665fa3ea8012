"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record with the
columns of ``RECORD``; ``df.write.format("warc").mode("append").save(folder)``
stores such rows.  Call ``register(spark)`` first.

Reading plans one partition per file.  Conditions ``=`` and ``IN`` on header
columns are pushed down: headers are parsed first, and the payload of a record
that fails them is passed over without being read.  So are all payloads if the
schema given to ``spark.read.schema(...)`` has no ``payload``.

With ``option("verify", "true")``, or if payloads are returned, the payload of
every selected response is read and its length and digest are compared with the
headers.  A difference is an error, so damage doesn't go unseen.

Each record is compressed on its own.  The length of the compressed record
stands in its gzip header (the field ``sl``), so a reader inflates the WARC
header alone and jumps to the next record.  Plain files, and compressed ones of
other writers, can be read as well.

Writing starts a new file whenever ``FILE_BYTES`` are reached, which bounds
what one reading task gets.  Files appear under their names when the whole job
has succeeded.  A null payload is stored as an empty one; a null URL or
reference has no header line and is read as null.  Repeated record ids are kept.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import urllib.parse
import uuid
import zlib
from dataclasses import dataclass
from typing import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

FILE_BYTES = 128 << 20
RECORD = (
    "record_type string, record_id string, target_uri string, date string, "
    "payload_digest string, payload_length long, refers_to string, payload binary"
)
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
READ_BYTES = 64 << 10
COMPRESSION = 3
# A gzip header with an extra field: magic number, method and flags, time, 2 unused bytes, size of the extra
# field, its name and size, and the record's compressed and plain length.
MEMBER = struct.Struct("<4sIBBH2sHII")


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(row: dict, date: str) -> bytes:
    """A record's bytes.  A revisit has the HTTP header of the payload but not the payload."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    values = {
        "record_type": row["record_type"],
        "record_id": row["record_id"],
        "date": row.get("date") or date,
        "target_uri": row.get("target_uri"),
        "payload_digest": payload_digest(payload),
        "refers_to": row.get("refers_to"),
    }
    # Characters that would break a header line are percent-encoded.
    lines = ["WARC/1.1"] + [
        f"{HEADERS[k]}: {urllib.parse.quote(v, safe=QUOTED_AS_IS)}" for k, v in values.items() if v is not None
    ]
    if revisit:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    body = http if revisit else http + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def compressed(record: bytes) -> bytes:
    """A record as a gzip member that tells its own length."""
    deflate = zlib.compressobj(COMPRESSION, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    plain = len(record) % 2**32
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, MEMBER.size + len(body) + 8, plain)
    return head + body + struct.pack("<II", zlib.crc32(record), plain)


class Member(io.RawIOBase):
    """The plain bytes of one gzip member of a file, inflated as they are read."""

    def __init__(self, file):
        self.file, self.start = file, file.tell()
        head = file.read(MEMBER.size)
        known = len(head) == MEMBER.size and MEMBER.unpack(head)[5] == b"sl" and head[3] == 4
        self.end = self.start + MEMBER.unpack(head)[7] if known else None
        self.inflate = zlib.decompressobj(zlib.MAX_WBITS + 16)
        self.waiting, self.given = head, 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.given

    def readinto(self, buffer) -> int:
        while not self.inflate.eof:
            if not self.waiting and not (chunk := self.file.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            data = self.inflate.decompress(self.waiting or chunk, len(buffer))
            self.waiting = self.inflate.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                self.given += len(data)
                return len(data)
        return 0

    def leave(self) -> None:
        """Move the file to the next member."""
        if self.end is None:
            while self.read(READ_BYTES):
                pass
            self.end = self.file.tell() - len(self.inflate.unused_data)
        self.file.seek(self.end)


QUOTED_AS_IS = "".join(map(chr, range(0x21, 0x7F)))


def read_header(file) -> dict[str, str] | None:
    """Header fields up to the empty line, names in lower case; None at the end of the file."""
    first = file.readline()
    if not first:
        return None
    fields = {"": first.decode("utf-8", "replace").strip()}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_record(file, wanted: dict[str, set], payloads: bool) -> tuple[dict | None, int]:
    """The record at the file's position, None if a header column lacks the ``wanted`` values, and where its body ends.

    ``payloads``: whether to read the payload and compare it with the headers.
    """
    fields = read_header(file)
    end = file.tell() + int(fields["content-length"])
    row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    if not all(row[column] in values for column, values in wanted.items()):
        return None, end
    http = read_header(file) if fields.get("content-type", "").startswith("application/http") else {}
    left = end - file.tell()
    row["payload_length"], row["payload"] = int((http or {}).get("content-length", left)), None
    if payloads and row["record_type"] != "revisit":
        row["payload"] = payload = file.read(left)
        if len(payload) != row["payload_length"] or row["payload_digest"] not in (None, payload_digest(payload)):
            raise ValueError(f"payload of {row['record_id']} differs from its header")
    return row, end


def read_records(file, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """Records of an open archive, compressed or not, whose header columns have the ``wanted`` values."""
    while magic := file.peek(2)[:2]:
        if magic == b"\x1f\x8b":
            member = Member(file)
            with io.BufferedReader(member, READ_BYTES) as record:
                row, _ = read_record(record, wanted, payloads)
                if payloads and row:
                    record.read()  # to the end, where gzip has its own checksum
                member.leave()
        else:
            row, end = read_record(file, wanted, payloads)
            file.seek(end + 4)
        if row:
            yield row


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str], schema: pa.Schema, verify: bool):
        self.folder, self.columns, self.schema = folder, columns, schema
        self.payloads = verify or "payload" in columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self):
        files, root = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(root))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, ArchiveFile):
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        with io.BufferedReader(files.open_input_file(partition.path), READ_BYTES) as file:
            for row in read_records(file, self.wanted, self.payloads):
                rows.append({c: row[c] for c in self.columns})
                size += 500 + len(rows[-1].get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


@dataclass
class Drafts(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files, which get their names when all tasks are done."""

    def __init__(self, folder: str):
        self.folder = folder
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Drafts:
        files, root = fs.FileSystem.from_uri(self.folder)
        files.create_dir(root, recursive=True)
        paths: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or size >= FILE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{root}/.{uuid.uuid4().hex}.draft")
                    out, size = files.open_output_stream(paths[-1], buffer_size=1 << 20), 0
                size += out.write(compressed(format_record(batch.slice(i, 1).to_pylist()[0], self.date)))
        if out:
            out.close()
        return Drafts(paths)

    def commit(self, messages) -> None:
        files, _ = fs.FileSystem.from_uri(self.folder)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            files.move(path, f"{folder}/{name.strip('.').removesuffix('.draft')}.warc.gz")

    def abort(self, messages) -> None:
        files, _ = fs.FileSystem.from_uri(self.folder)
        for path in (p for m in messages if m for p in m.paths):
            files.delete_file(path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        verify = self.options.get("verify", "false").lower() == "true"
        return WarcReader(self.options["path"], schema.names, to_arrow_schema(schema), verify)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are added to a folder; use mode('append') and a new folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: of rows with equal payloads, the smallest key; null for that row itself.

    Payloads under ``min_bytes`` bytes refer to nothing.  Digests are counted
    before they are joined, so only repeated ones take part in the join, and
    Spark can split those of a very frequent payload.
    """
    digest = F.sha1(F.col(payload))
    same = pages.where(F.octet_length(payload) >= min_bytes).groupBy(digest.alias("_digest"))
    firsts = same.agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    joined = pages.drop("refers_to").withColumn("_digest", digest).join(firsts, "_digest", "left")
    later = (F.col("_first") < F.col(key)) & (F.octet_length(payload) >= min_bytes)
    return joined.withColumn("refers_to", F.when(later, F.col("_first"))).drop("_digest", "_first")


def records_of_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """WARC rows of web pages: repeated payloads are revisits of the page with the smallest key."""
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).cast("binary").alias("payload")
    )
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    return with_revisits(rows, "key", "payload").select(
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        name("key").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to"),
        "payload",
    )
