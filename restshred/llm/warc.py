"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans partitions of whole archives of similar size. For each record its headers are read first. Filters on
header columns are pushed down and judged there, so the payload of an unwanted record is skipped, and so are all
payloads if the schema has no ``payload``. Archives compressed record by record are unpacked only as far as needed:
this writer notes each record's packed length, which lets a reader jump to the next one; without that note the rest
of a record is unpacked in small parts and thrown away.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from restshred.llm.staging import in_small_batches, staged
from restshred.session import scratch_folder, ship_package

SCHEMA = (
    "record_id string, record_type string, target_uri string, date timestamp, refers_to string, payload_digest string, "
    "payload_bytes bigint, headers map<string,string>, payload binary"
)
#: Bytes of archives in a partition, of payloads in a batch of rows, and of an archive before the writer starts another.
PARTITION_BYTES, BATCH_BYTES, ARCHIVE_BYTES = 128 << 20, 4 << 20, 1 << 30
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REPEATED_BYTES = 1000

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PART = 1 << 16
#: Subfield of a gzip header that holds a record's packed and unpacked length.
_LENGTHS = struct.Struct("<2sHII")


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; ``file:/a`` and ``file:///a`` are both local paths."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class _Packed:
    """One gzip member as a stream of bytes."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start, self.length = file, file.tell(), None
        head = file.read(12 + _LENGTHS.size)
        if len(head) == 12 + _LENGTHS.size and head[3] & 4 and head[12:14] == b"sl":
            self.length = _LENGTHS.unpack(head[12:])[2]
        file.seek(self.start)
        self.stream, self.unpacked = zlib.decompressobj(31), b""

    def read(self, n: int) -> bytes:
        """The next ``n`` bytes, or what is left."""
        parts = [self.unpacked[:n]]
        self.unpacked = self.unpacked[n:]
        missing = n - len(parts[0])
        while missing and not self.stream.eof:
            packed = self.stream.unconsumed_tail or self.file.read(_PART)
            parts.append(self.stream.decompress(packed, missing))
            if not packed and not parts[-1]:
                raise ValueError("an archive ends within a record")
            missing -= len(parts[-1])
        return b"".join(parts)

    def unread(self, data: bytes) -> None:
        self.unpacked = data + self.unpacked

    def close(self) -> None:
        """Move the file to the next member, without unpacking the rest if its length is known."""
        if self.length is not None:
            self.file.seek(self.start + self.length)
            return
        while not self.stream.eof:
            self.read(_PART)
        self.file.seek(self.file.tell() - len(self.stream.unused_data))


class _Plain:
    """One record of an archive that isn't compressed."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.end = file, None

    def read(self, n: int) -> bytes:
        return self.file.read(n)

    def unread(self, data: bytes) -> None:
        self.file.seek(-len(data), io.SEEK_CUR)

    def close(self) -> None:
        self.file.seek(self.end)


def _head(record: _Packed | _Plain) -> tuple[str, dict[str, str], int]:
    """First line, header fields (names in lower case) and size of a block of headers, which an empty line ends."""
    data = b""
    while b"\r\n\r\n" not in data:
        more = record.read(2048)
        if not more:
            raise ValueError("a record's headers have no end")
        data += more
    data, rest = data.split(b"\r\n\r\n", 1)
    record.unread(rest)
    first, *lines = data.decode("utf-8", "replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in fields}, len(data) + 4


def _bare(uri: str | None) -> str | None:
    return uri.removeprefix("<").removesuffix(">") if uri else uri


def _digest(value: str | None) -> str | None:
    """SHA-1 as bare lower-case hex, whether written in hex or base 32; other digests as they are."""
    name, _, digest = (value or "").partition(":")
    if name.lower() != "sha1":
        return value
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def _from_headers(headers: dict[str, str]) -> dict:
    """Columns that a record's own headers give."""
    date = headers.get("warc-date")
    return {
        "record_id": _bare(headers.get("warc-record-id")), "record_type": headers.get("warc-type"),
        "target_uri": _bare(headers.get("warc-target-uri")), "date": datetime.fromisoformat(date) if date else None,
        "refers_to": _bare(headers.get("warc-refers-to")), "payload_digest": _digest(headers.get("warc-payload-digest")),
    }


def _holds(condition: Filter, row: dict) -> bool:
    value = row[condition.attribute[0]]
    if isinstance(condition, IsNotNull) or value is None:
        return value is not None
    if isinstance(condition, EqualTo):
        return value == condition.value
    return value in condition.value if isinstance(condition, In) else value.startswith(condition.value)


@dataclass
class Archives(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.conditions = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters that headers can answer; Spark applies the others."""
        answered = set(_from_headers({})) - {"date"}
        for condition in filters:
            if isinstance(condition, (EqualTo, In, StringStartsWith, IsNotNull)) and len(condition.attribute) == 1 and condition.attribute[0] in answered:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[Archives]:
        """All archives of the folder, the largest first, in partitions of about the same size. Hidden and unfinished files don't count."""
        system, path = _opened(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True)) if system.get_file_info(path).type == fs.FileType.Directory else [system.get_file_info(path)]
        found = [f for f in found if f.is_file and re.search(r"(^|/)[^._/][^/]*\.warc(\.gz)?$", f.path)]
        parts, size = [], 0
        for archive in sorted(found, key=lambda f: (-f.size, f.path)):
            if not parts or size + archive.size > PARTITION_BYTES:
                parts.append(Archives([]))
                size = 0
            parts[-1].paths.append(archive.path)
            size += archive.size
        return parts or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.path)
        names = self.schema.fieldNames()
        types = {"date": pa.timestamp("us", "UTC"), "payload_bytes": pa.int64(), "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in names])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), _PART) as file:
                for row in self._records(file, path.endswith(".gz"), "payload" in names, "payload_bytes" in names):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, file: io.BufferedReader, packed: bool, with_payload: bool, with_size: bool) -> Iterator[dict]:
        while file.peek(1):
            record = (_Packed if packed else _Plain)(file)
            _, headers, _ = _head(record)
            left = int(headers["content-length"])
            if not packed:
                record.end = file.tell() + left + 4
            row = _from_headers(headers)
            if all(_holds(condition, row) for condition in self.conditions):
                row["headers"] = list(headers.items())
                if with_payload or with_size:
                    size = None
                    if headers.get("content-type", "").startswith("application/http"):
                        _, http, taken = _head(record)
                        left -= taken
                        size = http.get("content-length")
                    row["payload_bytes"] = left if size is None else int(size)
                    if with_payload and row["record_type"] != "revisit":
                        row["payload"] = record.read(left)
                yield row
            record.close()


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives compressed record by record. They get their names only when all tasks have succeeded."""

    def __init__(self, path: str, media_type: str):
        self.path, self.media_type = path, media_type

    def _record(self, row: dict) -> bytes:
        payload = row.get("payload") or b""
        again = row["record_type"] == "revisit"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: {self.media_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http if again else http + payload
        date = row.get("date") or datetime.now(timezone.utc)
        fields = {
            "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            "WARC-Target-URI": row.get("target_uri"), "WARC-Refers-To": f"<{row['refers_to']}>" if again else None, "WARC-Profile": _REVISIT if again else None,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
        }
        escaped = lambda value: re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)
        head = "".join(f"{name}: {escaped(value)}\r\n" for name, value in fields.items() if value is not None)
        data = f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
        pack = zlib.compressobj(6, zlib.DEFLATED, -15)
        packed = pack.compress(data) + pack.flush()
        length = 12 + _LENGTHS.size + len(packed) + 8
        noted = max(length, len(data)) < 1 << 32
        start = b"\x1f\x8b\x08" + (b"\x04" if noted else b"\x00") + bytes(5) + b"\xff"
        extra = struct.pack("<H", _LENGTHS.size) + _LENGTHS.pack(b"sl", 8, length, len(data)) if noted else b""
        return start + extra + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _opened(self.path)
        system.create_dir(path, recursive=True)
        written, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    written.append(f"{path}/_{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(written[-1], compression=None)
                out.write(self._record(batch.slice(i, 1).to_pylist()[0]))
        if out is not None:
            out.close()
        return Written(written)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = _opened(self.path)
        for path in (path for message in messages if message for path in message.paths):
            folder, name = path.rsplit("/", 1)
            system.move(path, f"{folder}/{name.removeprefix('_')}")

    def abort(self, messages: list[Written | None]) -> None:
        """Unfinished archives keep names that readers pass over."""


class WarcDataSource(DataSource):
    """Format ``warc``. Option ``path``: a folder or an archive. For writing also ``mediaType``, of the payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to another folder to replace them")
        return WarcWriter(self.options["path"], self.options.get("mediaType", "text/html; charset=utf-8"))


def register(spark: SparkSession) -> SparkSession:
    """Make the format known to a session and let filters reach it."""
    ship_package(spark)
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark


def write_archives(pages: DataFrame, folder: str) -> None:
    """Archive each row of ``pages`` (``page_id``, ``url``, ``html``) as one record below ``folder``.

    Of rows with the same ``html`` of at least 1000 bytes, the one with the largest ``page_id`` is stored (all of them, if
    several have it) and the others become revisits that refer to it. A null ``html`` is an empty payload, a null ``url`` is left out.
    Records are named ``urn:page:<page_id>``, without a number if it is null.
    """
    register(pages.sparkSession)
    page = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").alias("target_uri"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    # Short payloads have keys of their own, so that they spread over the join's tasks.
    digest = F.when(F.octet_length("payload") >= LEAST_REPEATED_BYTES, F.sha1("payload")).otherwise(F.concat(F.lit("short "), F.coalesce("page_id", F.lit(0))))
    keys = page.where(F.octet_length("payload") >= LEAST_REPEATED_BYTES).select("page_id", digest.alias("digest"))
    repeated = staged(keys.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1 and stored is not null").drop("copies"))
    again = F.coalesce(F.col("stored") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    name = lambda number: F.concat(F.lit("urn:page:"), F.coalesce(F.col(number).cast("string"), F.lit("")))
    records = page.withColumn("digest", digest).join(repeated, "digest", "left").select(
        name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.current_timestamp().alias("date"), F.when(again, name("stored")).alias("refers_to"), "payload",
    )
    in_small_batches(records).write.format("warc").mode("append").save(folder)


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` as ``write_archives`` does and read back what was stored of each: one row for each of its rows.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to`` (a ``page_id``).
    Stored payloads are read and measured again; of revisits only the headers are read.
    """
    spark = pages.sparkSession
    folder = folder or scratch_folder(spark)
    write_archives(pages, folder)
    number = lambda column: F.nullif(F.substring(column, len("urn:page:") + 1, 20), F.lit("")).cast("bigint")
    stored = spark.read.format("warc").schema("record_id string, record_type string, payload binary").load(folder).where("record_type = 'response'")
    again = spark.read.format("warc").schema("record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint").load(folder).where("record_type = 'revisit'")
    return stored.select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", F.lit(None).cast("bigint").alias("refers_to"),
    ).unionByName(again.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")))
