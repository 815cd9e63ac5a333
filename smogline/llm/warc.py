"""Web archives as a Spark data source.

``spark.read.format("warc").load(folder)`` reads the .warc and .warc.gz files
of a folder, ``df.write.format("warc").mode("append").save(folder)`` adds files to it.
Paths may be on any file system that pyarrow reaches. Call :func:`register` first.

Records are compressed one by one and carry their compressed length, so that
the reader can step over a record after decoding its headers. It does so for
records that pushed-down filters on record_type, record_id, target_uri,
refers_to or payload_digest exclude, and skips all payloads if the
schema given to the reader has no ``payload``.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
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
from pyspark.sql.types import StructType

from smogline.operators.sizing import broadcast_if_small

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: A writer starts a new file after this many compressed bytes; a read task gets about as many.
FILE_BYTES = 64_000_000
_LEVEL = 1
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_AT_ONCE = 1 << 16
#: Record ids of pages are this name and the page's id.
_PAGE = "urn:page:"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":", "://", 1))


class WarcSource(DataSource):
    """Records of web archives: responses with their payload, and revisits that refer to an equal one."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode append")
        return WarcWriter(self.options["path"])


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes files under hidden names; the commit of the whole job makes them visible."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        names, out = [], None
        for batch in iterator:
            for record in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{folder}/_{names[-1]}", compression=None)
                out.write(_compressed(_as_bytes(record)))
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        system, folder = _open(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, folder = _open(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{folder}/_{name}")


def _as_bytes(record: dict) -> bytes:
    """A record with its headers; a revisit has the response's HTTP headers but no payload."""
    payload = record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload if record["record_type"] != "revisit" else b"")
    lines = ["WARC/1.1"]
    for column, header in _HEADERS.items():
        if (value := record[column]) is not None:
            if column == "payload_digest":
                value = "sha1:" + base64.b32encode(bytes.fromhex(value)).decode()
            elif column in ("record_id", "refers_to"):
                value = f"<{value}>"
            lines.append(f"{header}: {value}")
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT}")
    lines.append(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _compressed(content: bytes) -> bytes:
    """A gzip member whose extra field "sl" holds its compressed and uncompressed lengths."""
    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 32, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


@dataclass
class _Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.wanted = path, columns, {}

    def pushFilters(self, filters):
        """Take over equality filters on header columns; Spark applies the others."""
        for one in filters:
            column = one.attribute[0] if isinstance(one, EqualTo | In) and len(one.attribute) == 1 else None
            if column in _HEADERS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield one

    def partitions(self) -> list[_Files]:
        """Files in groups of about ``FILE_BYTES``; a larger file is a task of its own."""
        system, folder = _open(self.path)
        groups, room = [], 0
        for info in sorted(system.get_file_info(fs.FileSelector(folder)), key=lambda x: -x.size if x.size else 0):
            if info.is_file and info.base_name[0] not in "_." and info.base_name.endswith((".warc", ".warc.gz")):
                if room < info.size:
                    groups.append(_Files([]))
                    room = FILE_BYTES
                groups[-1].names.append(info.path)
                room -= info.size
        return groups or [_Files([])]

    def read(self, partition: _Files) -> Iterator[tuple]:
        system, _ = _open(self.path)
        for name in partition.names:
            with system.open_input_file(name) as file:
                records = _members(file) if name.endswith(".gz") else _plain_records(file)
                for record in records:
                    if (row := self._row(record)) is not None:
                        yield row

    def _row(self, record: _Record) -> tuple | None:
        """The wanted columns of a record, or None if a filter excludes it."""
        lines = record.head().decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        values = {column: headers.get(header.lower()) for column, header in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            if values[column]:
                values[column] = values[column].strip("<>")
        if values["payload_digest"]:
            kind, _, digest = values["payload_digest"].rpartition(":")
            values["payload_digest"] = base64.b32decode(digest).hex() if kind == "sha1" and len(digest) == 32 else digest
        if any(values[column] not in accepted for column, accepted in self.wanted.items()):
            record.skip()
            return None
        if {"payload", "payload_bytes"} & {*self.columns}:
            length = int(headers.get("content-length", 0))
            http = headers.get("content-type", "").startswith("application/http")
            values |= _payload(record, length, http, "payload" in self.columns and values["record_type"] != "revisit")
        record.skip()
        return tuple(values.get(column) for column in self.columns)


def _payload(record: _Record, length: int, http: bool, wanted: bool) -> dict:
    """The payload's length, and the payload itself if it is wanted."""
    if not http:
        return {"payload_bytes": length, "payload": record.take(length) if wanted else None}
    head = record.until(b"\r\n\r\n", length)
    said = [line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    rest = length - len(head)
    return {
        "payload_bytes": int(said[0].split(b":")[1]) if said else rest,
        "payload": record.take(rest) if wanted else None,
    }


class _Record:
    """A record read step by step; ``more`` gives its next bytes, ``skip`` moves on to the next record."""

    def __init__(self, more, skip):
        self._more, self.skip, self._ready = more, skip, b""

    def head(self) -> bytes:
        return self.until(b"\r\n\r\n", 1 << 20)

    def until(self, mark: bytes, most: int) -> bytes:
        """Everything up to ``mark`` and the mark, or ``most`` bytes if it isn't among them."""
        while mark not in self._ready and len(self._ready) < most and (more := self._more(4096)):
            self._ready += more
        end = self._ready.find(mark, 0, most)
        return self.take(end + len(mark) if end >= 0 else min(most, len(self._ready)))

    def take(self, n: int) -> bytes:
        parts, have = [self._ready], len(self._ready)
        while have < n and (more := self._more(n - have)):
            parts.append(more)
            have += len(more)
        whole = b"".join(parts)
        self._ready = whole[n:]
        return whole[:n]


def _members(file) -> Iterator[_Record]:
    """The records of a compressed archive, one to a gzip member."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        start = file.read(24)
        sized = len(start) == 24 and start[3] == 4 and start[12:14] == b"sl"
        end = at + struct.unpack_from("<I", start, 16)[0] if sized else None
        file.seek(at)
        unpacker = zlib.decompressobj(31)

        def more(n: int) -> bytes:
            out = b""
            while not out and not unpacker.eof:
                packed = unpacker.unconsumed_tail or file.read(_BYTES_AT_ONCE)
                if not packed:
                    raise EOFError("an archive ends within a record")
                out = unpacker.decompress(packed, max(n, 1))
            return out

        def skip() -> None:
            while end is None and not unpacker.eof:
                more(_BYTES_AT_ONCE)

        yield _Record(more, skip)
        at = end if end is not None else file.tell() - len(unpacker.unused_data)


def _plain_records(file) -> Iterator[_Record]:
    """The records of an archive that isn't compressed."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        head = b""
        while b"\r\n\r\n" not in head and (more := file.read(4096)):
            head += more
        head = head[: head.find(b"\r\n\r\n") + 4]
        lengths = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        end = at + len(head) + int(lengths[0]) + 4
        file.seek(at)
        yield _Record(lambda n: file.read(min(n, max(0, end - file.tell()))), lambda: None)
        at = end


def register(spark: SparkSession) -> None:
    """Make the format "warc" known to the session, with filters passed on to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write a record for each page (page_id, url, html) to archives in the folder ``path``.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of
    at least ``min_revisit_bytes``, the one with the largest id is a response and the
    others are revisits of it. A null id is written as such.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    narrow = pages.select(F.col("page_id").cast("long"), payload.alias("payload")).select(
        "page_id", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").alias("n")
    )
    repeated = (
        narrow.where(F.col("n") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
    )
    joined = records.join(broadcast_if_small(repeated), "payload_digest", "left")
    revisits = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    joined.select(
        _urn("page_id").alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.regexp_replace("url", r"[\r\n]", "").alias("target_uri"),
        F.when(revisits, _urn("response")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def _urn(page_id: str) -> Column:
    return F.concat(F.lit(_PAGE), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The archives' records by page: page_id, payload_bytes, payload_digest, record_type, refers_to and target_uri.

    The digest of a response is computed from the payload as read.
    """
    register(spark)

    def id_of(urn: str) -> Column:
        return F.regexp_replace(urn, "^" + _PAGE, "").try_cast("long")

    records = spark.read.format("warc").load(path)
    responses = F.when(F.col("record_type") == "response", F.sha1(F.col("payload")))
    return records.select(
        id_of("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(responses, "payload_digest").alias("payload_digest"),
        "record_type",
        id_of("refers_to").alias("refers_to"),
        "target_uri",
    )
