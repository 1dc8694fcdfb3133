"""WARC archives as a Spark data source, for writing and reading.

``df.write.format("warc")`` writes records of the columns in SCHEMA, and
``spark.read.format("warc").load(folder)`` reads them back.  Every record is a
gzip member whose header tells its compressed length, so a reader decodes a
record's headers first and steps over payloads that it doesn't need.  Archives
by other tools lack the length and are decoded in passing.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from cartflow import config

SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
          "payload_length bigint, payload binary")
_FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "url": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_ROLL_BYTES = 256 << 20   # a new archive starts beyond this size, so that one read task stays short
_HEAD_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_EXTRA = b"WL"            # gzip extra field: the member's length


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def member(data: bytes) -> bytes:
    """``data`` as one gzip member that names its own length."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHI", 8, _EXTRA, 4, 20 + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """The record of one row.  A revisit has the HTTP headers of its page but not the payload."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_length"] is None else row["payload_length"]
    digest = row["payload_digest"] or hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if row["record_type"] == "revisit" else payload)
    named = {"WARC-Type": row["record_type"] or "response",
             "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", "WARC-Payload-Digest": f"sha256:{digest}",
             "Content-Type": "application/http; msgtype=response"}
    if row["record_id"] is not None:
        named["WARC-Record-ID"] = f"<urn:record:{row['record_id']}>"
    if row["url"] is not None:
        named["WARC-Target-URI"] = " ".join(row["url"].split())
    if row["refers_to"] is not None:
        named |= {"WARC-Refers-To": f"<urn:record:{row['refers_to']}>",
                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _value(headers: dict[str, str], column: str) -> str | None:
    value = headers.get(_FIELDS[column].lower())
    if value is None or column in ("record_type", "url"):
        return value
    return value.removeprefix("<urn:record:").removesuffix(">").removeprefix("sha256:")


class _Members:
    """The gzip members of one archive, decoded only as far as asked."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()

    def __iter__(self) -> Iterator[_Members]:
        at = 0
        while at < self.size:
            self.file.seek(at)
            start = self.file.read(20)
            length = struct.unpack("<I", start[16:20])[0] if start[3] & 4 and start[12:14] == _EXTRA else None
            self.file.seek(at)
            self.position, self.data, self.inflate = at, b"", zlib.decompressobj(31)
            yield self
            if length is None:
                self.read(None)
                at = self.position - len(self.inflate.unused_data)
            else:
                at += length

    def read(self, size: int | None) -> bytes:
        """The member's first ``size`` decoded bytes or a few more, or all of them."""
        while not self.inflate.eof and (size is None or len(self.data) < size):
            raw = self.inflate.unconsumed_tail
            if not raw:
                raw = self.file.read(_HEAD_BYTES if size else 1 << 20)
                self.position += len(raw)
            if not raw:
                raise ValueError("the archive ends within a record")
            self.data += self.inflate.decompress(raw, size or 0)
        return self.data

    def headers_end(self, start: int) -> int:
        """Where the headers from ``start`` on end: at a blank line, however far, or with the member."""
        size = start + _HEAD_BYTES
        while True:
            data = self.read(size)
            end = data.find(b"\r\n\r\n", start)
            if end >= 0 or self.inflate.eof:
                return end if end >= 0 else len(data)
            size = 2 * len(data)


class WarcReader(DataSourceReader):
    """One partition per archive.  Equality and IN filters on header columns are applied to the headers."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _FIELDS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        where, folder = _open(self.path)
        files = where.get_file_info(fs.FileSelector(folder))
        done = [x for x in files if x.base_name.startswith("_written-")]
        names = [n for x in done for n in where.open_input_stream(x.path).read().decode().split("\n") if n]
        if not done:  # archives of another tool
            names = [x.base_name for x in files if x.base_name.endswith(".warc.gz")]
        return [InputPartition(n) for n in sorted(names)] or [InputPartition(None)]

    def read(self, partition):
        if partition.value is None:
            return
        where, folder = _open(self.path)
        rows, size = [], 0
        with where.open_input_file(f"{folder}/{partition.value}") as file:
            for item in _Members(file):
                head = item.headers_end(0)
                headers = _headers(item.data[:head])
                row = {c: _value(headers, c) for c in _FIELDS}
                if any(row[c] not in values for c, values in self.wanted):
                    continue
                block, http = head + 4, item.headers_end(head + 4)
                end = block + int(headers["content-length"])
                payload = item.read(None)[http + 4:end] if self.with_payload and row["record_type"] != "revisit" else None
                stated = _headers(item.data[block:http]).get("content-length")
                rows.append(row | {"payload": payload, "payload_length": int(stated) if stated else None})
                size += len(payload or b"") + 200
                if size > _BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes archives of its own; only those of successful tasks are listed as written."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> WriterCommitMessage:
        where, folder = _open(self.path)
        where.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > _ROLL_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = where.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                data = member(record(row))
                out.write(data)
                size += len(data)
        if out:
            out.close()
        message = WriterCommitMessage()
        message.names = names
        return message

    def commit(self, messages) -> None:
        where, folder = _open(self.path)
        where.create_dir(folder, recursive=True)
        with where.open_output_stream(f"{folder}/_written-{uuid.uuid4().hex}") as out:
            out.write("\n".join(n for m in messages if m for n in m.names).encode())


class WarcDataSource(DataSource):
    """Options: path, and payload=false to read headers alone."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 least_bytes: int = 100) -> DataFrame:
    """Pages as records: of equal payloads of ``least_bytes`` or more, all but the least key revisit that one.

    Null html is an empty payload.  Rows that repeat a key are responses each
    or revisits each; rows with a null key are responses without an id.  The
    first page of each payload is found from digests alone and then joined by
    page, so a payload that many pages share never gathers in one task.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digests = pages.where((F.length(payload) >= least_bytes) & F.col(key).isNotNull()).select(
        F.col(key).alias("page"), F.sha2(payload, 256).alias("digest"))
    folder = config.run_folder(spark, "payload-digests")
    digests.write.parquet(f"{folder}/all")
    digests = spark.read.parquet(f"{folder}/all")
    shared = digests.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    digests.join(shared, "digest").where("page <> first").distinct().write.parquet(f"{folder}/revisits")
    revisits = spark.read.parquet(f"{folder}/revisits")
    made = pages.select(key, F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    again = F.col("first").isNotNull()
    return made.join(revisits, (F.col(key) == F.col("page")) & (F.col("payload_digest") == F.col("digest")), "left").select(
        F.col(key).cast("string").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "url", F.col("first").cast("string").alias("refers_to"), "payload_digest",
        F.length("payload").cast("bigint").alias("payload_length"), F.when(~again, F.col("payload")).alias("payload"))
