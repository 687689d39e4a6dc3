"""A Spark data source for WARC archives.

``spark.read.format("warc").load(folder)`` gives one row per record, and
``df.write.format("warc").mode("append").save(folder)`` writes archives.

Every record is written as a gzip member of its own whose header names its
compressed length. Archives from elsewhere may be plain or hold several
records in a member. The reader inflates the record headers first. Filters on the record
type and other header fields are pushed down to it, so the payload of an
unwanted record is skipped without being inflated.

Folders may be on any storage that ``pyarrow.fs`` reaches from the executors.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

from marketlens.llm.common import read_table, stored
from marketlens.session import run_folder

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes bigint, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_archives"
_ARROW = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def encode_record(row: dict, date: str) -> bytes:
    """One gzip member with the record; a revisit keeps the HTTP headers but no payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
            "\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
              "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
              "WARC-Profile": REVISIT if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {' '.join(value.split())}" for name, value in fields.items() if value is not None]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 32, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class _Member:
    """One gzip member, or a whole plain archive, read forwards."""

    def __init__(self, stream, at: int, size: int) -> None:
        stream.seek(at)
        first = stream.read(4096)
        self._stream, self._size, self._start, self._read = stream, size, at, at + len(first)
        self._inflate = zlib.decompressobj(31) if first.startswith(b"\x1f\x8b") else None
        self._data = self._inflate.decompress(first) if self._inflate else first
        # The compressed and inflated lengths that an ``sl`` header field states, if there is one.
        self._stated = (struct.unpack_from("<II", first, 16)
                        if self._inflate and len(first) >= 24 and first[3] & 4 and first[12:14] == b"sl" else None)

    def _more(self) -> bool:
        if self._inflate and self._inflate.eof:
            return False
        data = self._stream.read(1 << 16)
        if not data:
            if self._inflate:
                raise ValueError("the archive ends inside a gzip member")
            return False
        self._read += len(data)
        self._data += self._inflate.decompress(data) if self._inflate else data
        return True

    def header(self) -> str | None:
        """The next record's header lines, or None after the last record."""
        while True:
            self._data = self._data.lstrip(b"\r\n")
            if b"\r\n\r\n" in self._data:
                header, _, self._data = self._data.partition(b"\r\n\r\n")
                return header.decode("utf-8", "surrogateescape")
            if not self._more():
                if self._data:
                    raise ValueError("the archive holds something other than whole records")
                return None

    def only_holds(self, header: str, length: int) -> bool:
        """Whether the member states its length and has no room for another record."""
        inflated = len(header.encode("utf-8", "surrogateescape")) + length + 8
        return self._stated is not None and self._stated[1] == inflated & 0xFFFFFFFF

    def take(self, length: int, keep: bool) -> bytes:
        """The next ``length`` bytes, or nothing where they are only passed over."""
        parts = []
        while length:
            if not self._data:
                if not keep and not self._inflate and self._read + length <= self._size:
                    self._read += length
                    self._stream.seek(self._read)
                    break
                if not self._more():
                    raise ValueError("the archive ends inside a record")
            part, self._data = self._data[:length], self._data[length:]
            length -= len(part)
            if keep:
                parts.append(part)
        return b"".join(parts)

    def end(self) -> int:
        """Where the next member begins."""
        if self._stated:
            return self._start + self._stated[0]
        return self._read - len(self._inflate.unused_data) if self._inflate else self._size


def read_records(stream, wanted, payloads: bool = True) -> Iterator[dict]:
    """Records of one archive whose header fields satisfy ``wanted``.

    A gzip member may hold any number of records, and the archive may be plain.
    """
    at, size = 0, stream.size()
    while at < size:
        member = _Member(stream, at, size)
        while (header := member.header()) is not None:
            fields = _fields(header.split("\r\n")[1:])
            row = {name: fields.get(field.lower()) for name, field in HEADERS.items()}
            for name in ("record_id", "refers_to"):
                row[name] = row[name] and row[name].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
            if not fields.get("content-length", "").isdigit():
                raise ValueError(f"record {row['record_id']} states no length")
            keep, length = wanted(row), int(fields["content-length"])
            if not keep and member.only_holds(header, length):
                break
            block = member.take(length, keep)
            if keep:
                yield _with_payload(row, fields, block, payloads)
        at = member.end()


def _with_payload(row: dict, fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http.decode("latin-1").split("\r\n")[1:]).get("content-length", "")
    else:
        payload, stated = block, ""
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(stated) if stated.isdigit() else None, "payload": None}
    if row["payload_digest"] and len(row["payload_digest"]) == 32 and row["payload_digest"] != payload_digest(payload):
        raise ValueError(f"the payload of record {row['record_id']} does not match its digest")
    return row | {"payload_bytes": len(payload), "payload": payload if payloads else None}


@dataclass
class Archives(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Options: ``payload`` (false leaves payloads out) and ``partitionBytes``."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.payloads = str(options.get("payload", "true")).lower() != "false"
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        kinds = {EqualTo: "is", In: "in", StringStartsWith: "starts", IsNotNull: "there"}
        for x in filters:
            if type(x) in kinds and len(x.attribute) == 1 and x.attribute[0] in HEADERS:
                self.tests.append((x.attribute[0], kinds[type(x)], getattr(x, "value", None)))
            else:
                yield x

    def partitions(self) -> list[Archives]:
        store, root = fs.FileSystem.from_uri(self.path)
        files = {f.path: f.size for f in store.get_file_info(fs.FileSelector(root)) if ".warc" in f.base_name}
        listed = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith(MANIFEST)]
        if listed:  # only what a finished write has named
            names = [n for f in listed for n in store.open_input_stream(f.path).read().decode().split()]
            files = {posixpath.join(root, n): files[posixpath.join(root, n)] for n in names}
        parts, room = [], 0
        for path, size in sorted(files.items()):
            if room < size or not parts:
                parts.append(Archives([]))
                room = self.partition_bytes
            parts[-1].paths.append(path)
            room -= size
        return parts

    def _wanted(self, row: dict) -> bool:
        for name, how, value in self.tests:
            own = row[name]
            if own is None or (how == "is" and own != value) or (how == "in" and own not in value) or (
                    how == "starts" and not own.startswith(value)):
                return False
        return True

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for path in partition.paths if partition else []:
            with store.open_input_file(path) as stream:
                for row in read_records(stream, self._wanted, self.payloads):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task writes archives of its own; they count once the whole write is committed."""

    def __init__(self, options: dict) -> None:
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")
        self.archive_bytes = int(options.get("archiveBytes", 256 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(posixpath.join(root, names[-1]), compression=None)
                out.write(encode_record(batch.slice(i, 1).to_pylist()[0], self.date))
                if out.tell() >= self.archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(posixpath.join(root, f"{MANIFEST}-{uuid.uuid4().hex}")) as out:
            out.write("\n".join(n for m in messages if m for n in m.names).encode())

    def abort(self, messages) -> None:
        """Archives of a failed write are in no manifest, so no reader sees them."""


class WarcSource(DataSource):
    """The ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; use mode('append') and a new folder")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format and its filter pushdown available in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page to new archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with
    the smallest id is a response and the others revisit it. Pages without
    an id are responses. Null html is an empty payload. Ids may repeat: every
    row becomes a record, and one with a payload of its own keeps it.
    """
    register_warc(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), html.alias("html"),
                        F.sha1(html).alias("digest"))
    digests = rows.filter(F.octet_length("html") >= least_bytes).select("id", "digest")
    digests = stored(digests.dropna(), "page-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Keyed by page, so pages with one common payload spread over all tasks.
    revisits = stored(digests.join(first, "digest").filter("id <> first").select("id", "digest", "first").distinct(),
                      "revisits")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = rows.join(revisits, ["id", "digest"], "left").select(
        urn("id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.lit(None).cast("string").alias("payload_digest"),
        F.when(F.col("first").isNotNull(), urn("first")).alias("refers_to"),
        F.octet_length("html").cast("bigint").alias("payload_bytes"), F.encode("html", "UTF-8").alias("payload"))
    records.write.format("warc").mode("append").save(folder)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, then list what the archives hold."""
    pages, target = read_table(spark, folder, "pages"), run_folder(spark, "warc")
    archive_pages(pages, target)
    kind = pages.schema["page_id"].dataType
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast(kind)
    return (spark.read.format("warc").option("payload", "false").load(target)
            .filter(F.col("record_type").isin("response", "revisit"))
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to"), F.col("target_uri").alias("url")))
