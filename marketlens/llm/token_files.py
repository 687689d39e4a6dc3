"""Token files: the ids of a corpus in bit planes, for training loaders.

``write_token_files`` encodes texts and stores their ids, and
``spark.read.format("token_planes").load(folder)`` returns them.

A file holds blocks of a fixed number of ids. The ids of a block are transposed:
first the lowest byte (or bit) of all ids, then the next one, and so on. Equal
high parts then lie side by side, and each plane is compressed with zstandard on
its own. The chunk index at the end of the file names every plane's place, so any
span of ids is read without the blocks before it:

    planes of all blocks | documents | chunk index | header (JSON) | its length, "PLANES01"

Documents may span blocks. The folder's manifest lists the files of a finished
write in the order of the documents; files it does not name don't count.
"""

from __future__ import annotations

import json
import posixpath
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marketlens.llm.common import read_table, slices
from marketlens.llm.tokenizing import ByteLevelEncoder, PieceTable, vocabulary_path
from marketlens.session import run_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
MANIFEST, MAGIC = "_planes", b"PLANES01"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
_MOST_PIECES = 1 << 20  # that a worker keeps; each has few values here
_NO_ID = -(1 << 63)  # stands for a null id; such documents come first, as in Spark's order


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of some ids, lowest first: 4 of bytes or 32 of bits."""
    parts = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        parts = np.packbits(np.unpackbits(parts, axis=1, bitorder="little"), axis=0, bitorder="little")
    return [parts[:, i].tobytes() for i in range(parts.shape[1])]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    parts = np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        parts = np.packbits(np.unpackbits(parts, axis=0, count=n, bitorder="little"), axis=1, bitorder="little")
    return np.ascontiguousarray(parts).view("<u4").reshape(-1)


class PlaneFile:
    """Writes one token file to ``out``."""

    def __init__(self, out, bits: int, block_ids: int) -> None:
        import zstandard

        self._out, self._bits, self._block_ids = out, bits, block_ids
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._open: list[np.ndarray] = []
        self._waiting = self._at = self.tokens = 0
        self._index: list[int] = []
        self._docs: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._docs.append((doc_id, len(ids)))
        self.tokens += len(ids)
        self._open.append(ids)
        self._waiting += len(ids)
        if self._waiting >= self._block_ids:
            ready = np.concatenate(self._open)
            whole = len(ready) - len(ready) % self._block_ids
            for a in range(0, whole, self._block_ids):
                self._block(ready[a:a + self._block_ids])
            self._open, self._waiting = [ready[whole:].copy()], len(ready) - whole

    def _block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self._bits):
            self._index.append(self._put(self._compress(plane)))

    def _put(self, data: bytes) -> int:
        self._out.write(data)
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        if self._waiting:
            self._block(np.concatenate(self._open))
        tables = [self._put(self._compress(np.array(t, dtype="<i8").tobytes())) for t in (self._docs, self._index)]
        header = json.dumps({"bits": self._bits, "block_ids": self._block_ids, "tokens": self.tokens,
                             "docs_bytes": tables[0], "index_bytes": tables[1]}).encode()
        self._put(header + struct.pack("<I", len(header)) + MAGIC)
        self._out.close()


class PlaneReader:
    """Reads spans of ids, and the list of documents, from one token file."""

    def __init__(self, stream) -> None:
        import zstandard

        self._stream, self._inflate = stream, zstandard.ZstdDecompressor().decompress
        size = stream.size()
        length, magic = struct.unpack("<I8s", self._read(size - 12, 12))
        if magic != MAGIC:
            raise ValueError("this is no token file, or it was cut off")
        self.header = json.loads(self._read(size - 12 - length, length))
        self._tables = size - 12 - length - self.header["docs_bytes"] - self.header["index_bytes"]
        self._held: tuple[int, np.ndarray] = (-1, np.zeros(0, dtype="<u4"))

    def _read(self, at: int, length: int) -> bytes:
        self._stream.seek(at)
        return self._stream.read(length)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents, and how many tokens each has."""
        pairs = np.frombuffer(self._inflate(self._read(self._tables, self.header["docs_bytes"])), dtype="<i8").reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    @cached_property
    def _chunks(self) -> np.ndarray:
        raw = self._read(self._tables + self.header["docs_bytes"], self.header["index_bytes"])
        return np.concatenate([[0], np.cumsum(np.frombuffer(self._inflate(raw), dtype="<i8"))])

    def _block(self, number: int) -> np.ndarray:
        if self._held[0] != number:
            planes = 32 // self.header["bits"]
            ends = self._chunks[number * planes:(number + 1) * planes + 1]
            raw = self._read(int(ends[0]), int(ends[-1] - ends[0]))
            size = min(self.header["block_ids"], self.header["tokens"] - number * self.header["block_ids"])
            parts = [self._inflate(raw[a - ends[0]:b - ends[0]]) for a, b in zip(ends, ends[1:], strict=False)]
            self._held = number, from_planes(parts, size)
        return self._held[1]

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from position ``first`` on; only their blocks are read."""
        size, parts, at = self.header["block_ids"], [np.zeros(0, dtype="<u4")], first
        while at < first + count:
            inside = at % size
            parts.append(self._block(at // size)[inside:inside + first + count - at])
            at += len(parts[-1])
        return np.concatenate(parts)


@dataclass
class Part(InputPartition):
    """A file, and how many ids the files before it hold."""

    path: str
    start: int


def _manifests(store, root: str) -> list[str]:
    return sorted(f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith(MANIFEST))


def listed_files(path: str) -> list[Part]:
    """All files of finished writes in a folder, in order."""
    store, root = fs.FileSystem.from_uri(path)
    parts, start = [], 0
    for manifest in _manifests(store, root):
        for name, tokens in json.loads(store.open_input_stream(manifest).read()):
            parts.append(Part(posixpath.join(root, name), start))
            start += tokens
    return parts


class TokenReader(DataSourceReader):
    """One task a file; a row a document, its ids as little-endian 32-bit numbers."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"]

    def partitions(self) -> list[Part]:
        return listed_files(self.path)

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        if not partition:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as stream:
            file = PlaneReader(stream)
            docs, counts = file.documents()
            ends = np.cumsum(counts)
            a = 0
            while a < len(docs):
                b = max(a + 1, int(np.searchsorted(ends, ends[a] + (1 << 20))))
                starts = ends[a:b] - counts[a:b]
                ids = [file.ids(int(s), int(n)).tobytes() for s, n in zip(starts, counts[a:b], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[a:b], mask=docs[a:b] == _NO_ID), pa.array(starts + partition.start),
                    pa.array(counts[a:b]), pa.array(ids, pa.binary())], schema=_ARROW)
                a = b


class TokenPlanes(DataSource):
    """The ``token_planes`` format."""

    @classmethod
    def name(cls) -> str:
        return "token_planes"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> TokenReader:
        return TokenReader(dict(self.options))


@dataclass(frozen=True)
class PlaneSettings:
    """``plane_bits`` is 8 or 1; a block has ``block_ids`` ids, and a file ``file_ids`` or a document more."""

    plane_bits: int = 8
    block_ids: int = 1 << 16
    file_ids: int = 1 << 26


@lru_cache(maxsize=1)
def _encoder(vocabulary) -> tuple[ByteLevelEncoder, PieceTable]:
    """An encoder and its table. A worker has one broadcast object for all its tasks of a job, so they share these."""
    work = ByteLevelEncoder(vocabulary.value)
    return work, PieceTable(lambda texts: {"ids": work(texts)}, _MOST_PIECES)


def _writer(vocabulary, end_id: int, folder: str, settings: PlaneSettings):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, table = _encoder(vocabulary)
        special = [t.content for t in work.tokenizer.get_added_tokens_decoder().values()]
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, name, done = None, "", []
        for part in slices(batches, "text", 1 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            # Special tokens end where they like, so such texts are encoded whole.
            whole = {i: work([t])[0] for i, t in enumerate(texts) if any(s in t for s in special)}
            numbers, rows = table.read("" if i in whole else t for i, t in enumerate(texts))
            ids, ends = table.values("ids", numbers), np.concatenate([[0], np.cumsum(table.lengths("ids", numbers))])[rows]
            for i, doc_id in enumerate(part.column("doc_id").fill_null(_NO_ID).to_pylist()):
                if file is None:
                    name = f"{uuid.uuid4().hex}.planes"
                    file = PlaneFile(store.open_output_stream(posixpath.join(root, name)), settings.plane_bits, settings.block_ids)
                file.add(doc_id, np.append(whole.get(i, ids[ends[i]:ends[i + 1]]), end_id).astype("<u4"))
                if file.tokens >= settings.file_ids:
                    file.close()
                    done.append((name, file.tokens))
                    file = None
        if file is not None:
            file.close()
            done.append((name, file.tokens))
        part_number = np.full(len(done), TaskContext.get().partitionId(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part_number), pa.array(np.arange(len(done))), pa.array([n for n, _ in done], pa.string()),
             pa.array([t for _, t in done], pa.int64())], names=["part", "number", "name", "tokens"])
    return write


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      vocabulary: str | None = None, end_id: int = END_ID, settings: PlaneSettings | None = None,
                      task_bytes: int = 256 << 20) -> None:
    """Encode every row's whole text, append ``end_id``, and store the ids in order of the ids of the rows.

    Null text is empty and has the end id alone. Rows without an id come first;
    rows with equal ids lie side by side, in an order that their texts alone decide. ``vocabulary`` is the
    path of a tokenizers JSON file with byte-level BPE; without it, the one in the
    folder that the environment variable TOKENIZER_DIR names is used. Tasks take
    ``task_bytes`` of text, or less so that every core has some.
    """
    spark = docs.sparkSession
    with open(vocabulary_path(VOCABULARY, vocabulary), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(size // task_bytes, min(size >> 24, 3 * spark.sparkContext.defaultParallelism)) + 1
    order = ("doc_id", F.xxhash64("text"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Files of lost or repeated tasks are in no manifest, so no reader sees them.
    files = ordered.mapInArrow(_writer(shared, end_id, folder, settings or PlaneSettings()),
                               "part bigint, number bigint, name string, tokens bigint").collect()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(posixpath.join(root, f"{MANIFEST}-{len(_manifests(store, root)):09}-{uuid.uuid4().hex}")) as out:
        out.write(json.dumps([(f["name"], f["tokens"]) for f in sorted(files)]).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, start (ids before it), n_tokens and ids."""
    spark.dataSource.register(TokenPlanes)
    return spark.read.format("token_planes").load(folder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token files, then list what the files hold."""
    target = run_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), target)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
