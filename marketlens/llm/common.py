"""Shared helpers: corpus tables, stored intermediates and word arrays.

Word arrays are how the Python operators read text. Spark hands each task
Arrow batches; ``slices`` cuts them into parts of a few MB, so memory depends
on the part and the longest single text, never on the table. ``words`` then
finds every word of a part with numpy, without creating a Python string per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_folder

# A word: digits, letters after lower-casing A-Z, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PART_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and go on from the copy.

    The copy cuts the lineage, outlives lost executors and tells Spark the
    table's true size, from which it chooses how to join it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes Spark's faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def ranked(df: DataFrame, keys: list[str], by: list[str], name: str,
           buckets: int = 256) -> DataFrame:
    """Add ``name``: each row's gapless position from 0 among the rows of its keys.

    A key may hold any share of the table: its rows are dealt over ``buckets``
    by a hash of ``by``, numbered inside each bucket, and shifted by the
    counts of the buckets before. No task sorts more than one bucket of a key.
    Rows equal in all of ``by`` are interchangeable.
    """
    from pyspark.sql import Window

    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    counts = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    match = F.col("_bucket") == F.col("_b")
    for i, k in enumerate(keys):
        match &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*by)
    return (dealt.withColumn("_row", F.row_number().over(inside) - 1)
            .join(shifts, match)
            .withColumn(name, F.col("_shift") + F.col("_row"))
            .select(*df.columns, name))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 16 * PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of some rows: 64-bit hashes, byte positions, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    heads: np.ndarray  # a line for each head length: hashes of the words' first bytes

    def row_of(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordReader:
    """Finds and hashes the words of string columns, a part of the bytes at a time.

    ``heads`` lists numbers of bytes: the beginning of each word up to there is
    hashed too, or 0 where the word is shorter.
    """

    def __init__(self, heads: tuple[int, ...] = ()) -> None:
        self._heads = heads
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def read(self, column: pa.Array) -> Words:
        data, offsets = utf8(column)
        first = np.zeros(len(data) + 1, dtype=bool)
        first[offsets] = True
        parts, a = [], 0
        while a < len(data):
            b = self._cut(data, first, a)
            parts.append(self._part(data[a:b], first[a:b + 1], a))
            a = b
        if not parts:
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64),
                         np.zeros((len(self._heads), 0), dtype=np.uint64))
        hashes, starts, ends, heads = (np.concatenate(x, axis=-1) for x in zip(*parts, strict=True))
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets), heads)

    def _cut(self, data: np.ndarray, first: np.ndarray, a: int) -> int:
        """An end for the part from ``a`` that splits no word."""
        b = min(a + PART_BYTES, len(data))
        if b == len(data) or first[b]:
            return b
        for back in (a + 1 if b - a < 4096 else b - 4000, a + 1):
            free = np.flatnonzero(~_IS_WORD[_FOLD[data[back:b]]] | first[back:b])
            if len(free):
                return back + int(free[-1])
        free = np.flatnonzero(~_IS_WORD[_FOLD[data[b:]]] | first[b:-1])
        return b + int(free[0]) if len(free) else len(data)

    def _part(self, data: np.ndarray, first: np.ndarray, shift: int):
        if len(self._up) <= len(data):
            n = max(len(data), PART_BYTES) + 1
            self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        low = _FOLD[data]
        word = np.zeros(len(data) + 2, dtype=bool)
        word[1:-1] = _IS_WORD[low]
        here, last = word[1:-1], word[:-2]
        starts = np.flatnonzero(here & (~last | first[:-1]))
        ends = np.flatnonzero(here & (~word[2:] | first[1:])) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(low * self._up[:len(data)], out=sums[1:])
        down, heads = self._down[starts], np.zeros((len(self._heads), len(starts)), dtype=np.uint64)
        for i, n in enumerate(self._heads):
            long = np.flatnonzero(starts + n <= ends)
            heads[i, long] = mixed((sums[starts[long] + n] - sums[starts[long]]) * down[long] + np.uint64(n))
        return mixed((sums[ends] - sums[starts]) * down), starts + shift, ends + shift, heads


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one row, and each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    h = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words.hashes[i:i + count]
    row = words.row_of()
    at = np.flatnonzero(row[:count] == row[n - 1:])
    return mixed(h[at]), at
