"""Benchmark decontamination by winnowing.

Documents and benchmark items are reduced to fingerprints: of the k-gram
hashes in every run of ``window - k + 1``, the least one is kept. Two texts
that share ``window`` words keep the same least hash for them, so joining the
fingerprints misses no shared span of that length. Each hit is then extended:
the document's windows around it are compared with the items' windows word by
word, which leaves no false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import (LOWER, UPPER, WordReader, Words, grams, read_table, slices, stored, utf8)

WINDOW, KGRAM = 10, 5


def fingerprints(words: Words, window: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed k-gram hashes and the word where each k-gram begins."""
    hashes, at = grams(words, k)
    run = window - k + 1
    count = len(hashes) - run + 1
    if count <= 0:
        return hashes[:0], at[:0]
    least = hashes[:count].copy()
    for i in range(1, run):
        np.minimum(least, hashes[i:i + count], out=least)
    row = np.searchsorted(words.rows, at, side="right")
    inside = row[:count] == row[run - 1:]
    chosen = np.zeros(len(hashes), dtype=bool)
    for i in range(run):
        chosen[i:i + count] |= inside & (hashes[i:i + count] == least)
    return hashes[chosen], at[chosen]


def _text_windows(column: pa.Array, words: Words, starts: np.ndarray, size: np.ndarray) -> list[str]:
    """The words of each window, lower-cased and joined by single spaces."""
    data, _ = utf8(column)
    data = data.tobytes().translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))
    begins, ends = words.starts.tolist(), words.ends.tolist()
    return [b" ".join([data[begins[w]:ends[w]] for w in range(s, s + n)]).decode()
            for s, n in zip(starts.tolist(), size.tolist(), strict=True)]


def _item_windows(window: int):
    """Every window of every benchmark item; a shorter item is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for part in slices(batches, "text"):
            words = reader.read(part.column("text"))
            count = np.diff(words.rows)
            size = np.minimum(count, window)
            many = np.where(count > 0, count - size + 1, 0)
            row = np.repeat(np.arange(len(count)), many)
            place = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            texts = _text_windows(part.column("text"), words, words.rows[row] + place, size[row])
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(row)), pa.array(texts, pa.string()),
                 pa.array(size[row].astype(np.int32))], names=["item_id", "words", "size"])
    return cut


def _printer(window: int, k: int, short: list[int]):
    """Fingerprints of a text: winnowed k-grams, and every run as long as a short item."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for part in slices(batches, "text"):
            words = reader.read(part.column("text"))
            found = [(*fingerprints(words, window, k), k)] + [(*grams(words, n), n) for n in short]
            for hashes, at, n in found:
                row = np.searchsorted(words.rows, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), pa.array(hashes.view(np.int64)),
                     pa.array((at - words.rows[row]).astype(np.int32)),
                     pa.array(np.full(len(at), n, dtype=np.int32))], names=["key", "print", "at", "size"])
    return read


_PRINT_SCHEMA = "key bigint, print bigint, at int, size int"


def _extender(window: int, k: int, short: list[int]):
    """Count each text's words and list its windows around the hits."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for part in slices(batches, "text"):
            words = reader.read(part.column("text"))
            count, starts, sizes, rows = np.diff(words.rows), [], [], []
            for row, hits in enumerate(part.column("hits").to_pylist()):
                near = {(hit["at"], hit["size"]) for hit in hits or () if hit["size"] in short}
                for hit in hits or ():
                    if hit["size"] == k:
                        last = min(hit["at"], int(count[row]) - window)
                        near.update((s, window) for s in range(max(0, hit["at"] + k - window), last + 1))
                starts += [s for s, _ in near]
                sizes += [n for _, n in near]
                rows += [row] * len(near)
            at, size, row = (np.array(x, dtype=np.int64) for x in (starts, sizes, rows))
            texts = _text_windows(part.column("text"), words, words.rows[row] + at, size)
            order = np.argsort(row, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(count)))]).astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array(at[order].astype(np.int32)), pa.array(size[order].astype(np.int32)),
                 pa.array([texts[x] for x in order], pa.string())], names=["at", "size", "words"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("key"), pa.array(count.astype(np.int64)),
                 pa.ListArray.from_arrays(ends, values)], names=["id", "key", "n_words", "near"])
    return extend


def shared_windows(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   window: int = WINDOW, k: int = KGRAM) -> DataFrame:
    """Find the words of ``docs`` that lie in any ``window``-word passage of ``items``.

    Returns one row per document, repeated rows included: ``id``, ``key`` (a hash
    of both), ``n_words``, ``n_hit`` (words inside an occurring window),
    ``items`` (ids of the items with such windows, as sorted strings) and
    ``passages`` (word ranges, end exclusive). An item of fewer words is one
    window of its own length. Null texts have no words, and an item without
    words or id matches nothing. Other columns are not read.
    """
    items = items.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    windows = stored(items.dropna().mapInArrow(_item_windows(window), "item_id string, words string, size int")
                     .groupBy("words", "size").agg(F.sort_array(F.collect_set("item_id")).alias("items")),
                     "benchmark-windows")
    short = sorted(r["size"] for r in windows.filter(F.col("size") < window).select("size").distinct().collect())
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))
    id_type = base.schema["id"].dataType.simpleString()
    known = stored(windows.select(F.xxhash64("words").alias("key"), F.col("words").alias("text"))
                   .mapInArrow(_printer(window, k, short), _PRINT_SCHEMA)
                   .select("print", "size").distinct(), "benchmark-prints")
    hits = stored(base.select("key", "text").mapInArrow(_printer(window, k, short), _PRINT_SCHEMA)
                  .join(known, ["print", "size"], "left_semi")
                  .groupBy("key").agg(F.collect_set(F.struct("at", "size")).alias("hits")), "benchmark-hits")
    near = stored(base.join(hits, "key", "left").select("id", "key", "text", "hits").mapInArrow(
        _extender(window, k, short), f"id {id_type}, key bigint, n_words bigint, "
                                     "near array<struct<at:int,size:int,words:string>>"), "near-windows")
    reach = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("end"))
    merged = F.aggregate("spans", reach, lambda done, x: F.struct(
        (done["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["at"], done["end"]))).alias("words"),
        F.greatest(x["end"], done["end"]).alias("end")), lambda done: done["words"])
    found = (near.select("key", F.explode("near").alias("w")).select("key", "w.*").distinct()
             .join(windows, ["words", "size"]).groupBy("key")
             .agg(F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end")))).alias("spans"),
                  F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
             .withColumn("n_hit", merged))
    return near.select("id", "key", "n_words").join(found, "key", "left").select(
        "id", "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<at:int,end:int>>")).alias("passages"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    found = shared_windows(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
