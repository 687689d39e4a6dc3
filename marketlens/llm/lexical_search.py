"""Ranked search over an index that is stratified by document length.

The index is cut into shards of some MB of text, so building it moves no rows.
In a shard, each term lists its documents by length and by how often they hold it.

A document's score depends on its length only through a rounded normaliser. All
documents with equal normaliser form a stratum, where a term's impact depends on
nothing but its frequency: it is worked out once for each frequency, and the
highest frequency bounds what the stratum can score. A query visits the strata
from the highest bound down and stops once no further one can enter its results.

    score = sum of weight * (10**9 * tf div (1000 * tf + 8 * m)) over the query's terms
    m = 25 + 75 * terms of the document * documents div terms of all documents
    weight = floor(1000 * ln((2 * documents + 2) / (2 * documents with the term + 1)))

Documents without any term don't count. Terms are runs of letters, digits and
non-ASCII characters, with A-Z in lower case, told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import WordReader, read_table, slices, stored
from marketlens.llm.tokenizing import ragged

SHARD_BYTES = 32 << 20
BLOCK_QUERIES = 5000
INDEX = "shard bigint, term bigint, docs array<int>, numbers array<int>, ids array<bigint>"
_ARROW = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("docs", pa.list_(pa.int32())),
                    ("numbers", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64()))])
_NO_ID = -(1 << 63)  # stands for a null id, which comes first among equal scores


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _shard(number: int, parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Rows of one shard: its documents first, then a row a term."""
    ids, lengths = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    firsts = np.cumsum([0] + [len(p[0]) for p in parts])
    docs = np.concatenate([p[2] + first for p, first in zip(parts, firsts, strict=False)])
    terms, times = (np.concatenate([p[i] for p in parts]) for i in (3, 4))
    none = np.zeros(2, dtype=np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([None], pa.int64()), _lists(none, none[:0]),
         _lists(np.array([0, len(ids)]), lengths.astype(np.int32)), _lists(np.array([0, len(ids)]), ids)], schema=_ARROW)
    order = np.lexsort((docs, times, lengths[docs], terms))
    terms, docs, times = terms[order], docs[order].astype(np.int32), times[order].astype(np.int32)
    starts = np.append(np.flatnonzero(np.diff(terms, prepend=~terms[:1])), len(terms))
    for a in range(0, len(starts) - 1, 1 << 14):
        ends = starts[a:a + (1 << 14) + 1]
        inside, n = slice(ends[0], ends[-1]), len(ends) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, number)), pa.array(terms[ends[:-1]]), _lists(ends - ends[0], docs[inside]),
             _lists(ends - ends[0], times[inside]), _lists(np.zeros(n + 1), np.zeros(0, dtype=np.int64))], schema=_ARROW)


def _terms(reader: WordReader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of every row: how many, and for each distinct one its row, hash and frequency."""
    words = reader.read(texts)
    order = np.lexsort((words.hashes, row_of := words.row_of()))
    row_of, hashes = row_of[order], words.hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (row_of[1:] != row_of[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return np.diff(words.rows), row_of[at], hashes[at].view(np.int64), np.diff(np.append(at, len(hashes)))


def _index(shard_bytes: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, reader, parts, held = TaskContext.get().partitionId() << 32, WordReader(), [], 0
        for part in slices(batches, "text"):
            lengths, rows, terms, times = _terms(reader, part.column("text"))
            ids = part.column("id").fill_null(_NO_ID).to_numpy()
            parts.append((ids, lengths, rows, terms, times))
            held += part.column("text").nbytes
            if held >= shard_bytes:
                yield from _shard(number, parts)
                number, parts, held = number + 1, [], 0
        if parts:
            yield from _shard(number, parts)
    return index


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index every row's whole text; write the result as Parquet to keep it.

    A row without a ``term`` lists a shard's documents: their ``ids``, and their
    lengths in ``numbers``. The other rows list the places of a term's documents
    in that list (``docs``) and the term's frequencies (``numbers``).
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_index(shard_bytes), INDEX)


@dataclass
class Queries:
    """A block of queries: terms with their weights, one query after the other."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    words: int
    top: int

    def normaliser(self, length: int) -> int:
        return 25 + 75 * length * self.documents // self.words


class Strata:
    """The postings of one shard, by term and stratum."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, sizes: np.ndarray, docs: np.ndarray, times: np.ndarray,
                 queries: Queries) -> None:
        # Lengths are numbered in order, so the normaliser of each is worked out once.
        distinct, number = np.unique(lengths, return_inverse=True)
        norms = np.array([queries.normaliser(int(n)) for n in distinct], dtype=np.int64)
        self.norms, stratum = np.unique(norms, return_inverse=True)
        stratum = stratum[number][docs]
        term = np.repeat(np.arange(len(terms)), sizes)
        # A run holds the documents of one term, stratum and frequency: they have the same impact.
        order = np.lexsort((times, stratum, term))
        self.docs, term, stratum, times = docs[order], term[order], stratum[order], times[order].astype(np.int64)
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(term) != 0) | (np.diff(stratum) != 0) | (np.diff(times) != 0)
        self.run_starts = np.flatnonzero(new)
        self.run_sizes = np.diff(np.append(self.run_starts, len(order)))
        term, self.stratum, times = term[self.run_starts], stratum[self.run_starts], times[self.run_starts]
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * self.norms[self.stratum])
        self.runs_of = np.searchsorted(term, np.arange(len(terms) + 1))
        last = np.ones(len(term), dtype=bool)  # the highest frequency of a term in a stratum
        last[:-1] = (np.diff(term) != 0) | (np.diff(self.stratum) != 0)
        self.highest = np.where(last, self.impacts, 0)
        self.scores = np.zeros(len(lengths), dtype=np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents for one query."""
        starts, counts = self.runs_of[terms], self.runs_of[terms + 1] - self.runs_of[terms]
        runs, weights = ragged(starts, counts), np.repeat(weights, counts)
        bounds = np.zeros(len(self.norms), dtype=np.int64)
        np.add.at(bounds, self.stratum[runs], self.highest[runs] * weights)
        visits = np.argsort(-bounds, kind="stable")
        place = np.empty(len(visits), dtype=np.int64)
        place[visits] = np.arange(len(visits))
        order = np.argsort(place[self.stratum[runs]], kind="stable")
        runs, gains = runs[order], (self.impacts[runs] * weights)[order]
        at = place[self.stratum[runs]]
        found = np.zeros(0, dtype=np.int64)
        scores, done, step = found, 0, 4
        while done < len(visits) and bounds[visits[done]] > 0 and (
                len(found) < top or bounds[visits[done]] >= scores[top - 1]):
            a, b = np.searchsorted(at, (done, done + step))
            docs = self.docs[ragged(self.run_starts[runs[a:b]], self.run_sizes[runs[a:b]])]
            np.add.at(self.scores, docs, np.repeat(gains[a:b], self.run_sizes[runs[a:b]]))
            fresh = np.unique(docs)
            found = np.concatenate([found, fresh[self.scores[fresh] > 0]])
            scores = np.concatenate([scores, self.scores[found[len(scores):]]])
            self.scores[fresh] = 0
            keep = np.lexsort((ids[found], -scores))[:top]
            found, scores = found[keep], scores[keep]
            done, step = done + step, 2 * step
        return found, scores


def _rank(shared):
    def rank(shard: pa.Table) -> pa.Table:
        queries: Queries = shared.value
        shard = shard.combine_chunks()
        listed = pc.is_null(shard.column("term"))
        own, postings = shard.filter(listed), shard.filter(pc.invert(listed)).sort_by("term")
        flat = lambda table, name: pc.list_flatten(table.column(name)).to_numpy()
        ids, terms = flat(own, "ids"), postings.column("term").to_numpy()
        sizes = pc.list_value_length(postings.column("docs")).to_numpy()
        out = [np.zeros((3, 0), dtype=np.int64)]
        if len(terms):
            strata = Strata(flat(own, "numbers"), terms, sizes, flat(postings, "docs"), flat(postings, "numbers"), queries)
            at = np.minimum(np.searchsorted(terms, queries.terms), len(terms) - 1)
            there = terms[at] == queries.terms
            for i, (a, b) in enumerate(zip(queries.starts, queries.starts[1:], strict=False)):
                here = there[a:b]
                if here.any():
                    docs, scores = strata.best(at[a:b][here], queries.weights[a:b][here], ids, queries.top)
                    out.append(np.stack([np.full(len(docs), i), ids[docs], scores]))
        query, doc_id, score = np.concatenate(out, axis=1)
        return pa.table({"query": query, "id": pa.array(doc_id, mask=doc_id == _NO_ID), "score": score})
    return rank


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader()
    for part in slices(batches, "text"):
        _, rows, terms, times = _terms(reader, part.column("text"))
        ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
        yield pa.RecordBatch.from_arrays([part.column("item"), _lists(ends, terms), _lists(ends, times)],
                                         names=["item", "terms", "times"])


def _search_block(index: DataFrame, block: list, totals: tuple[int, int], top: int) -> DataFrame:
    spark = index.sparkSession
    terms = np.array([t for row in block for t in row["terms"]], dtype=np.int64)
    distinct = spark.createDataFrame([(t,) for t in np.unique(terms).tolist()], "term bigint")
    postings = index.filter("term IS NOT NULL").join(F.broadcast(distinct), "term", "left_semi")
    held = {r["term"]: r["n"] for r in postings.groupBy("term").agg(F.sum(F.size("docs")).alias("n")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for t, n in held.items()}
    weights = np.array([weight.get(t, 0) for t in terms.tolist()], dtype=np.int64)
    weights *= np.array([n for row in block for n in row["times"]], dtype=np.int64)
    starts = np.cumsum([0] + [len(row["terms"]) for row in block])
    shared = spark.sparkContext.broadcast(Queries(starts, terms, weights, *totals, top))
    found = (postings.unionByName(index.filter("term IS NULL")).groupBy("shard")
             .applyInArrow(_rank(shared), "query bigint, id bigint, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    items = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)], "query bigint, item string")
    return best.join(F.broadcast(items), "query").select("item", "rank", "id", "score")


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", top: int = 10,
           block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``top`` documents for every row of ``queries``: its id, rank (from 1), the document's id, and score.

    Documents with score 0 are left out; equal scores come by ascending id. Every
    row is a query of its own, also where ids repeat. A query without terms, or
    null text, finds nothing. Queries are answered in blocks of ``block_queries``,
    each in one pass over the index.
    """
    spark, kind = queries.sparkSession, queries.schema[id_col].dataType
    totals = index.filter("term IS NULL").select(
        F.size(F.filter("numbers", lambda n: n > 0)).alias("docs"),
        F.aggregate("numbers", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("words")).agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    asked = queries.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).mapInArrow(
        _query_terms, "item string, terms array<bigint>, times array<bigint>").filter(F.size("terms") > 0)
    found, block = spark.createDataFrame([], "item string, rank int, id bigint, score bigint"), []
    for row in stored(asked, "queries").toLocalIterator() if totals[0] else ():
        block.append(row)
        if len(block) == block_queries:
            found, block = found.unionByName(_search_block(index, block, tuple(totals), top)), []
    if block:
        found = found.unionByName(_search_block(index, block, tuple(totals), top))
    return found.withColumn("item", F.col("item").cast(kind))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index = stored(build_index(read_table(spark, folder, "documents")), "lexical-index")
    return search(index, read_table(spark, folder, "benchmark")).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
