"""N-gram Jaccard join: find all documents that share most of their word n-grams.

1. Every text becomes a MinHash signature over its word n-grams. Texts with
   the same words form one class, which is compared once.
2. Classes that agree on a whole band of the signature meet in a bucket.
   Buckets with the same members are kept once.
3. Large buckets are cut into blocks, and each task compares two blocks. A
   pair's signatures are compared a few values at a time. As soon as the
   posterior probability that the pair reaches the threshold falls below
   ``tolerance``, the pair is dropped; the rest are verified exactly on their
   n-gram sets.
4. A task returns link counts and a spanning set of links, never all pairs,
   and connected components give every document its class id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import WordReader, Words, grams, mixed, read_table, slices, stored
from marketlens.operators.components import connected_components


@dataclass(frozen=True)
class JaccardSettings:
    """What counts as similar, and how candidates are found.

    With 25 bands of 5 values, a pair exactly at a similarity of 0.8 is
    missed with a probability of 0.00005, and more similar ones less often.
    """

    ngram: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tolerance: float = 1e-4
    step: int = 25
    block_rows: int = 512
    block_bytes: int = 4 << 20

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows


def least_matches(settings: JaccardSettings, compared: int) -> int:
    """Fewest equal values, of ``compared``, that keep a pair in play.

    With a uniform prior the similarity after m of n matches follows
    Beta(m + 1, n - m + 1); its mass above the threshold is the binomial sum.
    """
    t, n, mass = settings.threshold, compared, 0.0
    for m in range(n + 1):
        mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if mass >= settings.tolerance:
            return m
    return n


def ngram_hashes(words: Words, exact: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's word n-grams, and where each row's begin.

    A row of fewer than ``n`` words has one: all its words. A row without any
    word has its exact text (``exact``) instead, so it equals only its copies.
    """
    hashes, at = grams(words, n)
    count = np.diff(words.rows)
    rows = np.searchsorted(words.rows, at, side="right") - 1
    few = np.flatnonzero(count < n)
    whole = exact[few].astype(np.uint64)
    for i in range(n - 1):
        longer = count[few] > i
        whole[longer] = (whole[longer] * np.uint64(i > 0) * np.uint64(0xD6E8FEB86659FD93)
                         + words.hashes[words.rows[few][longer] + i])
    hashes, rows = np.concatenate([hashes, mixed(whole)]), np.concatenate([rows, few])
    order = np.argsort(rows, kind="stable")
    return hashes[order], np.searchsorted(rows[order], np.arange(len(count) + 1))


def _sequence_hash(words: Words, exact: np.ndarray, factor: int) -> np.ndarray:
    """One value for each row's whole sequence of words."""
    place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], np.diff(words.rows))
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(mixed(words.hashes ^ (place.astype(np.uint64) * np.uint64(factor))), out=sums[1:])
    total = sums[words.rows[1:]] - sums[words.rows[:-1]]
    none = np.diff(words.rows) == 0
    total[none] = exact[none].astype(np.uint64) * np.uint64(factor)
    return mixed(total).view(np.int64)


def _sketcher(settings: JaccardSettings):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, random = WordReader(), np.random.default_rng(7)
        flips = random.integers(1 << 32, size=settings.hashes, dtype=np.uint32)
        factors = random.integers(1 << 32, size=settings.hashes, dtype=np.uint32) | np.uint32(1)
        for part in slices(batches, "text"):
            words, exact = reader.read(part.column("text")), part.column("exact").to_numpy()
            hashes, rows = ngram_hashes(words, exact, settings.ngram)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.stack([np.minimum.reduceat((short ^ f) * m, rows[:-1])
                              for f, m in zip(flips, factors, strict=True)], axis=1)
            bands = np.zeros((len(least), settings.bands), dtype=np.uint64)
            bands += np.arange(settings.bands, dtype=np.uint64)
            for i in range(settings.band_rows):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, i::settings.band_rows])
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("key"),
                pa.array(_sequence_hash(words, exact, 0xA0761D6478BD642F)),
                pa.array(_sequence_hash(words, exact, 0xE7037ED1A0B428DB)),
                pa.array([x.tobytes() for x in least.astype(np.uint16)], pa.binary()),
                pa.ListArray.from_arrays(
                    np.arange(len(least) + 1, dtype=np.int32) * settings.bands,
                    bands.reshape(-1).view(np.int64)),
            ], names=["id", "key", "same_a", "same_b", "signature", "bands"])
    return sketch


def _candidate_pairs(table: pa.Table, settings: JaccardSettings) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block that no lower bucket compares and that survive the pruning."""
    n, bucket = table.num_rows, table.column("bucket")[0].as_py()
    side, i, j = table.column("side").to_numpy(), *np.triu_indices(n, 1)
    met = np.zeros((n, n), dtype=bool)
    lists = table.column("buckets").combine_chunks()
    of = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    ids = lists.flatten().to_numpy()
    lower = ids < bucket
    of, ids = of[lower], ids[lower]
    order = np.argsort(ids, kind="stable")
    for same in np.split(of[order], np.flatnonzero(np.diff(ids[order])) + 1):
        if len(same) > 1:
            met[np.ix_(same, same)] = True
    here = ~met[i, j]
    if table.column("low")[0].as_py() != table.column("high")[0].as_py():  # rows of one side meet in its own block
        here &= side[i] != side[j]
    i, j = i[here], j[here]
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()),
                               dtype=np.uint16).reshape(n, settings.hashes)
    matches = np.zeros(len(i), dtype=np.int32)
    for start in range(0, settings.hashes, settings.step):
        stop = min(start + settings.step, settings.hashes)
        part = np.ascontiguousarray(signatures[:, start:stop])
        matches += (part[i] == part[j]).sum(axis=1, dtype=np.int32)
        alive = matches >= least_matches(settings, stop)
        i, j, matches = i[alive], j[alive], matches[alive]
    return i, j


def _verified(table: pa.Table, i: np.ndarray, j: np.ndarray, settings: JaccardSettings):
    """The pairs whose n-gram sets reach the threshold."""
    used = np.unique(np.concatenate([i, j]))
    table = table.take(pa.array(used))
    i, j = np.searchsorted(used, i), np.searchsorted(used, j)
    words = WordReader().read(table.column("text").combine_chunks())
    hashes, rows = ngram_hashes(words, table.column("exact").to_numpy(), settings.ngram)
    ids = np.unique(hashes, return_inverse=True)[1]
    sets = [np.unique(ids[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    sizes, good = np.array([len(x) for x in sets]), np.zeros(len(i), dtype=bool)
    mark = np.zeros(len(hashes), dtype=bool)
    starts = np.flatnonzero(np.diff(i, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(i)], strict=True):
        mine, partners = sets[i[a]], j[a:b]
        mark[mine] = True
        ends = np.cumsum(sizes[partners])
        common = np.add.reduceat(mark[np.concatenate([sets[p] for p in partners])],
                                 ends - sizes[partners], dtype=np.int64)
        good[a:b] = common >= settings.threshold * (len(mine) + sizes[partners] - common) - 1e-9
        mark[mine] = False
    return used[i[good]], used[j[good]]


def _comparer(settings: JaccardSettings):
    def compare(table: pa.Table) -> pa.Table:
        nodes, sizes = table.column("node").to_numpy(), table.column("copies").to_numpy()
        i, j = _candidate_pairs(table, settings)
        if len(i):
            i, j = _verified(table, i, j, settings)
        links = np.zeros(len(nodes), dtype=np.int64)
        np.add.at(links, i, sizes[j])
        np.add.at(links, j, sizes[i])
        root = np.arange(len(nodes))
        while len(i):  # the least row reachable over links inside this block
            least = np.minimum(root[i], root[j])
            if (root[i] == least).all() and (root[j] == least).all():
                break
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})
    return compare


def jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 settings: JaccardSettings | None = None) -> DataFrame:
    """Join ``docs`` with itself on word n-gram similarity; one row per document.

    Returns ``id``, ``key`` (a hash of id and text that names the row),
    ``class_id`` (least id that the document is connected to through links),
    ``n_links`` (other documents that reach the threshold with it, copies
    included), ``n_copies`` (documents with the same words, itself included)
    and ``keep`` (true for the one document of its class to keep).

    Null text counts as empty. Texts without any word link only to exact
    copies. A null id sorts after all others and stands as class id only
    where no member has one. Rows alike in both id and text are one document:
    they are all kept or all dropped. Other columns are not read.
    """
    settings = settings or JaccardSettings()
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("id", "text").alias("key"), F.xxhash64("text").alias("exact"))
    id_type = base.schema["id"].dataType.simpleString()
    sketches = stored(base.mapInArrow(
        _sketcher(settings), f"id {id_type}, key bigint, same_a bigint, same_b bigint, "
                             "signature binary, bands array<bigint>"), "sketches")
    first = F.struct(F.col("id").isNull().alias("no_id"), F.col("id"), F.col("key"))
    classes = sketches.groupBy("same_a", "same_b").agg(
        F.min(first).alias("first"), F.count("*").alias("copies"))
    # One row of each class stands for it, and brings its signature along.
    nodes = stored(sketches.select("key", "same_a", "same_b", "signature", "bands")
                   .join(classes.select("same_a", "same_b", "first", "copies",
                                        F.col("first.key").alias("key")),
                         ["same_a", "same_b", "key"])
                   .dropDuplicates(["key"]).withColumnRenamed("key", "node"), "text-classes")
    links = _links(base, nodes, settings)
    groups = connected_components(links, "node", "root")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "first").join(groups, "node").join(totals, "node")
    best = linked.groupBy("component").agg(F.min("first").alias("best"))
    linked = stored(linked.join(best, "component").select("node", "links", "best"), "linked-texts")
    decided = nodes.select("same_a", "same_b", "node", "first", "copies").join(linked, "node", "left")
    best = F.coalesce("best", "first")
    decided = decided.select("same_a", "same_b", "copies", best.alias("best"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sketches.select("id", "key", "same_a", "same_b").join(decided, ["same_a", "same_b"])
            .select("id", "key", F.col("best.id").alias("class_id"), "n_links",
                    F.col("copies").alias("n_copies"), (F.col("key") == F.col("best.key")).alias("keep")))


def _links(base: DataFrame, nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Verified links between text classes: counts, and a spanning set of edges."""
    met = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = met.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
    # Texts that are alike meet in many bands; a set of members is compared once.
    buckets = buckets.filter("members > 1").groupBy("members", "who").agg(
        F.min("bucket").alias("bucket")).select("bucket")
    met = stored(met.join(stored(buckets, "buckets"), "bucket"), "bucket-members")
    found = (nodes.select("node", "copies", "signature")
             .join(met.groupBy("node").agg(F.sort_array(F.collect_list("bucket")).alias("buckets")), "node"))
    texts = base.select(F.col("key").alias("node"), "text", "exact").join(found, "node").dropDuplicates(["node"])
    texts = stored(texts, "candidate-texts")
    sizes = texts.select(F.explode("buckets").alias("bucket"), F.octet_length("text").alias("n")).groupBy(
        "bucket").agg(F.greatest(F.ceil(F.count("*") / settings.block_rows),
                                 F.ceil(F.sum("n") / settings.block_bytes)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", "bucket"), F.col("parts")).cast("int")
    blocks = (texts.withColumn("bucket", F.explode("buckets")).join(sizes, "bucket")
              .withColumn("side", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    return stored(blocks.select("bucket", "low", "high", "side", "node", "copies", "exact",
                                "signature", "buckets", "text")
                  .groupBy("bucket", "low", "high")
                  .applyInArrow(_comparer(settings), "node bigint, links bigint, root bigint"), "links")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document in the corpus."""
    found = jaccard_join(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "n_copies", "keep")
