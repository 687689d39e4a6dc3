"""Which tokens of two tokenizers stand for the same bytes, and how often.

Both tokenizers encode the same text. Where a token of each ends at the same
byte, the text is cut; the tokens between two cuts form a group and are linked
with each other. The count of a linked pair is the number of documents that
hold it.

Counting takes two passes over the texts. The first one finds every distinct
pair. A minimal perfect hash then numbers them without gaps in about three bits
each, so tasks count into plain dense vectors, which are added up along a tree.
The second pass aligns the documents again and looks their pairs up. The hash
gives unknown pairs a number too, so each lookup checks the key kept there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import mixed, read_table, slices, stored
from marketlens.llm.tokenizing import ByteLevelEncoder, PieceTable, byte_signs, ragged, vocabulary_path

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
BUCKET_PAIRS = 1 << 15  # pairs whose part of the hash one task builds
BLOCK = 1 << 16  # counts in one vector that is added up
LOADED_PAIRS = 1 << 23  # pairs whose counts every task may load: 16 bytes each
_DIGEST = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint", "groups_sha256 string")


# Minimal perfect hashing

def _level(keys: np.ndarray, level: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0xD1B54A32D192ED03 % (1 << 64))
    return mixed(keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + seed)


def hash_levels(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash of distinct keys: the sizes of its levels, and their bits.

    Each level has two places a key. A key alone at its place marks it and is
    done; the others go on to the next level.
    """
    sizes, bits = [], [np.zeros(0, dtype=bool)]
    while len(keys):
        size = 2 * len(keys)
        at = (_level(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return sizes, np.concatenate(bits)


class PairHash:
    """Numbers pairs from 0 without gaps; made of the parts that tasks built for their buckets."""

    def __init__(self, sizes: list[list[int]], bits: bytes) -> None:
        self.buckets = len(sizes)
        depth = max(map(len, sizes), default=0)
        self._sizes = np.array([s + [0] * (depth - len(s)) for s in sizes], dtype=np.uint64).reshape(self.buckets, depth)
        self._words = np.frombuffer(bits + bytes(-len(bits) % 8), dtype="<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])
        ends = np.cumsum(self._sizes, dtype=np.int64).reshape(self._sizes.shape)
        self._starts = ends - self._sizes.astype(np.int64)

    def __len__(self) -> int:
        return int(self._before[-1])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some keys that are not in the hash."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, bucket = np.arange(len(keys)), keys % max(self.buckets, 1)
        for level in range(self._sizes.shape[1]):
            sizes = self._sizes[bucket[left], level]
            left, sizes = left[sizes > 0], sizes[sizes > 0]
            at = self._starts[bucket[left], level] + (_level(keys[left], level) % sizes).astype(np.int64)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            there = (self._words[word] >> bit) & np.uint64(1) > 0
            below = self._words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[there]] = (self._before[word] + np.bitwise_count(below))[there]
            left = left[~there]
        return found


# Aligning texts

class Aligner:
    """Aligns texts, each distinct piece once.

    The first tokenizer gets a space and the text, the second one, which adds
    the space itself, the text. Neither has tokens across the pieces.
    """

    def __init__(self, first: bytes, second: bytes, digests: bool = True) -> None:
        import sentencepiece

        self._first = ByteLevelEncoder(first, special_text=True)
        self._second = sentencepiece.SentencePieceProcessor(model_proto=second)
        back = {chr(sign): byte for byte, sign in byte_signs().items()}
        vocabulary = self._first.tokenizer.get_vocab()
        added = {t.content for t in self._first.tokenizer.get_added_tokens_decoder().values()}
        self._first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._first_bytes[i] = token.encode() if token in added else bytes(back[c] for c in token)
        sp = self._second
        self._space = [sp.piece_to_id("▁")]  # alone at the end of a text; an empty text has no tokens
        self._second_bytes = [
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
            for i in range(sp.vocab_size())]
        self.width = len(self._second_bytes)  # a pair is the first id times this, plus the second id
        self._names = list(map(str, range(max(len(self._first_bytes), self.width))))
        self._first_sizes = np.array([len(b) for b in self._first_bytes])
        self._second_sizes = np.array([len(b) for b in self._second_bytes])
        self.table = PieceTable(self._work)
        self.digests = digests
        self.groups: list[str] = []

    def _work(self, texts: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """For every piece: numbers of tokens, groups and links, distinct pairs, and the groups as text."""
        a, n_a = self._first(texts)
        lists = self._second.encode([t[1:] for t in texts], num_threads=1) if texts else []
        lists = [one if text != " " else self._space for one, text in zip(lists, texts, strict=True)]
        n_b = np.fromiter(map(len, lists), np.int64, len(lists))
        b = np.fromiter(chain.from_iterable(lists), np.int64, int(n_b.sum()))
        good = (_spelled(texts, a, n_a, self._first_bytes, self._first_sizes)
                & _spelled(texts, b, n_b, self._second_bytes, self._second_sizes))
        of_a, of_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        a, of_a, b, of_b = a[good[of_a]], of_a[good[of_a]], b[good[of_b]], of_b[good[of_b]]
        end_a, end_b = np.cumsum(self._first_sizes[a]), np.cumsum(self._second_sizes[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        of_group = np.zeros(len(cuts), dtype=np.int64)
        of_group[group_a] = of_a
        piece, pair, times = _links(of_group, group_a, a, group_b, b, self.width)
        n = len(texts)
        if self.digests:
            del self.groups[self.table.used:]  # of pieces that the table forgot
            self.groups += self._written(np.where(good, n_a + n_b, 0), np.append(group_a, group_b), np.append(a, b), len(a))
        one = np.ones(n, dtype=np.int64)
        totals = np.stack([np.where(good, n_a, 0), np.where(good, n_b, 0), np.bincount(of_group, minlength=n),
                           np.bincount(piece, times, n).astype(np.int64), ~good], axis=1)
        held = np.bincount(piece, minlength=n)
        return {"totals": (totals.reshape(-1).astype(np.int64), 5 * one), "pairs": (pair, held), "times": (times, held)}

    def _written(self, sizes: np.ndarray, group: np.ndarray, ids: np.ndarray, n_first: int) -> list[str]:
        """Each piece's groups as text; ``sizes`` has the number of its tokens, those of both sides."""
        order = np.argsort(group, kind="stable")
        group, second = group[order], order >= n_first
        after = np.where(np.diff(group) != 0, 2, np.diff(second.astype(np.int8)))  # what stands between two tokens
        parts = [""] * (2 * len(ids))
        parts[::2] = map(self._names.__getitem__, ids[order].tolist())
        parts[1:-1:2] = map((",", "|", ";").__getitem__, after.tolist())
        ends = (2 * np.cumsum(sizes)).tolist()
        return ["".join(parts[i:max(i, j - 1)]) for i, j in zip([0, *ends], ends, strict=False)]

    def read(self, texts: list[str | None]) -> Aligned:
        """Align whole texts; null, empty and unfaithfully encoded ones have no tokens."""
        numbers, rows = self.table.read(f" {t}" if t else "" for t in texts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(rows))
        totals = self.table.values("totals", numbers).reshape(-1, 5)
        sums = np.stack([np.bincount(text_of, totals[:, i], len(texts)) for i in range(5)], axis=1).astype(np.int64)
        sums[sums[:, 4] > 0] = 0
        keep = (sums[:, 0] > 0)[text_of]
        digests, named = [], map(self.groups.__getitem__, numbers.tolist())
        for n, length in zip(sums[:, 0], np.diff(rows).tolist(), strict=True) if self.digests else ():
            joined = ";".join(islice(named, length))
            digests.append(hashlib.sha256(joined.encode()).hexdigest() if n else "")
        # A piece counts once in each text, with the number of times it stands there.
        keys, copies = _counted(text_of[keep] << 32 | numbers[keep])
        text_of, numbers = keys >> 32, keys & 0xFFFFFFFF
        held = self.table.lengths("pairs", numbers)
        return Aligned(self.width, sums[:, :4], digests, np.repeat(text_of, held), self.table.values("pairs", numbers),
                       self.table.values("times", numbers) * np.repeat(copies, held))


@dataclass
class Aligned:
    """Aligned texts: totals and digests by text, and their links, which may repeat a pair."""

    width: int
    totals: np.ndarray
    digests: list[str]
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair, and how many of the texts hold it."""
        span = int(self.pair.max(initial=0)) + 1
        return _counted(_counted(self.text * span + self.pair)[0] % span)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def _spelled(texts: list[str], ids: np.ndarray, counts: np.ndarray, known: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which texts their tokens spell byte by byte."""
    tokens, ends = [known[i] for i in ids.tolist()], np.cumsum(counts)
    lengths = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
    same = np.diff(np.append(0, np.cumsum(sizes[ids]))[np.append(0, ends)]) == lengths
    if same.all() and b"".join(tokens) == "".join(texts).encode():
        return same
    ends = ends.tolist()
    return np.array([b"".join(tokens[i:j]) == t.encode() for t, i, j in zip(texts, [0, *ends], ends, strict=False)])


def _links(of_group, group_a, a, group_b, b, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, pair and number of all links; repeated tokens of a group are counted before they are paired."""
    (key_a, many_a), (key_b, many_b) = (
        _counted(group << 32 | ids) for group, ids in ((group_a, a), (group_b, b)))
    starts = np.searchsorted(key_b >> 32, key_a >> 32)
    partners = np.searchsorted(key_b >> 32, key_a >> 32, side="right") - starts
    with_b, with_a = ragged(starts, partners), np.repeat(np.arange(len(key_a)), partners)
    piece = of_group[key_a[with_a] >> 32]
    pair = (key_a[with_a] & 0xFFFFFFFF) * width + (key_b[with_b] & 0xFFFFFFFF)
    order = np.lexsort((pair, piece))
    piece, pair, times = piece[order], pair[order], (many_a[with_a] * many_b[with_b])[order]
    first = np.flatnonzero(np.diff(piece, prepend=-1) | np.diff(pair, prepend=-1))
    return piece[first], pair[first], np.add.reduceat(times, first) if len(first) else times


# Counting pairs over all documents

def _find_pairs(tokenizers):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, found, held = Aligner(*tokenizers.value, digests=False), [], 0
        for part in slices(batches, "text"):
            found.append(aligner.read(part.column("text").to_pylist()).distinct())
            held += len(found[-1][0])
            if held > 1 << 21:
                found = [_added(found)]
                held = 2 * len(found[0][0])
                if held > 1 << 22:
                    yield from _pair_batches(found.pop())
                    held = 0
        if found:
            yield from _pair_batches(_added(found))
    return find


def _added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, number = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pairs, np.bincount(number, np.concatenate([n for _, n in found]), len(pairs)).astype(np.int64)


def _pair_batches(found: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(found[0]), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(x[a:a + (1 << 16)]) for x in found], names=["pair", "n"])


def _build_hash(group: pa.Table) -> pa.Table:
    keys = group.column("pair").to_numpy()
    sizes, bits = hash_levels(keys)
    bits = np.packbits(bits, bitorder="little").tobytes()
    ordered = keys[np.argsort(PairHash([sizes], bits)(keys))]
    return pa.table({"bucket": group.column("bucket")[:1], "sizes": [sizes], "bits": [bits], "keys": [ordered.tobytes()]})


def build_hash(pairs: DataFrame, count: int) -> tuple[PairHash, np.ndarray]:
    """The hash of ``count`` distinct pairs, and the pairs by number. Every task builds the part of one bucket."""
    buckets = count // BUCKET_PAIRS * 2 + 1  # odd, so that pairs spread evenly
    rows = (pairs.select("pair", F.pmod("pair", F.lit(buckets)).cast("int").alias("bucket")).groupBy("bucket")
            .applyInArrow(_build_hash, "bucket int, sizes array<bigint>, bits binary, keys binary").collect())
    parts = {r["bucket"]: r for r in rows}
    sizes = [list(parts[i]["sizes"]) if i in parts else [] for i in range(buckets)]
    bits = [np.unpackbits(np.frombuffer(parts[i]["bits"], dtype=np.uint8), count=sum(sizes[i]), bitorder="little")
            for i in sorted(parts)]
    numbers = PairHash(sizes, np.packbits(np.concatenate([np.zeros(0, dtype=np.uint8), *bits]), bitorder="little").tobytes())
    return numbers, np.frombuffer(b"".join(parts[i]["keys"] for i in sorted(parts)), dtype=np.int64)


def _count_vectors(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            np.add.at(counts, shared.value(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        for i in range(0, len(counts), BLOCK):
            if counts[i:i + BLOCK].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i // BLOCK]), pa.array([counts[i:i + BLOCK].tobytes()], pa.binary())], names=["block", "counts"])
    return count


def _sum_vectors(group: pa.Table) -> pa.Table:
    """Add the vectors of one block."""
    counts = sum(np.frombuffer(c.as_buffer(), dtype=np.int64) for c in group.column("counts"))
    return group.slice(0, 1).set_column(1, "counts", pa.array([counts.tobytes()], pa.binary()))


@dataclass
class PairCounts:
    """Counts by pair number, with the pair at each number, and the highest count of each first token."""

    numbers: PairHash
    pairs: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of some pairs; 0 for pairs that no document holds."""
        if not len(self.pairs):
            return np.zeros(len(pairs), dtype=np.int64)
        at = self.numbers(pairs)
        return np.where((at >= 0) & (self.pairs[at] == pairs), self.counts[at], 0)


def count_pairs(found: DataFrame, count: int, width: int) -> PairCounts:
    """Add up the tasks' counts (pair, n) of ``count`` distinct pairs in dense vectors."""
    numbers, pairs = build_hash(found.select("pair").distinct(), count)
    shared = found.sparkSession.sparkContext.broadcast(numbers)
    vectors = found.mapInArrow(_count_vectors(shared), "block bigint, counts binary").withColumn("part", F.spark_partition_id())
    for fan in (1024, 32, 1):  # the tree: no task adds more than a few dozen vectors at a time
        vectors = (vectors.withColumn("part", F.pmod("part", F.lit(fan))).groupBy("block", "part")
                   .applyInArrow(_sum_vectors, "block bigint, counts binary, part int"))
    counts = np.zeros(len(numbers), dtype=np.int64)
    for row in vectors.collect():
        counts[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], dtype=np.int64)
    highest = np.zeros(int(pairs.max(initial=0)) // width + 1, dtype=np.int64)
    np.maximum.at(highest, pairs // width, counts)
    return PairCounts(numbers, pairs, counts, highest)


# Scoring documents

def _row_batch(part: pa.RecordBatch, aligned: Aligned, more: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = {"id": part.column("id")}
    columns |= {n: pa.array(aligned.totals[:, i]) for i, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
    columns |= more | {"groups_sha256": pa.array(aligned.digests, pa.string())}
    return pa.RecordBatch.from_pydict(columns)


def _score(tokenizers, shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, known = Aligner(*tokenizers.value), shared.value
        for part in slices(batches, "text"):
            found = aligner.read(part.column("text").to_pylist())
            counts = known.look_up(found.pair)
            best = found.times * (counts == known.highest[found.pair // found.width])
            sums = [np.zeros(part.num_rows, dtype=np.int64) for _ in range(2)]
            for total, values in zip(sums, (best, counts * found.times), strict=True):
                np.add.at(total, found.text, values)
            yield _row_batch(part, found, {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})
    return score


def _list_links(tokenizers):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        for part in slices(batches, "text"):
            found = aligner.read(part.column("text").to_pylist())
            offsets = pa.array(np.searchsorted(found.text, np.arange(part.num_rows + 1)).astype(np.int32))
            yield _row_batch(part, found, {
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(found.pair)),
                "times": pa.ListArray.from_arrays(offsets, pa.array(found.times))})
    return links


def _score_by_join(rows: DataFrame, tokenizers, found: DataFrame, id_type: str, width: int) -> DataFrame:
    """The same scores where the counts are too many to load: links are joined with them."""
    counts = found.groupBy(F.col("pair").alias("_pair")).agg(F.sum("n").alias("count"))
    counts = counts.withColumn("_a", F.expr(f"_pair div {width}"))
    highest = counts.groupBy("_a").agg(F.max("count").alias("highest"))  # at most a row for each first token
    counts = stored(counts.join(F.broadcast(highest), "_a"), "pair-counts")
    aligned = rows.mapInArrow(_list_links(tokenizers), f"id {id_type}, {_DIGEST[0]}, pairs array<bigint>, "
                              f"times array<bigint>, {_DIGEST[1]}")
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    sums = links.join(counts, F.col("link.pairs") == F.col("_pair")).groupBy("_row").agg(
        F.sum(F.when(F.col("count") == F.col("highest"), F.col("link.times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("link.times")).alias("count_sum"))
    return aligned.join(sums, "_row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first: str | None = None,
          second: str | None = None, loaded_pairs: int = LOADED_PAIRS) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text; one row per row of ``docs``.

    Returns ``id``, the numbers of tokens (``n_a``, ``n_b``), groups and links,
    ``n_best`` (links that are the most frequent ones of their first token, ties
    included), ``count_sum`` (the counts of all links) and the digest of the
    groups. Texts that are null or empty, or whose tokens don't spell them, have
    zeros and an empty digest. Repeated rows count as documents of their own.
    Other columns are not read.

    ``first`` is the path of a byte-level BPE tokenizer (JSON), ``second`` that of
    a sentencepiece model; without them, TOKENIZER_DIR names their folder. Up to
    ``loaded_pairs`` distinct pairs, tasks load all counts; beyond, links are
    joined with the counts.
    """
    spark = docs.sparkSession
    models = []
    for name, path in ((FIRST, first), (SECOND, second)):
        with open(vocabulary_path(name, path), "rb") as file:
            models.append(file.read())
    tokenizers, width = spark.sparkContext.broadcast(models), Aligner(*models).width
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = stored(rows.select("text").mapInArrow(_find_pairs(tokenizers), "pair bigint, n bigint"), "token-pairs")
    count = found.select("pair").distinct().count()
    if count > loaded_pairs:
        return _score_by_join(rows, tokenizers, found, id_type, width)
    shared = spark.sparkContext.broadcast(count_pairs(found, count, width))
    return rows.mapInArrow(_score(tokenizers, shared), f"id {id_type}, {_DIGEST[0]}, n_best bigint, count_sum bigint, {_DIGEST[1]}")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of every document."""
    return align(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
