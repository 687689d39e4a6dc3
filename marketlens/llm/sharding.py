"""Minimax sharding: contiguous shards over ordered groups of equal texts.

Groups stand in the order of a hash of their text and are never split. The
smallest shard capacity that still fits all groups is found by binary search;
each candidate is checked greedily, and the shards are cut there.

The search never holds all groups. The driver sees sums over ranges of the
hash, and only ranges in which a cut could fall are read again in finer
steps, until every cut lies between two groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import ranked, read_table, stored

SHARDS = 40
ROW_BYTES = 16  # what a row takes besides its text


@dataclass
class Ranges:
    """Ordered hash ranges with their total sizes. ``single`` marks those with one group."""

    start: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    single: np.ndarray

    def cuts(self, capacity: float, shards: int, divisible: bool) -> np.ndarray | None:
        """Greedy cuts as running totals, or None if the groups don't fit.

        Ranges of several groups are kept whole, or cut anywhere if ``divisible``.
        """
        ends = np.concatenate([[0], np.cumsum(self.size)])
        at, found = 0.0, []
        for _ in range(shards):
            to = at + capacity
            i = int(np.searchsorted(ends, to, side="right")) - 1
            if i < len(self.size) and (self.single[i] or not divisible):
                to = ends[i]
            if to <= at < ends[-1]:
                return None
            at = min(to, ends[-1])
            found.append(at)
        return np.array(found) if at >= ends[-1] else None

    def capacity(self, shards: int, divisible: bool) -> int:
        """The smallest whole capacity that fits."""
        low, high = int(self.size.sum()) // shards, int(self.size.sum())
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.cuts(middle, shards, divisible) is not None else (middle + 1, high)
        return low


def _sums(groups: DataFrame, bits: int) -> list:
    """Total size of each range of ``bits`` bits, and whether it has one group."""
    return (groups.groupBy(F.shiftright("group", bits).alias("range"))
            .agg(F.sum("size").alias("size"), (F.min("group") == F.max("group")).alias("single"))
            .select("range", F.lit(bits).alias("bits"), "size", "single").collect())


def smallest_capacity(groups: DataFrame, shards: int, first_bits: int = 16,
                      step_bits: int = 8) -> tuple[int, list[int]]:
    """The minimax capacity over ``group`` (a 64-bit hash) and ``size``, and where shards begin.

    The driver holds 2**first_bits sums and the finer ones around the cuts.
    """
    rows = _sums(groups, 64 - first_bits)
    while True:
        rows.sort(key=lambda r: r["range"] << r["bits"])
        ranges = Ranges(np.array([r["range"] << r["bits"] for r in rows], dtype=np.int64),
                        np.array([r["bits"] for r in rows]), np.array([r["size"] for r in rows], dtype=np.int64),
                        np.array([r["single"] for r in rows], dtype=bool))
        least, enough = (ranges.capacity(shards, divisible) for divisible in (True, False))
        # For any capacity between the two, cut j lies between these running totals.
        early = ranges.cuts(least, shards, divisible=False)
        late = ranges.cuts(enough, shards, divisible=True)
        ends = np.cumsum(ranges.size)
        if early is None:
            early = _stalled(ranges, least, shards)
        open_ = np.zeros(len(rows), dtype=bool)
        for a, b in zip(early, late, strict=True):
            open_ |= (ends > a) & (ends - ranges.size < b)
        open_ &= ~ranges.single
        if least == enough or not open_.any():
            cuts = ranges.cuts(enough, shards, divisible=False)
            inner = np.searchsorted(ends, cuts[cuts < ends[-1]], side="right")
            return enough, ranges.start[inner].tolist()
        finer = []
        for bits in sorted({int(b) for b in ranges.bits[open_]}):
            chosen = [r["range"] for r, o in zip(rows, open_, strict=True) if o and r["bits"] == bits]
            finer += _sums(groups.filter(F.shiftright("group", bits).isin(chosen)), max(bits - step_bits, 0))
        rows = [r for r, o in zip(rows, open_, strict=True) if not o] + finer


def _stalled(ranges: Ranges, capacity: int, shards: int) -> np.ndarray:
    """Greedy cuts at a capacity too small for whole ranges: they stop where it no longer fits."""
    ends = np.concatenate([[0], np.cumsum(ranges.size)])
    found, at = [], 0
    for _ in range(shards):
        at = int(ends[np.searchsorted(ends, at + capacity, side="right") - 1])
        found.append(at)
    return np.array(found)


@dataclass(frozen=True)
class ShardPlan:
    """Groups with a shard of their own, and where the other shards begin."""

    alone: list[int]
    begins: list[int]
    capacity: int

    def shard(self, group: Column) -> Column:
        """The shard of a text hash."""
        begins = F.array(*[F.lit(b) for b in self.begins]).cast("array<bigint>")
        place = F.size(F.filter(begins, lambda b: b <= group)) + len(self.alone)
        for i, own in enumerate(self.alone):
            place = F.when(group == own, i).otherwise(place)
        return place.cast("int")


def text_group(text: Column) -> Column:
    """Equal texts share this hash; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def plan_shards(groups: DataFrame, shards: int = SHARDS) -> ShardPlan:
    """Plan ``shards`` shards over rows of ``group`` and ``size``.

    A group larger than an even share gets a shard of its own (there are
    fewer of them than shards), so the others stay near equal.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    largest = (groups.groupBy("group").agg(F.sum("size").alias("size"))
               .orderBy(F.desc("size"), "group").limit(shards).collect())
    alone: list[int] = []
    for row in largest:
        if len(alone) == shards - 1 or row["size"] * (shards - len(alone)) <= total:
            break
        alone.append(row["group"])
        total -= row["size"]
    if not total:
        return ShardPlan(alone, [], 0)
    capacity, begins = smallest_capacity(groups.filter(~F.col("group").isin(alone)) if alone else groups,
                                         shards - len(alone))
    return ShardPlan(alone, begins, capacity)


def assign_shards(docs: DataFrame, text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """``docs`` with the column ``shard``, replacing one of that name. Null text counts as empty."""
    groups = stored(docs.select(text_group(F.col(text_col)).alias("group"),
                                text_size(F.col(text_col)).alias("size")), "shard-sizes")
    return docs.withColumn("shard", plan_shards(groups, shards).shard(text_group(F.col(text_col))))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards have near equal sizes in bytes."""
    text = F.col("text")
    rows = stored(read_table(spark, folder, "documents").select(
        "doc_id", text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_group(text).alias("group")), "shard-rows")
    plan = plan_shards(rows.select("group", "size"))
    placed = ranked(rows.withColumn("shard", plan.shard(F.col("group"))), ["shard"], ["doc_id", "group"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
