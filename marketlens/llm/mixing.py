"""Mix sources to target weights by subset-sum budget fitting.

Each source has a budget of words. Its documents are counted by exact length;
most of the budget is spread over all lengths alike, and a bounded knapsack
picks lengths that fill the rest to the word where that is possible. Which
documents of a length are taken follows from a seeded hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import ranked, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in code-point order, null last. The mix
    holds ``total`` times all words, and no document more than ``repeats`` times."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    total: float = 1.5
    repeats: int = 2
    seed: int = 17


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    A source can't give more than ``repeats`` times its size; what it leaves
    over goes to the others by weight. Sources fill up in the order of size
    per weight, so one pass over running sums finds the shares.
    """
    # One row per source, in one task: it sorts on disk if there are many.
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    rows = sizes.withColumn("weight", F.get(weights, (F.row_number().over(every) - 1) % len(settings.weights)))
    rows = rows.withColumn("most", F.col("source_size") * float(settings.repeats))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    rows = (rows.withColumn("budget", F.sum("source_size").over(whole) * settings.total)
            .withColumn("before", F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    share = (F.col("budget") - F.col("before")) / F.col("open")
    rows = rows.withColumn("share", F.when(share * F.col("weight") < F.col("most"), share))
    # The first source that isn't full sets the share of all that follow it.
    return rows.withColumn("share", F.first("share", ignorenulls=True).over(
        full.rowsBetween(Window.unboundedPreceding, Window.currentRow))).select(
        "source", "source_size", F.coalesce(F.col("share") * F.col("weight"), F.col("most")).alias("target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, window: int = 1 << 16) -> np.ndarray:
    """How many documents of each length to take so that their sum comes closest below ``budget``.

    The same share of every length goes in first. Whole documents, longest
    first, bring what is left below ``window``; a subset-sum search over the
    remaining counts fills that.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = counts * budget // max(total, 1)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if left <= window or not lengths[i]:
            break
        more = min(int(counts[i] - taken[i]), (left - window // 2) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    reached, steps, limit = 1, [], (1 << (left + 1)) - 1
    for i in np.argsort(-lengths):
        spare, many = int(counts[i] - taken[i]), 1
        while spare > 0 and 0 < lengths[i] <= left and not reached >> left & 1:
            many = min(many, spare)
            steps.append((i, many, reached))
            reached |= reached << (many * int(lengths[i])) & limit
            spare, many = spare - many, many * 2
    at = reached.bit_length() - 1
    for i, many, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += many
            at -= many * int(lengths[i])
    return taken


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Passes over the whole source, then the counts of each length for the rest."""
    lengths, counts = rows["size"].to_numpy(), rows["count"].to_numpy()
    target, size = int(round(rows["target"].iloc[0])), int(rows["source_size"].iloc[0])
    whole = target // size if size else 0
    extra = fit_lengths(lengths, counts, target - whole * size)
    return pd.DataFrame({"source": rows["source"], "size": lengths, "whole": whole, "extra": extra})


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        settings: MixSettings | None = None) -> DataFrame:
    """How often the mix takes each document; one row per row of ``docs``.

    Returns ``id``, ``key`` (a hash of id, source and text), ``source``,
    ``size`` in words, ``source_size``, ``target`` of the source and
    ``times``. Null and blank texts have no words and are never taken. Rows
    alike in id, source and text are interchangeable. Reruns agree.
    """
    settings = settings or MixSettings()
    source, text = F.col(source_col).cast("string"), F.col(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), source.alias("source"), F.xxhash64(F.col(id_col), source, text).alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "mix-rows")
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("count"))
    targets = stored(source_targets(lengths.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")), settings), "mix-targets")
    named = targets.withColumnRenamed("source", "of")
    plan = stored(lengths.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source").applyInPandas(
        _fit, "source string, size bigint, whole bigint, extra bigint"), "mix-plan")
    plan = plan.withColumnsRenamed({"source": "of", "size": "length"})
    placed = ranked(rows.withColumn("order", F.xxhash64("key", F.lit(settings.seed))), ["source", "size"],
                    ["order", "id"], "place")
    times = F.when(F.col("size") > 0, F.col("whole") + (F.col("place") < F.col("extra")).cast("int")).otherwise(0)
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
            .drop("of").join(named, F.col("source").eqNullSafe(F.col("of")))
            .select("id", "key", "source", "size", "source_size", "target", times.cast("bigint").alias("times")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, towards its source's target."""
    found = mix(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("times")).alias("taken"))
