"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import run_folder


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the distinct edges of a round; return the copy and a digest of its content."""
    spark, path = edges.sparkSession, run_folder(edges.sparkSession, "components")
    edges.distinct().write.parquet(path)
    kept = spark.read.schema(edges.schema).parquet(path)
    total = kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return kept, tuple(total)


def _least(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the least of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``edges`` with the least node it is connected to.

    Returns ``node`` and ``component``. Nulls join nothing. Each round links
    larger neighbours, then smaller ones, to the least neighbour (large-star
    and small-star steps), which ends after about log(nodes) rounds however
    long the chains are. Every round is written to shared storage, so a lost
    executor repeats one round at most.
    """
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    loops = pairs.filter("u = v").select("u").distinct()
    current, digest = _stored(pairs.filter("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    while digest[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = _least(large)
        small = (large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        current, after = _stored(small)
        if after == digest:
            break
        digest = after
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(
        F.min("component").alias("component"))
