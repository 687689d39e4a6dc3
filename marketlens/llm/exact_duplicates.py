"""Exact deduplication as a stateful stream.

Documents arrive as a stream of files. Disk-backed keyed state (RocksDB)
keeps, for every text digest ever seen, how often it came and which document
stays, with the file and row where its content lies. The state never
expires, so a copy is caught however late it arrives. Digests that came more
than once are then checked on the full bytes of their texts.

All steps are DataFrame and Structured Streaming operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import lower_ascii, stored
from marketlens.session import run_folder

# State on disk. Many small stores are usual here, so none reserves disk space ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A text with more copies has them dealt over several tasks.
LARGE_GROUP, PARTS = 1000, 32


def normalised(text: Column) -> Column:
    """What two texts must share to count as equal: all but the case of A-Z."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _start(stream: DataFrame, folder: str) -> None:
    """Run the stream over all files that have arrived, then stop."""
    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={number}")

    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        (stream.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def copy_groups(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text",
                folder: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Bring the state up to date with the Parquet files under ``path``.

    Returns one row per digest: ``digest``, ``group_size``, ``keep_id`` (the
    largest id; null only where no copy has one) and ``file`` and ``row``,
    where that document's content lies. Calling again with the same
    ``folder`` reads new files only.
    """
    folder = folder or run_folder(spark, "exact-duplicates")
    source = spark.read.parquet(path)
    glob = f"{path[:-1]}[{path[-1]}]"  # the stream source takes a single file only as a pattern
    stream = spark.readStream.schema(source.select(id_col, text_col).schema).parquet(glob).select(
        digest(normalised(F.col(text_col))).alias("digest"),
        F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("content"))
    _start(stream.groupBy("digest").agg(F.count("*").alias("group_size"), F.max("content").alias("content")), folder)
    fields = source.select(id_col).schema[0].dataType.simpleString()
    groups = spark.read.schema(f"digest string, group_size bigint, content struct<id:{fields},file:string,row:bigint>"
                               ).parquet(f"{folder}/groups")
    latest = groups.groupBy("digest").agg(F.max(F.struct("group_size", "content")).alias("last"))
    return latest.select("digest", "last.group_size", F.col("last.content.id").alias("keep_id"),
                         "last.content.file", "last.content.row")


def _differing(docs: DataFrame, groups: DataFrame, large_group: int) -> DataFrame:
    """Digests that stand for several texts.

    Equal digests must mean equal bytes: the least and greatest text of a
    group are the same. The copies of a large group are compared in parts,
    each of which passes on two texts.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    few = groups.filter(F.col("group_size").between(2, large_group)).select("digest")
    many = stored(groups.filter(F.col("group_size") > F.greatest(F.lit(1), F.lit(large_group))).select("digest", part),
                  "large-groups")
    found = [docs.join(keys, keys.columns, "left_semi").groupBy("digest").agg(
        (F.min("text") == F.max("text")).alias("equal")) for keys in (few, many)]
    return found[0].unionByName(found[1]).filter("NOT equal").select("digest")


def mark_copies(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text",
                folder: str | None = None, digest: Callable[[Column], Column] = sha256,
                large_group: int = LARGE_GROUP) -> DataFrame:
    """One row per document under ``path``: which document of its equal texts stays.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The largest id stays. Rows that repeat the largest id all count
    as kept; without any id in a group, none is. Other columns are not read.
    """
    groups = stored(copy_groups(spark, path, id_col, text_col, folder, digest), "copy-groups")
    docs = spark.read.parquet(path).select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"),
                                           (F.col("_metadata.row_index") % PARTS).alias("part"))
    docs = docs.select("id", "text", "part", digest(F.col("text")).alias("digest"))
    differing = stored(_differing(docs, groups, large_group), "digest-collisions")
    groups = groups.select("digest", "group_size", "keep_id")
    found = docs.select("id", "digest").join(groups, "digest")
    if not differing.isEmpty():
        apart = docs.drop("part").join(differing, "digest", "left_semi")
        exact = apart.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
        found = found.join(differing, "digest", "left_anti").unionByName(
            apart.join(exact, ["digest", "text"]).select("digest", "id", "group_size", "keep_id"))
    return found.select("id", "keep_id", "group_size",
                        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "digest")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    found = mark_copies(spark, f"{folder.rstrip('/')}/documents.parquet")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))
