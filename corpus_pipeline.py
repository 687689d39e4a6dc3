"""Prepare a document corpus for training, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. Rows that a
stage rejects are gone for all later ones. All stages but the last return the
columns they got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, language, mixing, near_duplicates, sharding
from marketlens.llm.common import read_table, stored

_KEY = "_text_key"


def _drop(docs: DataFrame, rejected: DataFrame, *named_by: str | Column) -> DataFrame:
    """``docs`` without the rows whose hash over ``named_by`` is a ``key`` of ``rejected``."""
    keys = rejected.select(F.col("key").alias(_KEY)).distinct()
    return docs.withColumn(_KEY, F.xxhash64(*named_by)).join(keys, _KEY, "left_anti").drop(_KEY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts unlike any labelled language."""
    model = language.train(docs)
    if not model.langs:
        return docs
    found = language.identify(docs.withColumn("_text", F.col("text")), model, text_col="_text", keep=docs.columns,
                              names=("_lang", "_score", "_entropy", "_accepted"))
    return found.filter("_accepted").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies, and one of rows alike in id and text."""
    text = F.coalesce("text", F.lit(""))  # null text counts as empty there
    found = stored(near_duplicates.jaccard_join(docs).select("key", "keep"), "similar-texts")
    left = _drop(docs, found.filter("NOT keep"), "doc_id", text)
    # Few rows repeat, so only those are moved to find the first of each.
    repeated = stored(found.filter("keep").groupBy("key").count().filter("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return left
    keyed = left.withColumn(_KEY, F.xxhash64("doc_id", text))
    again = keyed.join(repeated.select(F.col("key").alias(_KEY)), _KEY, "left_semi").dropDuplicates([_KEY])
    return _drop(left, repeated, "doc_id", text).unionByName(again.drop(_KEY))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = decontamination.shared_windows(docs, read_table(spark, folder, "benchmark"))
    return _drop(docs, found.filter("n_hit > 0"), "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target.

    Rows alike in id, source and text share what the mix takes of them.
    """
    times = mixing.mix(docs).groupBy(F.col("key").alias(_KEY)).agg(
        F.round(F.sum("times") / F.count("*")).cast("int").alias("_times"))
    key: Column = F.xxhash64("doc_id", F.col("source").cast("string"), "text")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_times")))
    return (docs.withColumn(_KEY, key).join(times.filter("_times > 0"), _KEY)
            .withColumn("_copy", copies).select(*docs.columns))


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
