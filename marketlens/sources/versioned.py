"""Keyed tables in versions, of which a merge rewrites only the partitions it touches.

A table is a folder with the rows of each write in a folder of its own, and one
manifest a version. The manifest names the folder that holds each (country,
account). A merge writes the accounts with new rows to a new folder, then a
manifest that points to it for these accounts and to the old folders for all
others. Readers take the newest manifest, so they never see half a merge, and a
merge that was interrupted leaves no trace in what they read.

Partition folders are named by a hash, and the columns stay in the files: an
empty account and a missing one keep apart.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import landed

PARTITION = ("country", "account")
MANIFEST = "version int, part string, country string, account string, folder string"


def _part(df: DataFrame) -> DataFrame:
    """Add the name of each row's partition."""
    fields = F.to_json(F.struct(*PARTITION), {"ignoreNullFields": "false"})
    return df.withColumn("part", F.substring(F.sha2(fields, 256), 1, 24))


class VersionedTable:
    """The table in ``folder``, with rows of ``schema`` and one row for each of ``keys``.

    A key stays in its partition: the rows of a report file share its country and
    account.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: tuple[str, ...]) -> None:
        self.spark, self.folder, self.schema, self.keys = spark, folder.rstrip("/"), schema, list(keys)

    def manifest(self, version: int | None = None) -> DataFrame:
        """Where the partitions of a version lie; the newest one unless ``version`` is given."""
        try:
            rows = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifests/*")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST)
        if version is None:
            version = rows.agg(F.max("version")).first()[0]
        return rows.filter(F.col("version") == version)

    def read(self, version: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The rows of a version, or those of the partitions (column ``part``) in ``only``."""
        places = self.manifest(version)
        if only is not None:
            places = places.join(only.select("part"), "part", "left_semi")
        paths = [f"{self.folder}/{r['folder']}/part={r['part']}" for r in places.select("folder", "part").collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Replace stored keys by ``rows``, add new keys, delete nothing; returns the merged table.

        Of rows with equal keys, any one counts. Two merges at once can't both
        succeed, since each version has one manifest.
        """
        new = landed(_part(rows.select(*self.schema.names).dropDuplicates(self.keys)), "merge-rows")
        touched = landed(new.select("part", *PARTITION).distinct(), "merge-partitions")
        if touched.isEmpty():
            return self.read()
        before = self.manifest()
        last = before.agg(F.max("version")).first()[0]
        kept = _part(self.read(last, touched)).join(new.select(*self.keys), self.keys, "left_anti").select(*new.columns)
        name = f"rows-{uuid.uuid4().hex}"
        kept.unionByName(new).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.folder}/{name}")
        version = 0 if last is None else last + 1
        manifest = (before.join(touched.select("part"), "part", "left_anti").select("part", *PARTITION, "folder")
                    .unionByName(touched.withColumn("folder", F.lit(name))))
        # One file, so that the version appears as a whole.
        (manifest.select(F.lit(version).alias("version"), "part", *PARTITION, "folder").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.folder}/manifests/{version:09}"))
        return self.read(version)
