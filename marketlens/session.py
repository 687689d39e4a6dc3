"""Session-level helpers: shared storage, lineage cuts, written lookups and null-safe joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def storage_root(spark: SparkSession) -> str:
    """Shared folder for landed tables and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    setting gets a fresh private folder, so single-machine runs work too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor "
            "can reach before running marketlens jobs on a cluster")
    root = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and continue from there.

    Used where lineage is long or iterative (label propagation rounds, the
    settlement aggregate that every summary branch reads), so a lost executor
    never replays the inputs behind it. The result is computed once (through
    a temporary cache, released after the write) and later plans refer to
    the written copy only.
    """
    storage_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def landed(df: DataFrame, job: str = "lookups") -> DataFrame:
    """Write ``df`` to the storage root and go on from the written table.

    For lookups derived from larger tables. Spark reads the size in bytes from
    the files and chooses the join by it, so no side is broadcast that has
    grown too large.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the keys appear once."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    match = F.lit(True)
    for k in keys:
        match &= left[k].eqNullSafe(named[f"_right_{k}"])
    both = left.join(named, match, how)
    return both.withColumns({k: F.coalesce(left[k], named[f"_right_{k}"]) for k in keys}).drop(
        *[f"_right_{k}" for k in keys])
