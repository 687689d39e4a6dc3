"""Lookup tables: product catalogue, transaction rules and header map.

They are read once, from Parquet or from a database over JDBC with
connection details supplied by the caller, and published as read-only
snapshots that every job reads. A catalogue without an ``ord`` column gets
one that is deterministic: rows are sorted by (sku, asin, model_no) and
numbered in that order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_folder
from marketlens.sources.tables import LOOKUP_TABLES, lookups_setting, read_table

_ORDERED = {"product_codes": ("sku", "asin", "model_no"),
            "header_map": ("org_column_name", "new_column_name")}


def with_ord(df: DataFrame, order_by) -> DataFrame:
    """Add a deterministic ``ord`` when the table has none (rows in key order)."""
    if "ord" in df.columns:
        return df
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return ordered.withColumn("ord", F.monotonically_increasing_id())


def read_dimensions(spark: SparkSession, folder: str | None = None, jdbc_url: str | None = None,
                    jdbc_properties: dict | None = None,
                    table_names: dict | None = None) -> dict:
    """Read the three lookup tables from a Parquet folder or a JDBC database.

    ``table_names`` maps each logical name to the database table to read.
    """
    names = {t: t for t in LOOKUP_TABLES}
    names.update(table_names or {})
    out = {}
    for logical, physical in names.items():
        if jdbc_url is not None:
            df = spark.read.jdbc(jdbc_url, physical, properties=dict(jdbc_properties or {}))
        elif folder is not None:
            df = read_table(spark, folder, physical)
        else:
            raise ValueError("give a folder or a jdbc_url")
        if logical in _ORDERED:
            df = with_ord(df, _ORDERED[logical])
        out[logical] = df
    return out


def publish_snapshots(dimensions: dict, folder: str) -> dict:
    """Write each lookup table once under ``folder`` and return readers of the copies."""
    out = {}
    for name, df in dimensions.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = df.sparkSession.read.parquet(path)
    return out


@contextmanager
def pinned_lookups(spark: SparkSession, folder: str, **source) -> Iterator[dict]:
    """Let all jobs on a report store read one snapshot of its lookup tables.

    The tables are read once and published; jobs that are built inside the
    ``with`` block read the copies, even if the originals change meanwhile.
    ``source`` may name a database instead of the store's own tables, as in
    ``read_dimensions``.
    """
    path, setting = run_folder(spark, "lookups-pinned"), lookups_setting(folder)
    before = spark.conf.get(setting, None)
    snapshots = publish_snapshots(read_dimensions(spark, folder=folder, **source), path)
    spark.conf.set(setting, path)
    try:
        yield snapshots
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
