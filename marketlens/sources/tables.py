"""Reading the input tables of a report store."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Tables of a seller's report store.
REPORT_TABLES = ("report_files", "settlement_lines", "ad_lines", "product_codes",
                 "txn_rules", "header_map", "report_contents")
LOOKUP_TABLES = ("product_codes", "txn_rules", "header_map")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def lookups_setting(folder: str) -> str:
    """The session setting that names the pinned lookup snapshot of a report store."""
    return f"marketlens.lookups.{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:24]}"


class ReportStore:
    """Lazy access to the tables of one report store folder.

    ``given`` tables take the place of stored ones. While a lookup snapshot is
    pinned, lookup tables come from it.
    """

    def __init__(self, spark: SparkSession, folder: str, **given: DataFrame):
        self.spark = spark
        self.folder = folder
        self.given = given

    def __getattr__(self, name: str) -> DataFrame:
        if name in REPORT_TABLES and name in self.given:
            return self.given[name]
        if name in REPORT_TABLES:
            pinned = name in LOOKUP_TABLES and self.spark.conf.get(lookups_setting(self.folder), None)
            return self.spark.read.parquet(f"{pinned}/{name}") if pinned else read_table(self.spark, self.folder, name)
        raise AttributeError(name)
