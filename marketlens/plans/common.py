"""Shared building blocks of the jobs: the facts of one report store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.operators.settlement import SettlementCube
from marketlens.schemas import AD_KINDS, SETTLEMENT_MEASURES
from marketlens.sources import lines as L
from marketlens.sources.tables import ReportStore


def store(spark: SparkSession, folder: str) -> ReportStore:
    return ReportStore(spark, folder)


def ad_fact(st: ReportStore, kinds=AD_KINDS) -> DataFrame:
    """The typed ad fact, read only from files of ``kinds`` (pruned at the scan)."""
    lines = st.ad_lines
    if tuple(kinds) != tuple(AD_KINDS):
        lines = lines.filter(names.of_kinds(F.col("file_name"), kinds))
    return L.load_ad_reports(lines, st.header_map)


def settlement_fact(st: ReportStore, *columns: str) -> DataFrame:
    """The typed settlement fact, with all report columns or only ``columns``."""
    return L.load_settlements(st.settlement_lines, st.header_map, columns or L.SETTLEMENT_TARGETS)


def cube(st: ReportStore, literal: bool = False) -> SettlementCube:
    fact = settlement_fact(st, "type", "sku", "description", *SETTLEMENT_MEASURES)
    return SettlementCube(fact, st.txn_rules, st.product_codes, literal=literal)


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by country and account.

    The partition columns are copies, since a folder name can't tell an empty
    account from a missing one. The rebalance hint lets AQE split a hot account across tasks and merge
    small ones, so file sizes stay even when one account dominates.
    """
    (df.withColumns({"country_part": F.col("country"), "account_part": F.col("account")})
     .hint("rebalance", "country", "account")
     .write.mode(mode).partitionBy("country_part", "account_part").parquet(path))


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written by ``write_partitioned`` in ``like``'s schema."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
