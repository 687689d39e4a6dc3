"""Jobs on raw report files: their lines, and the finished reports made from them.

The table ``report_contents`` holds a folder of files as (file_name, content).
Files in a folder of their own are read alike: pass the result of
``sources.files.read_report_folder`` to ``finished_reports``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import ads
from marketlens.operators import settlement
from marketlens.plans.common import ad_fact, cube, store
from marketlens.session import landed, run_folder
from marketlens.sources.files import decode_report_files
from marketlens.sources.tables import ReportStore

REPORT_KEYS = ("country", "account", "model_no", "asin")


def decoded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files, and one row with an ``error`` for each that can't be read."""
    return decode_report_files(store(spark, folder).report_contents.withColumnRenamed("file_name", "path"))


def readable_lines(decoded: DataFrame) -> DataFrame:
    """Write the decoded files, so that they are read once, and the list of
    unreadable ones beside them; return the lines of the others."""
    kept = landed(decoded, "decoded-files")
    kept.filter("error IS NOT NULL").select("file_name", "error").write.parquet(
        run_folder(decoded.sparkSession, "unreadable-files"))
    return kept.filter("error IS NULL").drop("error")


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty line of every readable file; a file listed twice counts once."""
    return readable_lines(decoded_files(spark, folder)).select("file_name", "line_no", "cells").distinct()


def decode_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files with the character encoding each file turned out to have."""
    return readable_lines(decoded_files(spark, folder)).filter("encoding != 'xlsx'").distinct()


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the first sheet of every workbook, its header on the first row."""
    return (readable_lines(decoded_files(spark, folder)).filter("encoding = 'xlsx'")
            .select("file_name", "line_no", "cells").distinct())


def _figures(report: str, rows: DataFrame) -> DataFrame:
    """One row per figure of a report."""
    keys = [k for k in REPORT_KEYS if k in rows.columns]
    measures = [c for c in rows.columns if c not in keys]
    long = rows.select(*keys, *[F.col(c).cast("double") for c in measures]).unpivot(keys, measures, "measure", "value")
    return long.select(F.lit(report).alias("report"), *[
        (F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in REPORT_KEYS], "measure", "value")


def finished_reports(decoded: DataFrame, header_map: DataFrame, txn_rules: DataFrame,
                     product_codes: DataFrame) -> DataFrame:
    """Product and campaign KPIs, spend by model and the settlement summary, as single figures.

    The lookup tables come from the caller, for example from a database. The
    settlement summary is also written with display labels.
    """
    spark, lines = decoded.sparkSession, readable_lines(decoded).drop("encoding")
    st = ReportStore(spark, "", settlement_lines=lines, ad_lines=lines, header_map=header_map,
                     txn_rules=txn_rules, product_codes=product_codes)
    summary = landed(settlement.settlement_summary(cube(st)), "summary-rows")
    settlement.display_labelled_columns(summary).write.parquet(f"{run_folder(spark, 'labelled-summary')}/labelled")
    reports = {
        "product_ad_kpis": ads.product_ad_kpis(ad_fact(st, ["A"]), product_codes),
        "campaign_ad_kpis": ads.campaign_ad_kpis(ad_fact(st, ["V"]), product_codes, kind="V"),
        "ad_spend_by_model": ads.ad_spend_by_model(ad_fact(st), product_codes),
        "settlement_summary": summary,
    }
    return reduce(DataFrame.unionByName, [_figures(name, rows) for name, rows in reports.items()])


def reports_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The finished reports from the raw files and lookup tables of a store."""
    st = store(spark, folder)
    return finished_reports(decoded_files(spark, folder), st.header_map, st.txn_rules, st.product_codes)
