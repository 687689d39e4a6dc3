"""Jobs that write results: report export and the keyed fact merge.

Each job takes a Spark session and the folder of a report store.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.settlement import display_labelled_columns
from marketlens.plans import ads, settlements
from marketlens.plans.common import ad_fact, settlement_fact, store
from marketlens.schemas import COUNTRY_LABEL
from marketlens.session import storage_root
from marketlens.sources.dimensions import pinned_lookups
from marketlens.sources.versioned import VersionedTable

REPORT_KEYS = {
    "product_ad_kpis": ("country", "account", "model_no", "asin"),
    "campaign_ad_kpis": ("country", "account", "model_no"),
    "ad_spend_by_model": ("account", "country", "model_no"),
    "settlement_summary": ("country", "account", "model_no"),
}


def write_report(df: DataFrame, path: str, keys, partitions=("country", "account")) -> None:
    """Write a report to a new folder: partitioned, rows in key order in each file."""
    parts = {f"{p}_part": F.col(p) for p in partitions}  # copies: a folder name can't hold an empty account
    (df.withColumns(parts).hint("rebalance", *[f"`{p}`" for p in partitions])
     .sortWithinPartitions(*[F.col(k) for k in keys])
     .write.mode("errorifexists").partitionBy(*parts).parquet(path))


def _commit_log(out: str) -> str:
    return f"{out}/_exports"


def read_report(spark: SparkSession, out: str, report: str) -> DataFrame:
    """The latest committed export of ``report`` under ``out``."""
    log = spark.read.parquet(_commit_log(out)).filter(F.col("report") == report)
    latest = log.orderBy(F.desc("committed_at"), F.desc("run_id")).select("run_id").first()
    if latest is None:
        raise FileNotFoundError(f"no export of {report} under {out}")
    rows = spark.read.parquet(f"{out}/{latest.run_id}/{report}")
    return rows.drop(*[c for c in rows.columns if c.endswith("_part")])


def export_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the four reports (and a display-labelled summary) under ``out``.

    Every run has a folder of its own, with one folder per report inside,
    partitioned by country and account. Commit records follow once all reports
    are written, so a rerun replaces what ``read_report`` returns without
    deleting anything, and an interrupted run leaves the last export in place. All
    reports use one snapshot of the lookup tables. Returns the rows written per
    (report, country, account), counted from the written files.
    """
    with pinned_lookups(spark, folder):
        return _export(spark, folder, out or f"{storage_root(spark)}/marketlens/reports")


def _export(spark: SparkSession, folder: str, out: str) -> DataFrame:
    run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    jobs = {"product_ad_kpis": ads.product_ad_kpis, "campaign_ad_kpis": ads.campaign_ad_kpis,
            "ad_spend_by_model": ads.ad_spend_by_model,
            "settlement_summary": settlements.summary_rows}
    written = None
    committed = []
    for name, job in jobs.items():
        df = job(spark, folder)
        if name == "settlement_summary":
            labelled = display_labelled_columns(df)
            write_report(labelled, f"{out}/{run_id}/labelled_settlement_summary",
                         [COUNTRY_LABEL, "account", labelled.columns[2]], partitions=(COUNTRY_LABEL, "account"))
            committed.append("labelled_settlement_summary")
        path = f"{out}/{run_id}/{name}"
        write_report(df, path, REPORT_KEYS[name])
        committed.append(name)
        back = spark.read.schema(df.schema).parquet(path)
        counts = (back.groupBy("country", "account")
                  .agg(F.count(F.lit(1)).alias("rows_written"))
                  .select(F.lit(name).alias("report"), "country", "account", "rows_written"))
        written = counts if written is None else written.unionByName(counts)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(r, run_id, now) for r in committed],
                           "report string, run_id string, committed_at timestamp")
     .write.mode("append").parquet(_commit_log(out)))
    return written


def merge_by_key(spark: SparkSession, new_rows: DataFrame, target: str,
                 keys=("file_name", "line_no")) -> DataFrame:
    """Merge ``new_rows`` into the keyed table at ``target``; return the merged table.

    A stored key is replaced by its new row, a new key is inserted, nothing is
    deleted. Only accounts with new rows are written again.
    """
    return VersionedTable(spark, target, new_rows.schema, tuple(keys)).merge(new_rows)


def upsert_report_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge freshly loaded settlement and ad rows into the stored facts.

    Unless ``target`` is given, the facts of a report store have one place below
    the shared folder, where every run finds what earlier runs stored. Returns the
    stored row count of each fact after the merge.
    """
    target = target or f"{storage_root(spark)}/marketlens/facts/{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    st = store(spark, folder)
    out = None
    for fact_name, rows in (("settlement_fact", settlement_fact(st)), ("ad_fact", ad_fact(st))):
        merged = merge_by_key(spark, rows, f"{target}/{fact_name}")
        count = merged.agg(F.count(F.lit(1)).alias("stored_rows")) \
            .select(F.lit(fact_name).alias("fact"), "stored_rows")
        out = count if out is None else out.unionByName(count)
    return out
