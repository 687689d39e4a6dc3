"""Incremental jobs over the listing of landed files.

Each job takes a Spark session and the folder of a report store, streams
its listing table, and returns the table the stream maintains once every
listed file is processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.common import store
from marketlens.session import run_folder
from marketlens.sources.tables import table_path
from marketlens.streaming import landing
from marketlens.streaming.arrivals import LineStore


def _ingest(spark: SparkSession, folder: str, job: str, settlement: bool) -> tuple[landing.FactIngest, Callable]:
    """An ingest into a new folder, and a function that runs it over all that has arrived."""
    st, out = store(spark, folder), run_folder(spark, job)
    lines = LineStore(spark, out)
    ingest = landing.FactIngest(spark, lines, st.header_map, out, settlement)

    def run(handle) -> None:
        listing = landing.listing_stream(spark, table_path(folder, "report_files"))
        source = table_path(folder, "settlement_lines" if settlement else "ad_lines")
        landing.load_arrivals(spark, listing, source, lines, out, handle)
    return ingest, run


def stream_settlement_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The typed settlement fact of all listed files, loaded as files and lines arrive."""
    ingest, run = _ingest(spark, folder, "stream_settlements", settlement=True)
    run(lambda files, batch_id: ingest.process(files, batch_id))
    return ingest.fact()


def stream_ad_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ad fact of all listed files, loaded as files and lines arrive."""
    ingest, run = _ingest(spark, folder, "stream_ads", settlement=False)
    run(lambda files, batch_id: ingest.process(files, batch_id))
    return ingest.fact()


def stream_spend_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ad spend by account, country and model, kept up to date as files arrive."""
    ingest, run = _ingest(spark, folder, "stream_spend", settlement=False)
    job = landing.RunningSpend(spark, ingest, store(spark, folder).product_codes)
    run(job.process)
    return job.result()


def stream_settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement summary, brought up to date for the accounts of arriving files."""
    ingest, run = _ingest(spark, folder, "stream_summary", settlement=True)
    st = store(spark, folder)
    job = landing.AccountSummaries(spark, ingest, st.txn_rules, st.product_codes)
    run(job.process)
    return job.result()
