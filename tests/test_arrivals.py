"""Files are loaded when their lines arrive, from their own partitions only."""

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from marketlens.plans.common import store
from marketlens.streaming import landing
from marketlens.streaming.arrivals import LineStore, due_files, partition_of


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def arriving(spark, small_store, tmp_path):
    """A listing and lines that come in parts, written when the test asks for them."""
    st = store(spark, small_store)
    folder = str(tmp_path)
    lines = LineStore(spark, f"{folder}/out")
    job = landing.FactIngest(spark, lines, st.header_map, f"{folder}/out", settlement=True)
    summary = landing.AccountSummaries(spark, job, st.txn_rules, st.product_codes, fold=2)

    def bring(part, rows=None, files=None):
        for name, df, none in (("lines", rows, st.settlement_lines), ("listing", files, st.report_files)):
            (none.limit(0) if df is None else df).write.parquet(f"{folder}/{name}/{part}")
        listing = landing.listing_stream(spark, f"{folder}/listing/*")
        landing.load_arrivals(spark, listing, f"{folder}/lines/*", lines, f"{folder}/out", summary.process)
    return st, job, summary, bring


def test_a_batch_reads_only_the_partitions_of_its_files(spark, tmp_path):
    names = ["PUS-ACC1-51W.csv", "PUS-ACC1-50W-1.csv", "PDE--51W-2.csv", "x.csv"]
    parts = spark.createDataFrame([(n,) for n in names], "file_name string").select(partition_of(F.col("file_name")))
    assert [r[0] for r in parts.collect()] == ["PUS-51", "PUS-50", "PDE-51", "other"]
    lines = LineStore(spark, str(tmp_path))
    lines.add(spark.createDataFrame([(n, 1, ["a"]) for n in names], "file_name string, line_no int, cells array<string>"), 0)
    for folder, _, files in os.walk(lines.lines_path):
        if "part=PUS-50" in folder or "part=other" in folder:  # made unreadable to show that nobody reads them
            for file in files:
                with open(os.path.join(folder, file), "w") as out:
                    out.write("damaged")
    wanted = spark.createDataFrame([(names[0],), (names[2],)], "file_name string")
    assert {r["file_name"] for r in lines.of_files(wanted).collect()} == {names[0], names[2]}


def test_a_file_in_several_parts_is_due_once_after_a_quiet_time(spark, tmp_path):
    listing, arrivals = str(tmp_path / "listing"), str(tmp_path / "arrivals")
    files = spark.createDataFrame([("PUS-A-01W-1.csv", 5, datetime(2024, 1, 1))], landing.LISTING_SCHEMA)
    files.write.parquet(listing + "/0")
    part = spark.createDataFrame([("PUS-A-01W-1.csv", 0), ("PUS-B-01W-1.csv", 0)], "file_name string, batch_id int")
    part.write.parquet(arrivals + "/0")
    names = spark.readStream.schema(part.schema).parquet(arrivals + "/*")
    due = due_files(landing.listing_stream(spark, listing + "/*"), names, quiet_ms=4000)
    query = due.writeStream.format("memory").queryName("due").trigger(processingTime="500 milliseconds").start()
    try:
        end = datetime.now() + timedelta(seconds=90)
        while query.lastProgress is None and datetime.now() < end:
            time.sleep(0.2)
        part.write.parquet(arrivals + "/1")
        while spark.table("due").count() == 0 and datetime.now() < end:
            time.sleep(0.5)
        time.sleep(5)
        assert [tuple(r) for r in spark.table("due").collect()] == [("PUS-A-01W-1.csv", datetime(2024, 1, 1))]
    finally:
        query.stop()
