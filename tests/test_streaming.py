"""Incremental loads survive restarts and repeated listings."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans.common import ad_fact, store
from marketlens.streaming import landing


@pytest.fixture()
def listing_dir(spark, small_store, tmp_path):
    """A landing folder whose listing arrives in three parts, the last repeating the first."""
    files = spark.read.parquet(os.path.join(small_store, "report_files.parquet"))
    ordered = files.orderBy("landed_at").collect()
    folder = tmp_path / "listing"
    thirds = [ordered[: len(ordered) // 2], ordered[len(ordered) // 2:], ordered[:3]]
    for i, part in enumerate(thirds):
        spark.createDataFrame(part, files.schema).write.parquet(str(folder / f"part{i}"))
    return str(folder)


def test_ad_ingest_resumes_without_loss_or_repeat(spark, small_store, listing_dir, tmp_path):
    st = store(spark, small_store)
    out = str(tmp_path / "ads")
    expected = ad_fact(st)
    # A first query sees only the first part of the listing and stops.
    first = landing.listing_stream(spark, listing_dir + "/part0", max_files=1)
    landing.ingest_stream(spark, first, lambda: st.ad_lines, st.header_map, out, settlement=False)
    # A second query over every part, writing to the same fact table, must
    # load the remaining files once and skip those loaded before, including
    # the ones the last part lists again.
    whole = landing.listing_stream(spark, listing_dir + "/part*", max_files=1)
    job = landing.FactIngest(spark, lambda: st.ad_lines, st.header_map, out, settlement=False)
    landing.run_available(whole, job.process, out + "/checkpoint2")
    got = job.fact()
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rerun_of_finished_stream_changes_nothing(spark, small_store, tmp_path):
    st = store(spark, small_store)
    out = str(tmp_path / "settlements")
    path = os.path.join(small_store, "report_files.parquet")
    first = landing.ingest_stream(spark, landing.listing_stream(spark, path),
                                  lambda: st.settlement_lines, st.header_map, out, settlement=True)
    n = first.count()
    again = landing.ingest_stream(spark, landing.listing_stream(spark, path),
                                  lambda: st.settlement_lines, st.header_map, out, settlement=True)
    assert again.count() == n and n > 0
    assert again.filter(F.col("file_name").startswith("P")).count() == n


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_spend_and_summary_equal_batch_results(spark, small_store, listing_dir, tmp_path):
    from marketlens.operators import ads as ad_ops
    from marketlens.operators import settlement as st_ops
    from marketlens.plans.common import settlement_fact

    st = store(spark, small_store)
    listing = landing.listing_stream(spark, listing_dir + "/part*", max_files=1)
    out = str(tmp_path / "spend")
    ingest = landing.FactIngest(spark, lambda: st.ad_lines, st.header_map, out, settlement=False)
    spend = landing.RunningSpend(spark, ingest, st.product_codes)
    landing.run_available(listing, spend.process, out + "/checkpoint")
    assert _same(spend.result(), ad_ops.ad_spend_by_model(ad_fact(st), st.product_codes))

    out = str(tmp_path / "summary")
    listing = landing.listing_stream(spark, listing_dir + "/part*", max_files=1)
    ingest = landing.FactIngest(spark, lambda: st.settlement_lines, st.header_map, out, settlement=True)
    summaries = landing.AccountSummaries(spark, ingest, st.txn_rules, st.product_codes)
    landing.run_available(listing, summaries.process, out + "/checkpoint")
    batch = st_ops.settlement_summary(
        st_ops.SettlementCube(settlement_fact(st), st.txn_rules, st.product_codes))
    assert _same(summaries.result(), batch.select(*summaries.result().columns))


def test_a_batch_writes_one_file_for_each_partition(spark, tmp_path):
    # Made-up lines, dealt over many tasks: two files of one country and week, one of another.
    header = ["date/time", "sku", "total"]
    rows = [(name, n, header if n == 1 else ["1 Jan", f"S{n}", f"{n},5"])
            for name in ("PUS-A-01W-1.xlsx", "PUS-B-01W-1.xlsx", "PJP-A-02W-1.xlsx") for n in range(1, 60)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, cells array<string>").repartition(8)
    names = spark.createDataFrame([(1, "date/time", "date_time"), (2, "sku", "sku"), (3, "total", "total")],
                                  "ord int, org_column_name string, new_column_name string")
    listing = lines.select("file_name").distinct().withColumn("landed_at", F.lit("2024-01-01").cast("timestamp"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        job = landing.FactIngest(spark, lambda: lines, names, str(tmp_path / "f"), settlement=True)
        fact = job.process(listing, 0)
    finally:
        spark.conf.unset(setting)
    assert fact.count() == 3 * 58 and fact.agg(F.sum("total")).first()[0] == 3 * sum(n + 0.5 for n in range(2, 60))
    folders = [os.path.dirname(f) for f in fact.inputFiles()]
    assert len(folders) == len(set(folders)) == 2
