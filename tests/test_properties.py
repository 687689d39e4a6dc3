"""Invariants: splits and allocations conserve totals; plans stay native."""

import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import campaigns, settlement
from marketlens.plans import ads, settlements

amounts = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"),
                      places=4, allow_nan=False, allow_infinity=False)
names = st.lists(st.sampled_from(["AK101", "AK102", "", "M7", "ZZ9"]), min_size=1, max_size=9)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(amounts, names, st.integers(-10**12, 10**12)), min_size=1,
                     max_size=6))
def test_even_split_conserves_every_measure(spark, rows):
    data = [(i, "+".join(toks), spend, count) for i, (spend, toks, count) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_no int, sku string, spend decimal(18,4), clicks bigint") \
        .withColumn("file_name", F.lit("V"))
    tokens = campaigns.campaign_tokens(df, keep=("spend", "clicks"))
    shares = campaigns.split_measures(tokens, measures=("spend", "clicks"))
    sums = {r.line_no: (r.s, r.c, r.n) for r in shares.groupBy("line_no").agg(
        F.sum("spend").alias("s"), F.sum("clicks").alias("c"), F.count("*").alias("n")).collect()}
    for i, (spend, toks, count) in enumerate(rows):
        assert sums[i] == (spend, Decimal(count), len(toks))


@settings(max_examples=15, deadline=None)
@given(sales=st.lists(amounts, min_size=1, max_size=5), pool=amounts)
def test_allocation_conserves_pools(spark, sales, pool):
    rollup = spark.createDataFrame(
        [("US", "A", f"M{i}", s) for i, s in enumerate(sales)],
        "country string, account string, model_no string, sales_amount decimal(28,4)")
    pools = spark.createDataFrame([("US", "A", "Ads", pool)],
                                  "country string, account string, pool string, amount decimal(28,4)")
    shares = [r.share for r in settlement.allocate_fee_pools(rollup, pools).collect()]
    total = sum(sales)
    if total == 0:
        assert all(s is None for s in shares)
    else:
        scale = max(abs(float(pool)), 1.0) * max(1.0, sum(abs(float(s)) for s in sales)
                                                   / abs(float(total)))
        assert abs(sum(shares) - float(pool)) <= 1e-9 * scale


def test_repartitioning_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    base = ads.product_ad_kpis(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = ads.product_ad_kpis(spark, folder)
        assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_stay_native(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (ads.product_ad_kpis(spark, folder), ads.campaign_ad_kpis(spark, folder),
               settlements.settlement_summary(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_kind_filter_reaches_the_line_scan(spark, data_dir, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    ads.product_ad_kpis(spark, folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(file_name,A)" in plan
    assert "ReadSchema: struct<file_name:string,line_no:int,cells:array<string>>" in plan
