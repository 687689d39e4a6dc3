"""Comparisons of two versions of the figures."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators.comparisons import differing_figures
from marketlens.plans import ads, changes, settlements
from marketlens.plans.common import store


def test_only_figures_that_differ_are_listed(spark):
    make = lambda rows: spark.createDataFrame(rows, "country string, account string, model_no string, a double, b double")
    current = make([("US", None, "M1", 1.0, 2.0), ("US", "X", "M2", 1.0, None), ("US", "X", "M3", 5.0, None)])
    legacy = make([("US", None, "M1", 1.00004, 3.0), ("US", "X", "M2", 1.0, 0.0), ("DE", "X", "M3", None, 7.0)])
    found = {tuple(r)[1:] for r in differing_figures(current, legacy.withColumn("c", F.lit(1)), "r").collect()}
    assert found == {("US", None, "M1", "b", 2.0, 3.0), ("US", "X", "M2", "b", None, 0.0),
                     ("US", "X", "M3", "a", 5.0, None), ("DE", "X", "M3", "b", None, 7.0)}


def test_catalogue_change_moves_amounts_without_losing_any(spark, small_store):
    st = store(spark, small_store)
    assert changes.catalogue_change_impact(spark, small_store, st.product_codes).count() == 0
    rows = changes.catalogue_change_impact(spark, small_store).collect()
    assert rows
    clean = lambda m: m.replace("\t", "").replace("-New", "")
    spend, sales, moved = {}, {}, {}
    for r in ads.ad_spend_by_model(spark, small_store).collect():
        key = (r["country"], r["account"], clean(r["model_no"]))
        spend[key] = spend.get(key, Decimal(0)) + r["spend"]
    for r in settlements.order_rollup_by_model(spark, small_store).collect():
        key = (r["country"], r["account"], clean(r["model_no"]))
        sales[key] = sales.get(key, Decimal(0)) + r["sales_amount"]
    for r in rows:
        key = (r["country"], r["account"], r["model_no"])
        assert (r["spend_before"], r["sales_before"]) == (spend.get(key, 0), sales.get(key, 0))
        total = moved.setdefault(key[:2], [Decimal(0), Decimal(0)])
        total[0] += r["spend_after"] - r["spend_before"]
        total[1] += r["sales_after"] - r["sales_before"]
    assert all(total == [0, 0] for total in moved.values())


def test_legacy_differences_name_both_reports(spark, small_store):
    found = changes.legacy_differences(spark, small_store).cache()
    assert {r[0] for r in found.select("report").distinct().collect()} == {"settlement_summary", "campaign_ad_kpis"}
    assert found.count() == found.select("report", "country", "account", "model_no", "measure").distinct().count()
