"""Replaced lookups, late lines, and odd file names and accounts, with hand-derived results."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.operators import reports, settlement
from marketlens.operators.catalogue import sku_family_components
from marketlens.operators.components import connected_components
from marketlens.plans import ads
from marketlens.sources import lines as L
from marketlens.streaming import landing

CATALOGUE = "ord bigint, sku string, asin string, model_no string"
HEADERS = "ord bigint, org_column_name string, new_column_name string"


def test_a_replaced_catalogue_and_header_map_are_seen(spark, tmp_path):
    for model in ("OLD", "NEW"):
        path = str(tmp_path / "product_codes.parquet")
        spark.createDataFrame([(1, "S", "B", model)], CATALOGUE).write.mode("overwrite").parquet(path)
        assert [r.model_no for r in ads.catalogue_by_sku(spark, str(tmp_path)).collect()] == [model]
        path = str(tmp_path / "header_map")
        spark.createDataFrame([(1, "Date", model)], HEADERS).write.mode("overwrite").parquet(path)
        assert [r.new_column_name for r in L.resolved_header_map(spark.read.parquet(path)).collect()] == [model]


def test_weeks_too_large_for_a_number_are_null(spark):
    files = spark.createDataFrame([("PUS-A-20240115123W-1.csv",), ("PUS-A-07W-1.csv",)], "f string")
    assert [r[0] for r in files.select(names.week(F.col("f"))).collect()] == [None, 7]


def test_header_search_passes_over_lines_without_cells(spark):
    header_map = spark.createDataFrame([(1, "date/time", "date_time")], HEADERS)
    rows = [("PUS-A-01W-1.csv", 7, ["date/time"]), ("PUS-A-01W-1.csv", 8, []), ("PUS-A-01W-2.csv", 7, []),
            ("PUS-A-01W-3.csv", 7, ["x"]), ("PUS-A-01W-3.csv", 8, ["date/time"])]
    found = L.locate_settlement_header(
        spark.createDataFrame(rows, "file_name string, line_no int, cells array<string>"), header_map)
    assert sorted((r.file_name[-5], r.header_line) for r in found.collect()) == [("1", 7), ("2", None), ("3", 8)]


def test_pools_of_an_account_without_a_name_are_shared(spark):
    rollup = spark.createDataFrame([("US", None, "M1", Decimal(30)), ("US", None, "M2", Decimal(10)),
                                    ("US", "A", "M1", Decimal(5))],
                                   "country string, account string, model_no string, sales_amount decimal(28,4)")
    pools = spark.createDataFrame([("US", None, "Ads", Decimal(-8)), ("US", "B", "Ads", Decimal(-1))],
                                  "country string, account string, pool string, amount decimal(28,4)")
    shares = settlement.allocate_fee_pools(rollup, pools).collect()
    assert sorted((r.account, r.model_no, r.share) for r in shares) == [(None, "M1", -6.0), (None, "M2", -2.0)]
    assert [(r.account, r.reason) for r in settlement.unallocated_fee_pools(rollup, pools).collect()] == [("B", "no_orders")]


def test_forecast_follows_the_newest_week_over_the_year_end(spark):
    rows = [("US", "M1", 50, Decimal(10)), ("US", "M1", 51, Decimal(20)), ("US", "M1", 52, Decimal(30)),
            ("US", "M2", 51, Decimal(8)), ("US", "M3", None, Decimal(99))]
    weekly = spark.createDataFrame(rows, "country string, model_no string, week int, spend decimal(38,6)")
    found = {(r.model_no, r.week): round(r.forecast_spend, 6) for r in reports.spend_forecast(weekly, horizon=2).collect()}
    assert found == {("M1", 1): 40, ("M1", 2): 50, ("M2", 1): 0, ("M2", 2): 0}


def test_lines_that_arrive_after_their_listing_are_loaded(spark, tmp_path):
    header_map = spark.createDataFrame([(1, "Impressions", "impressions")], HEADERS)
    path, name = str(tmp_path / "lines"), "AUS-A-01W-1.csv"
    schema = "file_name string, line_no int, cells array<string>"
    spark.createDataFrame([], schema).write.parquet(path)
    job = landing.FactIngest(spark, lambda: spark.read.schema(schema).parquet(path), header_map,
                             str(tmp_path / "out"), settlement=False)
    listing = spark.createDataFrame([(name,)], "file_name string").withColumn("landed_at", F.current_timestamp())
    assert job.process(listing, 0).count() == 0
    spark.createDataFrame([(name, 1, ["Impressions", "Spend"]), (name, 2, ["5", "1.5"])], schema).write.mode(
        "append").parquet(path)
    assert job.process(listing.limit(0), 1).count() == 1
    assert job.process(listing, 2).count() == 0
    assert job.fact().count() == 1


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()
    expected = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_families_share_any_key(spark):
    rows = [(1, "S1", "B1", "M1"), (2, "S2", "B1", None), (3, "S2", None, "M3"), (4, None, None, None), (5, "S5", "B5", "M5")]
    found = sku_family_components(spark.createDataFrame(rows, CATALOGUE)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
