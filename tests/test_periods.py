"""Dates, late lines, missing weeks and profit with hand-derived results."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import periods
from marketlens.plans import periods as jobs
from marketlens.plans.common import ad_fact, settlement_fact, store

LINES = "file_name string, line_no int, date_time string, total decimal(18,4)"


def test_three_date_forms_and_nothing_else(spark):
    good = {"Jan 5, 2026 1:02:03 PM PST": (datetime(2026, 1, 5, 13, 2, 3), "PST"),
            "Dec 31, 2025 12:00:00 AM PDT": (datetime(2025, 12, 31), "PDT"),
            "05.01.2026 13:02:03 UTC": (datetime(2026, 1, 5, 13, 2, 3), "UTC"),
            "2026/1/05 3:02:03JST": (datetime(2026, 1, 5, 3, 2, 3), "JST")}
    bad = ["Jan 5, 2026 13:02:03 PM PST", "jan 5, 2026 1:02:03 PM PST", "30.02.2026 13:02:03 UTC", "", None, "n/a",
           "2026/01/05 13:02:03 JST", "05.01.2026 24:02:03 UTC", "05.01.2026 13:02:60 UTC", "05.01.2026 13:02:03 UTC\n"]
    rows = spark.createDataFrame([("f", i, t, None) for i, t in enumerate([*good, *bad])], LINES)
    found = {r.date_time: (r.posted_at, r.zone) for r in periods.settlement_dates(rows).collect()}
    assert found == good | {t: (None, None) for t in bad}


def test_late_lines_by_week(spark):
    rows = [("PUS-A-03W-1.csv", 1, "12.01.2026 00:00:00 UTC", Decimal(1)), ("PUS-A-03W-1.csv", 2, "18.01.2026 23:59:59 UTC", None),
            ("PUS-A-03W-1.csv", 3, "19.01.2026 00:00:00 UTC", Decimal(5)), ("PUS-A-03W-1.csv", 4, "04.01.2026 10:00:00 UTC", None),
            ("PUS-A.csv", 1, "04.01.2026 10:00:00 UTC", None)]
    found = sorted(tuple(r) for r in periods.late_settlement_lines(spark.createDataFrame(rows, LINES)).collect())
    assert found == [("PUS-A-03W-1.csv", "US", "A", 3, date(2025, 12, 29), 3, 1, 0),
                     ("PUS-A-03W-1.csv", "US", "A", 3, date(2026, 1, 12), 1, 2, 1)]


def test_months_close_ten_days_after_their_end(spark):
    rows = [("a", "US", "A", "31.03.2026 23:59:59 UTC", "Order", Decimal(5)), ("b", "US", "A", "Mar 1, 2026 1:00:00 AM PST", "Order", Decimal(2)),
            ("b", "US", "A", "01.04.2026 00:00:00 UTC", "Order", None), ("b", "US", None, "n/a", None, Decimal(3)),
            ("unlisted", "US", "A", "01.03.2020 00:00:00 UTC", "Order", Decimal(4))]
    lines = spark.createDataFrame(rows, "file_name string, country string, account string, date_time string, "
                                        "transaction_type string, total decimal(18,4)")
    listed = spark.createDataFrame([("a", datetime(2026, 4, 10, 23, 59, 59)), ("b", datetime(2026, 4, 11)),
                                    ("b", datetime(2026, 4, 12))], "file_name string, landed_at timestamp")
    found = {tuple(r) for r in periods.monthly_close(lines, listed).collect()}
    assert found == {("US", "A", date(2026, 3, 1), "Order", 2, 7, 1, 2), ("US", "A", date(2026, 4, 1), "Order", 1, 0, 0, 0),
                     ("US", None, None, None, 1, 3, 0, 0), ("US", "A", date(2020, 3, 1), "Order", 1, 4, 0, 0)}


def test_missing_weeks_up_to_the_newest(spark):
    names = ["PUS-A-02W-1.csv", "PUS-A-02W-2.txt", "PUS-A-05W-1.csv", "ADE-B-06W-1.xlsx", "AUS-A-01W-1.pdf", "pUS-A-01W-1.csv",
             "VUS.csv", "HUS-C-54W-1.csv"]
    found = periods.missing_report_weeks(spark.createDataFrame([(n,) for n in names], "file_name string")).collect()
    assert sorted(tuple(r) for r in found) == [("P", "US", "A", 3, 2), ("P", "US", "A", 4, 2), ("P", "US", "A", 6, 5)]


def test_profit_keeps_all_settled_and_spent_amounts(spark, small_store):
    found = jobs.model_profit(spark, small_store).agg(F.sum("settled"), F.sum("ad_spend")).first()
    st = store(spark, small_store)
    assert found[0] == settlement_fact(st).filter("sku IS NOT NULL").agg(F.sum("total")).first()[0]
    assert found[1] == ad_fact(st).agg(F.sum("spend")).first()[0]
