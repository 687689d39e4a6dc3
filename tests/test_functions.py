"""Column functions on small hand-built rows, including odd ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.functions.amounts import parse_integer, parse_localised_amount, parse_plain_decimal
from marketlens.functions.text import (clean_campaign_name, clean_model_no, like_pattern,
                                       repair_japanese, strip_trailing_space)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_localised_amounts(spark):
    values = ["1,234.56", "\u221212,5", "1\u202f234,56", "1\u00a0234,56", "1.234,56", "1,234",
              "1,234,567", None, "", "n/a", "--", " ", " 7,933 ", "-0,005", "12"]
    got = _one_col(spark, values, parse_localised_amount)
    assert got == [Decimal("1234.5600"), Decimal("-12.5000"), Decimal("1234.5600"),
                   Decimal("1234.5600"), Decimal("1.2346"), Decimal("1.2340"), None, None,
                   None, None, None, None, Decimal("7.9330"), Decimal("-0.0050"),
                   Decimal("12.0000")]


def test_plain_ad_numbers(spark):
    assert _one_col(spark, ["12", "-3", "1.5", "1,234", "", "x", None], parse_integer) == \
        [12, -3, None, None, None, None, None]
    assert _one_col(spark, ["12.34", "-0.5", "1,2", "abc", ".5"], parse_plain_decimal) == \
        [Decimal("12.3400"), Decimal("-0.5000"), None, None, Decimal("0.5000")]


def test_campaign_name_cleaning(spark):
    cases = {
        "AMS_Ads_AK101-EAN": "AK101",
        "Brand AK101;exact": "AK101",
        "Video-AK101-201217": "AK101",
        "AK101 Auto": "AK101",
        "AK101-SB": "AK101",
        "AK101 new(1)": "AK101",
        "AK101，AK102": "AK101",
        "AK101+AK102_VIDEO": "AK101+AK102",
        "AK101 102 103": "AK101+AK102+AK103",
        "AK101 new": "AK101 new",
        "A101 102": "A101 102",
        "AK auto": "",
        "BED-101": "",
    }
    got = _one_col(spark, list(cases), clean_campaign_name)
    assert dict(zip(cases, got)) == cases


def test_like_patterns(spark):
    cases = {"AK103": "A%103%", "SW-300": "S%300%", "SK200": "%S200%", "QQ-RED": "%RED%",
             "Z9": "%Z9%", "AKX": None, "": None, "S": None, "AK-": None, "QQ-": "%%", "b12x3": "%b12x3%"}
    got = _one_col(spark, list(cases), like_pattern)
    assert dict(zip(cases, got)) == cases


def test_model_number_cleaning(spark):
    got = _one_col(spark, ["M3-New", "M\t4", "M5-new", "-New-New", None], clean_model_no)
    assert got == ["M3", "M4", "M5-new", "", None]


def test_trailing_space_is_stripped(spark):
    got = _one_col(spark, ["abc \t\u00a0\u3000", "  lead", "in  side ", None, "   "],
                   strip_trailing_space)
    assert got == ["abc", "  lead", "in  side", None, ""]
    assert _one_col(spark, got, strip_trailing_space) == got


def test_japanese_repair(spark):
    # Made-up garbled text for the test: 注文 read as GBK.
    got = _one_col(spark, ["拲暥", "Order", "", None, "x\\y"], repair_japanese)
    assert got == ["注文", "Order", "", None, "x\\y"]


def test_file_name_fields(spark):
    df = spark.createDataFrame([("PDE-NOVA-07W-12.csv",), ("AUS-ACC1-51W.csv",), ("XUS",),
                                ("pDE-NOVA-1W-x.xlsx.pdf",)], "file_name string")
    fn = F.col("file_name")
    rows = df.select(names.kind(fn), names.country(fn), names.account(fn), names.week(fn),
                     names.file_format(fn)).collect()
    assert [tuple(r) for r in rows] == [
        ("P", "DE", "NOVA", 7, "csv"), ("A", "US", "ACC1", 51, "csv"),
        ("X", "US", None, None, "none"), ("p", "DE", "NOVA", 1, "xlsx")]
