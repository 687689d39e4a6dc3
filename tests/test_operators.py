"""Operators on small hand-built tables with hand-derived results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ads, campaigns, catalogue, resolve, settlement
from marketlens.schemas import SETTLEMENT_FACT_COLUMNS, SETTLEMENT_MEASURES

CATALOGUE = [(1, "AK101", "B001", "M1"), (2, "AK101", "B009", "M9"), (3, "AK102", "B002", "M2"),
             (4, "AK-103-X", "B003", "M3-New"), (5, "XS200", "B004", "M4"),
             (6, "SW300", "B005", "M5"), (7, "ZZ-RED", "B006", "M6"),
             (8, None, "B010", "M7"), (9, "NOMODEL", "B011", None)]


@pytest.fixture(scope="module")
def cat(spark):
    return spark.createDataFrame(CATALOGUE, "ord bigint, sku string, asin string, model_no string")


def test_first_row_dedupe(cat):
    by_sku = {r.sku: r.model_no for r in catalogue.catalogue_by_sku(cat).collect()}
    assert by_sku["AK101"] == "M1" and by_sku[None] == "M7" and len(by_sku) == 8
    by_asin = {r.asin: r.ord for r in catalogue.catalogue_by_asin(cat).collect()}
    assert by_asin["B001"] == 1 and len(by_asin) == 9


def test_key_conflicts(cat):
    rows = catalogue.catalogue_key_conflicts(cat).collect()
    assert [(r.sku, r.rows, r.models, r.asins, r.first_model_no) for r in rows] == \
        [("AK101", 2, 2, 2, "M1")]


def test_three_tier_resolution(spark, cat):
    tokens = ["AK101", "M2", "AK103", "SW-300", "SK200", "QQ-RED", "Z9", "AKX", "", "NOMODEL",
              "QQ-"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r.token: (r.tier, r.model_no) for r in resolve.resolve_tokens(df, cat).collect()}
    assert got == {
        "AK101": ("sku", "M1"), "M2": ("model", "M2"), "AK103": ("like", "M3-New"),
        "SW-300": ("like", "M5"), "SK200": ("like", "M4"), "QQ-RED": ("like", "M6"),
        "Z9": ("none", ""), "AKX": ("none", ""), "": ("none", ""),
        # A first row without a model is no match; the LIKE tier finds no other row.
        "NOMODEL": ("none", ""),
        # '%%' matches every SKU: the lowest-ord row with a model.
        "QQ-": ("like", "M1"),
    }


def test_like_lookup_matches_brute_force(spark):
    # Made-up SKUs with wildcard characters and mixed case.
    rows = [(i, s, f"M{i}") for i, s in enumerate(
        ["ab_c1", "AB%C1", "xabc1y", "a\\b", "zz100", "Zz1000", "q", "qq", "5a", "A-5", "%5", "A12x345", "s", "",
         "\u00c97\n", "a" + "9" * 40, "\u0130"], start=1)]
    cat = spark.createDataFrame(rows, "ord bigint, sku string, model_no string")
    patterns = ["%ab_c%", "%a\\b%", "z%100%", "%Z1%", "%_%", "__", "%q%", "%none%", "A%5%", "a%34%", "A%45%", "A%235%", "5%5%",
                "B%1%", "q%1%", "\u00e9%7%", "A%" + "9" * 39 + "%", "A%" + "9" * 41 + "%", "%S%", "%%5%", "%5%", "\\%1%", "%x34%", "%\u0130%"]
    pdf = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    got = {r.pattern: r.model_no for r in resolve.like_lookup(pdf, cat).collect()}
    import re
    expect = {}
    for p in patterns:
        rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in p.lower())
        hits = [(o, m) for o, s, m in rows if re.fullmatch(rx, s.lower(), re.S)]
        if hits:
            expect[p] = min(hits)[1]
    assert got == expect


def test_letter_and_digit_patterns_take_the_lowest_ord(spark, cat):
    patterns = spark.createDataFrame([("S%3%",), ("A%1%",), ("%zz%",)], "pattern string")
    found = resolve.like_lookup(patterns, cat)
    assert {r.pattern: r.model_no for r in found.collect()} == {"S%3%": "M5", "A%1%": "M1", "%zz%": "M6"}
    assert resolve.like_lookup(patterns.limit(0), cat).count() == 0


def _ads(spark, rows):
    schema = ("file_name string, line_no int, kind string, country string, account string, "
              "sku string, spend decimal(18,4), sales decimal(18,4), impressions bigint, "
              "clicks bigint, units bigint, orders bigint")
    return spark.createDataFrame(rows, schema)


def test_campaign_split_default_and_legacy(spark, cat):
    ad = _ads(spark, [
        ("V1", 2, "V", "US", "A1", "AK101+AK102_VIDEO", Decimal(40), None, 10, 3, 1, 1),
        ("V1", 3, "V", "US", "A1", "AK101 102 103", Decimal(54), None, 7, 2, 0, 0)])
    for literal, expect in ((False, {"M1": 38, "M2": 38, "M3-New": 18}),
                            (True, {"M1": 12, "M2": 12, "M3-New": 2})):
        rows = ads.campaign_ad_kpis(ad, cat, kind="V", literal=literal).collect()
        assert {r.model_no: r.spend for r in rows} == {k: Decimal(v) for k, v in expect.items()}


def test_split_shares_add_up(spark):
    ad = _ads(spark, [("F", 2, "V", "US", "A", "AK101+AK102+AK103", Decimal("10.0001"), None,
                       7, None, 1, 2),
                      ("F", 3, "V", "US", "A", "AK1++AK1", Decimal("-1"), None, 1, 1, 1, 1),
                      ("F", 4, "V", "US", "A", None, Decimal("5"), None, 1, 1, 1, 1)])
    tokens = campaigns.campaign_tokens(ad, keep=("spend", "impressions", "clicks"))
    shares = campaigns.split_measures(tokens, measures=("spend", "impressions", "clicks"))
    got = shares.groupBy("line_no").agg(F.sum("spend"), F.sum("impressions"), F.count("*"),
                                        F.sum("clicks")).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [
        (2, Decimal("10.000100"), Decimal("7.000000"), 3, None),
        (3, Decimal("-1.000000"), Decimal("1.000000"), 3, Decimal("1.000000")),
        (4, Decimal("5.000000"), Decimal("1.000000"), 1, Decimal("1.000000"))]
    first = shares.filter("line_no = 2").orderBy("token_no").select("impressions").collect()
    assert [r[0] for r in first] == [Decimal("2.333334"), Decimal("2.333333"), Decimal("2.333333")]


def test_product_kpis(spark, cat):
    schema = ("kind string, country string, account string, sku string, asin string, "
              "impressions bigint, clicks bigint, spend decimal(18,4), units bigint, "
              "sales decimal(18,4), orders bigint, sku_sales decimal(18,4), sku_units bigint, "
              "other_sku_sales decimal(18,4), other_sku_units bigint")
    rows = [("A", "US", "A1", "AK101", "B001", 1000, 10, Decimal(5), 2, None, None, None, None, None, None),
            ("A", "US", "A1", "AK101", "B001", 1000, 30, Decimal(15), 2, None, None, None, None, None, None),
            ("A", "US", "A1", "AK101", "B001", 500, 0, Decimal(0), 0, None, None, None, None, None, None),
            ("A", "US", "A1", "AK102", "B002", 100, 0, Decimal(1), 0, None, None, None, None, None, None),
            ("A", "US", "A1", "Z9", "B777", 200, 4, Decimal(2), 1, None, None, None, None, None, None),
            ("A", "US", "A1", "AK102", None, 200, 4, Decimal(2), 1, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = {r.model_no: r for r in ads.product_ad_kpis(df, cat).collect()}
    m1, m2 = got["M1"], got["M2"]
    assert set(got) == {"M1", "M2"}
    assert (m1.impressions, m1.clicks, m1.spend, m1.units, m1.sales) == (2000, 40, Decimal(20), 4, 0)
    assert (m1.cr, m1.ctr, m1.cpc) == (0.1, 0.02, 0.5)
    assert (m2.cr, m2.ctr, m2.cpc) == (None, 0.0, None)


RULES = [(c, t, d, tt) for c in ("US",) for t, d, tt in (
    ("Order", "1", "Order"), ("Refund", "1", "退款"), ("Adjustment", "1", "调整"),
    ("Service Fee", "1", "Service-Fee"), ("Service Fee", "Advertising", "Ads"))]
SETTLEMENT_ROWS = [
    # type, description, sku, product_sales, shipping_credits, promotional_rebates,
    # product_sales_tax, other, total
    ("Order", "item", "AK101", 100, 10, -10, 8, 0, 108),
    ("Order", "item", "B002", 300, 0, 0, 24, 0, 324),
    ("Refund", "item", "AK101", -50, -5, 5, -4, 0, -54),
    ("Refund", "item", "XS200", -20, 0, 0, -2, 0, -22),
    ("Adjustment", "item", "AK101", 0, 0, 0, 0, 7, 7),
    ("Order", "freight", None, 0, 0, 0, 0, -40, -40),
    ("Adjustment", "freight", None, 0, 0, 0, 0, -8, -8),
    ("Service Fee", "Subscription", None, 0, 0, 0, 0, -20, -20),
    ("Service Fee", "Advertising", None, 0, 0, 0, 0, -12, -12),
    ("Transfer", "payout", None, 0, 0, 0, 0, -500, -500),
]


def _settlement_fact(spark):
    cols = ["file_name", "line_no", "country", "account"] + list(SETTLEMENT_FACT_COLUMNS)
    out = []
    for i, (t, d, sku, ps, sc, pr, pst, other, total) in enumerate(SETTLEMENT_ROWS):
        row = {c: None for c in cols}
        row.update({c: Decimal(0) for c in SETTLEMENT_MEASURES})
        row.update(file_name="PUS-A1-01W-1.csv", line_no=i + 9, country="US", account="A1",
                   type=t, description=d, sku=sku, product_sales=Decimal(ps),
                   shipping_credits=Decimal(sc), promotional_rebates=Decimal(pr),
                   product_sales_tax=Decimal(pst), other=Decimal(other), total=Decimal(total))
        out.append(tuple(row[c] for c in cols))
    types = {c: "decimal(18,4)" for c in SETTLEMENT_MEASURES}
    schema = ", ".join(f"{c} {types.get(c, 'int' if c == 'line_no' else 'string')}" for c in cols)
    return spark.createDataFrame(out, schema)


@pytest.mark.parametrize("literal", [False, True])
def test_settlement_summary(spark, cat, literal):
    fact = _settlement_fact(spark)
    rules = spark.createDataFrame(RULES, "country string, type string, description string, "
                                         "transaction_type string")
    summary = settlement.settlement_summary(
        settlement.SettlementCube(fact, rules, cat, literal=literal))
    got = {r.model_no: r.asDict() for r in summary.collect()}
    assert set(got) == {"M1", "M2", "M4"}
    m1, m2, m4 = got["M1"], got["M2"], got["M4"]
    assert (m1["order_total"], m1["sales_amount"], m1["refund"], m1["adjustment"]) == \
        (Decimal(110), Decimal(100), Decimal(-50), Decimal(14))
    assert (m2["order_total"], m2["sales_amount"], m2["refund"]) == (Decimal(300), Decimal(300), 0)
    if not literal:
        assert (m1["pool_fba_shipping"], m1["pool_service_fee"], m1["pool_ads"]) == (-12, -5, -3)
        assert (m2["pool_fba_shipping"], m2["pool_service_fee"], m2["pool_ads"]) == (-36, -15, -9)
        assert m1["product_sales_tax"] == 4 and m2["product_sales_tax"] == 24
        assert m4["refund"] == -20 and m4["product_sales_tax"] == -2 and m4["pool_ads"] == 0
    else:
        assert "pool_refund" not in m1
        assert (m1["pool_fba_shipping"], m1["pool_service_fee"]) == (-2, -8)
        assert (m2["pool_fba_shipping"], m2["pool_service_fee"]) == (-6, -24)
        assert m4["refund"] == -20 and m4["product_sales_tax"] == 0


def test_unmatched_and_classified_partition_the_fact(spark):
    fact = _settlement_fact(spark)
    rules = spark.createDataFrame(RULES, "country string, type string, description string, "
                                         "transaction_type string")
    classified = settlement.classify_transactions(fact, rules)
    unmatched = settlement.unmatched_transactions(fact, rules)
    assert classified.count() + unmatched.count() == fact.count()
    assert [r.type for r in unmatched.collect()] == ["Transfer"]
    ads_row = classified.filter("description = 'Advertising'").collect()
    assert [r.transaction_type for r in ads_row] == ["Ads"]


def test_small_reshaping_helpers(spark):
    from marketlens.operators.reports import order_report
    from marketlens.sources.lines import underscore_headers, union_by_name
    a = spark.createDataFrame([(1, "x")], "`Advertised SKU` int, `Spend` string")
    assert underscore_headers(a).columns == ["Advertised_SKU", "Spend"]
    b = spark.createDataFrame([("y", 2.0)], "Spend string, extra double")
    both = union_by_name([a, b])
    assert both.columns == ["Advertised SKU", "Spend", "extra"] and both.count() == 2
    pools = spark.createDataFrame(
        [("US", "A", "Service-Fee", Decimal(-5)), ("US", "A", "Ads", Decimal(-3)),
         ("US", "B", "Ads", Decimal(1))], "country string, account string, pool string, "
                                          "amount decimal(28,4)")
    wide = settlement.pivot_fee_pools(pools, ["Service-Fee", "Ads", "Damage"])
    rows = {r.account: r for r in wide.collect()}
    assert wide.columns == ["country", "account", "Service_Fee", "Ads", "Damage"]
    assert rows["A"].Service_Fee == -5 and rows["B"].Service_Fee is None
    ordered = order_report(pools, ["account", "pool"]).collect()
    assert [(r.account, r.pool) for r in ordered] == [("A", "Ads"), ("A", "Service-Fee"),
                                                      ("B", "Ads")]


def test_spend_job_reports_lost_and_repeated_token_rows(spark, cat):
    ad = _ads(spark, [("V1", 2, "V", "US", "A1", "AK101+AK102_VIDEO", Decimal(40), None, 1, 1, 1, 1),
                      ("A1", 2, "A", "US", "A1", None, Decimal(3), None, 1, 1, 1, 1)])
    assert sum(r.spend for r in ads.ad_spend_by_model(ad, cat).collect()) == Decimal(43)
    totals = spark.createDataFrame([("a", 2), ("b", 1)], "token string, token_rows bigint")
    resolved = totals.withColumn("model_no", F.lit("M1"))
    ads.check_resolution(totals, resolved)
    for wrong in (resolved.limit(1), resolved.union(resolved), totals.withColumn("model_no", F.lit(None))):
        with pytest.raises(ValueError, match="token resolution"):
            ads.check_resolution(totals, wrong)
