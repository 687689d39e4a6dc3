"""Declared column names, types and labels shared by all jobs."""

from __future__ import annotations

# Report kinds, by the first character of a report file name.
SETTLEMENT_KIND = "P"
AD_KINDS = ("A", "D", "V", "H")
ALL_KINDS = ("D", "A", "V", "H", "P")
PRODUCT_AD_KINDS = ("A", "D")  # keyed by the advertised SKU
CAMPAIGN_KINDS = ("V", "H")  # keyed by the free-text campaign name

# File formats, tested as substrings of the file name in this order.
FORMATS = (("xlsx", ".xlsx"), ("csv", ".csv"), ("txt", ".txt"))

# Raw ad headers with fixed meaning, independent of the header map.
AD_SKU_HEADER_BY_KIND = {"A": "Advertised SKU", "D": "Advertised SKU",
                         "V": "Campaign Name", "H": "Campaign Name"}
AD_SPEND_HEADER = "Spend"

BYTE_ORDER_MARK = "\ufeff"

MONEY = "decimal(18,4)"

# Ad fact: (column, type). Counts are integers, money plain '.' decimals.
AD_TEXT_COLUMNS = ("sku", "asin")
AD_COUNT_COLUMNS = ("impressions", "clicks", "orders", "units", "sku_units",
                    "other_sku_units")
AD_MONEY_COLUMNS = ("spend", "sales", "sku_sales", "other_sku_sales")
AD_FACT_COLUMNS = (
    ("sku", "string"), ("asin", "string"), ("impressions", "bigint"),
    ("clicks", "bigint"), ("spend", MONEY), ("sales", MONEY),
    ("orders", "bigint"), ("units", "bigint"), ("sku_sales", MONEY),
    ("sku_units", "bigint"), ("other_sku_sales", MONEY),
    ("other_sku_units", "bigint"),
)
AD_MEASURES = tuple(c for c, _ in AD_FACT_COLUMNS if c not in AD_TEXT_COLUMNS)

# Measures summed per product-ad report: kind A has ten, the others six.
PRODUCT_AD_SUMS = ("sales", "units", "sku_sales", "sku_units", "other_sku_sales",
                   "other_sku_units", "clicks", "impressions", "spend", "orders")
DISPLAY_AD_SUMS = ("sales", "units", "clicks", "impressions", "spend", "orders")
# Measures shared among a campaign's product tokens.
SPLIT_MEASURES = ("spend", "sales", "impressions", "clicks", "units", "orders")
CAMPAIGN_SUMS = ("sales", "units", "clicks", "impressions", "spend", "orders")

# Settlement fact.
SETTLEMENT_TEXT_COLUMNS = (
    "date_time", "settlement_id", "type", "order_id", "sku", "description",
    "marketplace", "fulfillment", "order_city", "order_state", "order_postal",
    "tax_collection_model",
)
SETTLEMENT_MONEY_COLUMNS = (
    "product_sales", "product_sales_tax", "shipping_credits",
    "shipping_credits_tax", "gift_wrap_credits", "giftwrap_credits_tax",
    "promotional_rebates", "promotional_rebates_tax", "marketplace_withheld_tax",
    "selling_fees", "fba_fees", "other_transaction_fees", "other", "total",
    "points_fees",
)
SETTLEMENT_MEASURES = ("quantity",) + SETTLEMENT_MONEY_COLUMNS
# Output order of the 28 mapped settlement columns.
SETTLEMENT_FACT_COLUMNS = (
    "date_time", "settlement_id", "type", "order_id", "sku", "description",
    "quantity", "marketplace", "fulfillment", "order_city", "order_state",
    "order_postal", "tax_collection_model",
) + SETTLEMENT_MONEY_COLUMNS

# Transaction classes produced by the rules.
TT_ORDER = "Order"
TT_OTHER_TAX = "其他-税费"  # other taxes, rolled up with orders
TT_REFUND = "退款"  # refund
TT_ADJUSTMENT = "调整"  # adjustment
SALES_TYPES = (TT_ORDER, TT_OTHER_TAX)
AFTER_SALES_TYPES = (TT_REFUND, TT_ADJUSTMENT)
DEFAULT_DESCRIPTION = "1"

# Fee pools of the settlement summary: (summary column, pool name).
FBA_SHIPPING_POOL = "fba_shipping"
SUMMARY_POOLS = (
    ("pool_fba_shipping", "fba_shipping"),
    ("pool_service_fee", "Service_Fee"),
    ("pool_ads", "Ads"),
    ("pool_fba_storage", "FBA_Storage"),
    ("pool_damage", "Damage"),
    ("pool_refund", "退款"),
    ("pool_other_tax", "其他_税费"),
)

ORDER_SUM_COLUMNS = SETTLEMENT_MEASURES + ("order_total", "sales_amount")
SUMMARY_KEYS = ("country", "account", "model_no")
SUMMARY_ORDER_COLUMNS = ("order_total", "sales_amount") + SETTLEMENT_MEASURES

# Display labels the finance team reads (column -> label). Pool columns other
# than pool_fba_shipping keep their own names.
DISPLAY_LABELS = {
    "quantity": "数量",
    "product_sales": "产品收入",
    "product_sales_tax": "代收销售税",
    "shipping_credits": "运费收入",
    "shipping_credits_tax": "代收运费税",
    "gift_wrap_credits": "包装收入",
    "giftwrap_credits_tax": "代收包装税",
    "promotional_rebates": "销售折扣",
    "promotional_rebates_tax": "代收销售折扣税",
    "marketplace_withheld_tax": "市场预扣税",
    "selling_fees": "佣金",
    "fba_fees": "FBA配送费",
    "points_fees": "积分费",
    "other_transaction_fees": "其他交易费用",
    "other": "其他",
    "total": "合计",
    "order_total": "订单总额",
    "sales_amount": "销售金额",
    "refund": "退款",
    "adjustment": "调整",
    "pool_fba_shipping": "FBA运费",
}
COUNTRY_LABEL = "国家C"

# Campaign-name cleaning defaults: literals removed in order, then regular
# expressions for noise, the cut point, the family prefix and model numbers.
CAMPAIGN_LITERALS = (" new(1)", "-EAN", "AMS_Ads_", "-ASIN")
CAMPAIGN_NOISE = r"[Brand \-]{6}|Video[ \-]|-201217"
CAMPAIGN_CUT = r"[;,；=，]|[+_ ]?[\-VIDEvideSB]{3,4}|[ ][A-Z\-]"
CAMPAIGN_PREFIX = r"[A-Z\-]{2,10}"
CAMPAIGN_NUMBER = r"[0-9]{3}"


def _ddl(columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


AD_FACT_DDL = _ddl([("file_name", "string"), ("line_no", "int"), ("kind", "string"),
                    ("country", "string"), ("account", "string")] + list(AD_FACT_COLUMNS))
SETTLEMENT_FACT_DDL = _ddl(
    [("file_name", "string"), ("line_no", "int"), ("country", "string"), ("account", "string")]
    + [(c, MONEY if c in SETTLEMENT_MEASURES else "string") for c in SETTLEMENT_FACT_COLUMNS])
SUMMARY_DDL = _ddl(
    [(k, "string") for k in SUMMARY_KEYS]
    + [(c, "decimal(28,4)") for c in SUMMARY_ORDER_COLUMNS]
    + [(c, "double") for c, _ in SUMMARY_POOLS]
    + [("refund", "decimal(28,4)"), ("adjustment", "decimal(28,4)")])
