"""Settlement classification, roll-ups, fee-pool allocation and the summary.

The classified fact is aggregated once, by (country, account, sku,
transaction_type), and that compact result is written out (a lineage cut).
SKU resolution, order roll-up, fee pools, allocation and after-sales all
read it, so the big fact is scanned and shuffled once per summary.

``literal=True`` reproduces the legacy numbers for reconciliation: default
description key only, the adjustment pool overwriting the order freight
pool, no refund taxes for refund-only models, and the SKU-less refund pool
sharing the refund column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.amounts import ratio
from marketlens.operators.resolve import resolve_settlement_skus
from marketlens.schemas import (AFTER_SALES_TYPES, DEFAULT_DESCRIPTION, DISPLAY_LABELS,
                                FBA_SHIPPING_POOL, ORDER_SUM_COLUMNS, SALES_TYPES,
                                SETTLEMENT_MEASURES, SUMMARY_KEYS, SUMMARY_POOLS,
                                TT_ADJUSTMENT, TT_ORDER, TT_REFUND)
from marketlens.session import cut_lineage, join_null_safe, landed

AMOUNT = "decimal(28,4)"
KEYS = list(SUMMARY_KEYS)
ACCOUNT = ["country", "account"]
# Internal names of the two freight pools kept apart in legacy mode.
_ORDER_FREIGHT = "fba_shipping_order"
_ADJUSTMENT_FREIGHT = "fba_shipping_adjustment"


def _rule_key_match(left: DataFrame, rules: DataFrame, key: Column) -> Column:
    return ((left["country"].eqNullSafe(rules["r_country"]))
            & (left["type"].eqNullSafe(rules["r_type"]))
            & (key.eqNullSafe(rules["r_description"])))


def with_description_key(fact: DataFrame, rules: DataFrame, literal: bool = False) -> DataFrame:
    """Add desc_key: the description when a rule names it for the row's country
    and type, else '1' (always '1' in legacy mode)."""
    if literal:
        return fact.withColumn("desc_key", F.lit(DEFAULT_DESCRIPTION))
    specific = (
        rules.filter(~F.col("description").eqNullSafe(DEFAULT_DESCRIPTION))
        .select(F.col("country").alias("r_country"), F.col("type").alias("r_type"),
                F.col("description").alias("r_description")).distinct()
        .withColumn("specific", F.lit(True)))
    joined = fact.join(specific, _rule_key_match(fact, specific, fact["description"]), "left")
    key = F.when(F.col("specific"), F.col("description")).otherwise(F.lit(DEFAULT_DESCRIPTION))
    return joined.select(*fact.columns, key.alias("desc_key"))


def _rules_side(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.col("country").alias("r_country"), F.col("type").alias("r_type"),
        F.col("description").alias("r_description"), "transaction_type")


def classify_transactions(fact: DataFrame, rules: DataFrame, literal: bool = False) -> DataFrame:
    """Fact rows joined to every matching rule row (null-safe, exact text).

    Unmatched rows are absent; a repeated rule row repeats the fact row.
    """
    keyed = with_description_key(fact, rules, literal)
    side = _rules_side(rules)
    joined = keyed.join(side, _rule_key_match(keyed, side, keyed["desc_key"]), "inner")
    return joined.select(*fact.columns, "transaction_type")


def unmatched_transactions(fact: DataFrame, rules: DataFrame, literal: bool = False) -> DataFrame:
    """Fact rows that no rule classifies."""
    keyed = with_description_key(fact, rules, literal)
    side = _rules_side(rules)
    return keyed.join(side, _rule_key_match(keyed, side, keyed["desc_key"]), "left_anti") \
        .select(*fact.columns)


def all_transactions(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Like ``classify_transactions``, with a null type for the rows no rule classifies."""
    keyed = with_description_key(fact, rules)
    side = _rules_side(rules)
    return keyed.join(side, _rule_key_match(keyed, side, keyed["desc_key"]), "left") \
        .select(*fact.columns, "transaction_type")


def settlement_type_totals(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Row count and total by (country, account, transaction_type), null type
    for unclassified rows."""
    return (all_transactions(fact, rules)
            .groupBy("country", "account", "transaction_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast(AMOUNT).alias("total")))


def order_total(country: Column) -> Column:
    """product_sales + shipping_credits + gift_wrap_credits (+ points_fees +
    other in JP); null if any term is null."""
    base = F.col("product_sales") + F.col("shipping_credits") + F.col("gift_wrap_credits")
    return F.when(country == "JP", base + F.col("points_fees") + F.col("other")).otherwise(base)


def with_order_amounts(df: DataFrame) -> DataFrame:
    ot = order_total(F.col("country"))
    return df.withColumn("order_total", ot) \
        .withColumn("sales_amount", F.col("order_total") + F.col("promotional_rebates"))


def _sum0(c, dtype: str = AMOUNT) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


SUM_KEYS = ("country", "account", "sku", "transaction_type")
SUMS_DDL = ", ".join([*(f"{k} string" for k in SUM_KEYS), "rows bigint", *(f"{c} {AMOUNT}" for c in ORDER_SUM_COLUMNS)])


def transaction_sums(fact: DataFrame, rules: DataFrame, literal: bool = False) -> DataFrame:
    """Sums of all measures by account, SKU and transaction type."""
    classified = with_order_amounts(classify_transactions(fact, rules, literal))
    return classified.groupBy(*SUM_KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                             *[F.sum(c).cast(AMOUNT).alias(c) for c in ORDER_SUM_COLUMNS])


def add_sums(sums: DataFrame) -> DataFrame:
    """Add up the ``transaction_sums`` of separate parts of the fact."""
    return sums.groupBy(*SUM_KEYS).agg(F.sum("rows").alias("rows"),
                                       *[F.sum(c).cast(AMOUNT).alias(c) for c in ORDER_SUM_COLUMNS])


class SettlementCube:
    """The classified fact aggregated once by (country, account, sku, type).

    Holds the sums of all measures plus order_total and sales_amount, and
    the model_no of each SKU. Every settlement report reads from it.
    """

    def __init__(self, fact: DataFrame, rules: DataFrame, catalogue: DataFrame,
                 literal: bool = False):
        self._resolve(transaction_sums(fact, rules, literal), catalogue, literal)

    @classmethod
    def from_sums(cls, sums: DataFrame, catalogue: DataFrame) -> SettlementCube:
        """The cube of ``transaction_sums`` that have been stored."""
        made = cls.__new__(cls)
        made._resolve(sums, catalogue, literal=False)
        return made

    def _resolve(self, sums: DataFrame, catalogue: DataFrame, literal: bool) -> None:
        self.literal = literal
        cube = cut_lineage(sums)
        models = landed(
            resolve_settlement_skus(cube.select("sku"), catalogue).select("sku", "model_no"))
        self.cube = cube.join(models, "sku", "left")

    def order_rollup(self) -> DataFrame:
        rows = self.cube.filter(F.col("transaction_type").isin(*SALES_TYPES)
                                & F.col("sku").isNotNull())
        return rows.groupBy(*KEYS).agg(*[_sum0(c).alias(c) for c in ORDER_SUM_COLUMNS])

    def fee_pools(self, split_freight: bool = False) -> DataFrame:
        """SKU-less charges by pool. In legacy mode the two freight sources stay apart."""
        tt = F.col("transaction_type")
        if split_freight:
            freight = (F.when(tt == TT_ORDER, F.lit(_ORDER_FREIGHT))
                       .when(tt == TT_ADJUSTMENT, F.lit(_ADJUSTMENT_FREIGHT)))
        else:
            freight = F.when(tt.isin(TT_ORDER, TT_ADJUSTMENT), F.lit(FBA_SHIPPING_POOL))
        pool = F.coalesce(freight, F.replace(tt, F.lit("-"), F.lit("_")))
        rows = self.cube.filter(F.col("sku").isNull()).withColumn("pool", pool)
        return rows.groupBy("country", "account", "pool").agg(_sum0("total").alias("amount"))

    def after_sales(self) -> DataFrame:
        rows = self.cube.filter(F.col("transaction_type").isin(*AFTER_SALES_TYPES)
                                & F.col("sku").isNotNull())
        is_refund = F.col("transaction_type") == TT_REFUND
        is_adjust = F.col("transaction_type") == TT_ADJUSTMENT

        def part(cond, c):
            return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))

        refund = sum((part(is_refund, c) for c in ("product_sales", "shipping_credits",
                                                   "points_fees", "gift_wrap_credits",
                                                   "promotional_rebates")), F.lit(0))
        return rows.groupBy(*KEYS).agg(
            refund.cast(AMOUNT).alias("refund"),
            part(is_refund, "product_sales_tax").cast(AMOUNT).alias("refund_sales_tax"),
            part(is_refund, "marketplace_withheld_tax").cast(AMOUNT).alias("refund_withheld_tax"),
            (part(is_adjust, "total") + part(is_adjust, "other")).cast(AMOUNT).alias("adjustment"),
            F.count_if(is_refund).alias("refund_groups"))


def account_sales(rollup: DataFrame) -> DataFrame:
    """S: the summed sales_amount of each account's order roll-up."""
    return rollup.groupBy(*ACCOUNT).agg(F.sum("sales_amount").alias("account_sales"))


def share(sales_amount: Column, amount: Column, total_sales: Column) -> Column:
    """sales_amount x amount / S as double; null when S is 0."""
    return F.try_divide(sales_amount.cast("double") * amount.cast("double"),
                        total_sales.cast("double"))


def allocate_fee_pools(rollup: DataFrame, pools: DataFrame) -> DataFrame:
    """Each model's share of each of its account's pools, by sales_amount."""
    with_s = join_null_safe(rollup, account_sales(rollup), ACCOUNT)
    return (join_null_safe(with_s, pools, ACCOUNT)
            .select(*KEYS, "pool",
                    share(F.col("sales_amount"), F.col("amount"),
                          F.col("account_sales")).alias("share")))


def unallocated_fee_pools(rollup: DataFrame, pools: DataFrame) -> DataFrame:
    """Pools of accounts with no order roll-up rows or zero summed sales."""
    s = account_sales(rollup)
    reason = F.when(F.col("account_sales").isNull(), F.lit("no_orders")) \
        .when(F.col("account_sales") == 0, F.lit("zero_sales"))
    return (join_null_safe(pools, s, ACCOUNT, "left")
            .select("country", "account", "pool", "amount", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _pool_amounts(pools: DataFrame, names) -> DataFrame:
    """One row per account with one amount column per named pool."""
    return pools.groupBy(*ACCOUNT).agg(
        *[F.sum(F.when(F.col("pool") == name, F.col("amount"))).alias(f"amt_{i}")
          for i, name in enumerate(names)],
        *[F.max(F.when(F.col("pool") == name, F.lit(True))).alias(f"has_{i}")
          for i, name in enumerate(names)])


def settlement_summary(cube: SettlementCube) -> DataFrame:
    """Per (country, account, model_no): order sums, allocated pools, refunds."""
    literal = cube.literal
    rollup = cube.order_rollup()
    pools = cube.fee_pools(split_freight=literal)
    after = cube.after_sales()
    names = [p for _, p in SUMMARY_POOLS]
    if literal:
        names = names + [_ORDER_FREIGHT, _ADJUSTMENT_FREIGHT]
    per_account = join_null_safe(account_sales(rollup), _pool_amounts(pools, names), ACCOUNT, "left")
    with_shares = join_null_safe(rollup, per_account, ACCOUNT, "left")
    shares = {name: share(F.col("sales_amount"), F.col(f"amt_{i}"), F.col("account_sales"))
              for i, name in enumerate(names)}
    pool_cols = {}
    for column, name in SUMMARY_POOLS:
        pool_cols[column] = shares[name]
    if literal:
        has_adjust = F.col(f"has_{names.index(_ADJUSTMENT_FREIGHT)}")
        pool_cols["pool_fba_shipping"] = F.when(has_adjust, shares[_ADJUSTMENT_FREIGHT]) \
            .otherwise(shares[_ORDER_FREIGHT])
    orders = with_shares.select(*KEYS, *[F.col(c) for c in ORDER_SUM_COLUMNS],
                                *[v.alias(k) for k, v in pool_cols.items()],
                                F.lit(True).alias("has_orders"))
    both = join_null_safe(orders, after, KEYS, "full_outer")

    def z(c, dtype=AMOUNT):
        return F.coalesce(F.col(c), F.lit(0)).cast(dtype)

    has_orders = F.coalesce(F.col("has_orders"), F.lit(False))
    cols = [F.col(k) for k in KEYS]
    for c in ("order_total", "sales_amount") + SETTLEMENT_MEASURES:
        if c in ("product_sales_tax", "marketplace_withheld_tax"):
            tax = "refund_sales_tax" if c == "product_sales_tax" else "refund_withheld_tax"
            value = (z(c) + z(tax)).cast(AMOUNT)
            if literal:
                value = F.when(has_orders, value).otherwise(F.lit(0).cast(AMOUNT))
            cols.append(value.alias(c))
        else:
            cols.append(z(c).alias(c))
    for column, _ in SUMMARY_POOLS:
        if literal and column == "pool_refund":
            continue
        cols.append(z(column, "double").alias(column))
    if literal:
        has_refund = F.coalesce(F.col("refund_groups"), F.lit(0)) > 0
        refund = F.when(has_refund, z("refund")) \
            .otherwise(F.coalesce(F.col("pool_refund"), F.lit(0)).cast(AMOUNT))
        cols.append(refund.cast(AMOUNT).alias("refund"))
    else:
        cols.append(z("refund").alias("refund"))
    cols.append(z("adjustment").alias("adjustment"))
    return both.select(*cols)


def pivot_fee_pools(pools: DataFrame, pool_names) -> DataFrame:
    """One row per account, one column per named pool ('-' in names becomes '_').

    The pool names are passed in, so the pivot needs no extra pass to find them.
    """
    names = [n.replace("-", "_") for n in pool_names]
    renamed = pools.withColumn("pool", F.replace(F.col("pool"), F.lit("-"), F.lit("_")))
    return renamed.groupBy(*ACCOUNT).pivot("pool", names).agg(F.sum("amount"))


def labelled_settlement_summary(summary: DataFrame) -> DataFrame:
    """The summary unpivoted to (country, account, model_no, label, amount)."""
    values = [c for c in summary.columns if c not in KEYS]
    as_double = summary.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in values])
    long = as_double.unpivot(KEYS, values, "column", "amount")
    labels = F.create_map(*[F.lit(x) for kv in DISPLAY_LABELS.items() for x in kv])
    label = F.coalesce(F.element_at(labels, F.col("column")), F.col("column"))
    return long.select(*KEYS, label.alias("label"), "amount")


def display_labelled_columns(summary: DataFrame) -> DataFrame:
    """The wide summary with display labels as column names (country as 国家C)."""
    from marketlens.schemas import COUNTRY_LABEL
    return summary.select(*[F.col(c).alias(COUNTRY_LABEL if c == "country"
                                           else DISPLAY_LABELS.get(c, c))
                            for c in summary.columns])


def refund_rate_by_model(summary: DataFrame) -> DataFrame:
    """Share of settled sales refunded: -refund / sales_amount."""
    rate = F.when(F.col("sales_amount") != 0, ratio(-F.col("refund"), F.col("sales_amount")))
    return summary.select(*KEYS, "refund", "sales_amount", rate.alias("refund_rate"))
