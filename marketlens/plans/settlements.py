"""Settlement jobs: classification, roll-ups, pools, the summary and its views.

Each job takes a Spark session and the folder of a report store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.names import week
from marketlens.operators import reports
from marketlens.operators import resolve
from marketlens.operators import settlement as ops
from marketlens.plans.common import ad_fact, cube, settlement_fact, store, write_partitioned
from marketlens.schemas import SALES_TYPES, SETTLEMENT_MEASURES, SUMMARY_KEYS
from marketlens.session import landed, run_folder


def classify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    classified = ops.classify_transactions(settlement_fact(st, "type", "description", "sku"), st.txn_rules)
    return classified.select("file_name", "line_no", "country", "account", "type",
                             "description", "sku", "transaction_type")


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return ops.unmatched_transactions(settlement_fact(st), st.txn_rules).select(
        "file_name", "line_no", "country", "account", "type", "description", "sku", "total")


def settlement_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return ops.settlement_type_totals(settlement_fact(st, "type", "description", "total"), st.txn_rules)


def resolve_settlement_skus(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return resolve.resolve_settlement_skus(settlement_fact(st, "sku").select("sku"), st.product_codes)


def order_rollup_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return cube(store(spark, folder)).order_rollup()


def fee_pools(spark: SparkSession, folder: str) -> DataFrame:
    return cube(store(spark, folder)).fee_pools()


def allocate_fee_pools(spark: SparkSession, folder: str) -> DataFrame:
    c = cube(store(spark, folder))
    return ops.allocate_fee_pools(c.order_rollup(), c.fee_pools())


def unallocated_fee_pools(spark: SparkSession, folder: str) -> DataFrame:
    c = cube(store(spark, folder))
    return ops.unallocated_fee_pools(c.order_rollup(), c.fee_pools())


def after_sales_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return cube(store(spark, folder)).after_sales().drop("refund_groups")


def summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement summary, computed once and read from its written rows."""
    return landed(ops.settlement_summary(cube(store(spark, folder))), "summary-rows")


def settlement_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sales, allocated account fees, refunds and adjustments per model.

    Writes the summary to a new folder, partitioned by country and account,
    and a copy with display labels beside it. Returns the rows.
    """
    rows, out = summary_rows(spark, folder), out or run_folder(spark, "settlement-summary")
    write_partitioned(rows, f"{out}/summary", mode="errorifexists")
    ops.display_labelled_columns(rows).write.parquet(f"{out}/labelled")
    return rows


def settlement_summary_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with the legacy numbers, for reconciliation with old reports."""
    return ops.settlement_summary(cube(store(spark, folder), literal=True))


def labelled_settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary by display label; also written with the labels as column headers."""
    rows = summary_rows(spark, folder)
    ops.display_labelled_columns(rows).write.parquet(f"{run_folder(spark, 'labelled-summary')}/labelled")
    return ops.labelled_settlement_summary(rows)


def refund_rate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return ops.refund_rate_by_model(summary_rows(spark, folder))


def top_models_by_sales(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` models by settled sales amount per country, over all accounts."""
    summary = summary_rows(spark, folder)
    per_model = (summary.groupBy("country", "model_no")
                 .agg(F.sum("sales_amount").cast("decimal(28,4)").alias("sales_amount")))
    return reports.top_per_group(per_model, ["country"], "sales_amount", top) \
        .select("country", "rank", "model_no", "sales_amount")


def _order_rows(st, extra=()):
    """Classified sales rows with a SKU, their order amounts and model_no."""
    fact = settlement_fact(st, "type", "order_id", "sku", "description", *SETTLEMENT_MEASURES)
    rows = ops.with_order_amounts(ops.classify_transactions(fact, st.txn_rules))
    rows = rows.filter(F.col("transaction_type").isin(*SALES_TYPES) & F.col("sku").isNotNull())
    models = resolve.resolve_settlement_skus(rows.select("sku"), st.product_codes) \
        .select("sku", "model_no")
    return rows.join(landed(models), "sku", "left")


def weekly_sales_by_model(spark: SparkSession, folder: str) -> DataFrame:
    rows = _order_rows(store(spark, folder)).withColumn("week", week(F.col("file_name")))
    return (rows.groupBy("week", "country", "model_no")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(28,4)").alias("order_total"),
                 F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(28,4)")
                 .alias("sales_amount")))


def approx_distinct_orders_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per model (1% relative error)."""
    rows = _order_rows(store(spark, folder))
    return (rows.groupBy(*SUMMARY_KEYS)
            .agg(F.approx_count_distinct("order_id", rsd=0.01).cast("double").alias("approx_orders")))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of order product sales per country."""
    st = store(spark, folder)
    rows = ops.classify_transactions(
        settlement_fact(st, "type", "sku", "description", "product_sales"), st.txn_rules).filter(
        (F.col("transaction_type") == "Order") & F.col("sku").isNotNull()
        & F.col("product_sales").isNotNull())
    q = F.percentile_approx(F.col("product_sales").cast("double"), [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("country").agg(q.alias("q"))
            .select("country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def model_ad_cost_ratio(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.plans.ads import ad_spend_by_model
    return reports.model_ad_cost_ratio(ad_spend_by_model(spark, folder),
                                       summary_rows(spark, folder))


def account_pnl(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.plans.ads import ad_spend_by_model
    st = store(spark, folder)
    c = cube(st)
    return reports.account_pnl(settlement_fact(st, "total"), c.order_rollup(), c.fee_pools(),
                               c.after_sales(), ad_spend_by_model(spark, folder))


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Four weeks of spend forecast per country and model from weekly history."""
    from marketlens.operators.ads import weekly_ad_spend_by_model
    st = store(spark, folder)
    weekly = weekly_ad_spend_by_model(ad_fact(st), st.product_codes)
    return reports.spend_forecast(weekly)
