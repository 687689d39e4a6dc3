"""Jobs about time and profit: dated settlements, late lines, missing weeks, profit by model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import clean_model_no
from marketlens.operators import periods, resolve
from marketlens.operators.ads import ad_spend_by_model
from marketlens.operators.settlement import all_transactions, allocate_fee_pools
from marketlens.plans.common import ad_fact, cube, settlement_fact, store
from marketlens.session import landed


def settlement_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp and zone of every settlement line."""
    return periods.settlement_dates(settlement_fact(store(spark, folder), "date_time"))


def late_settlement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement lines dated in weeks before their file's report week."""
    fact = settlement_fact(store(spark, folder), "date_time", "total").select("file_name", "line_no", "date_time", "total")
    return periods.late_settlement_lines(landed(fact, "dated-lines"))


def monthly_settlement_close(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement totals by calendar month, and the part that arrived after the month was closed."""
    st = store(spark, folder)
    rows = all_transactions(settlement_fact(st, "date_time", "type", "description", "total"), st.txn_rules)
    return periods.monthly_close(rows, st.report_files)


def missing_report_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly reports that never arrived."""
    return periods.missing_report_weeks(store(spark, folder).report_files)


def model_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each model earns after marketplace fees, refunds and advertising.

    Fee pools for advertising are left out, since the ad reports cover that spend.
    """
    st, keys = store(spark, folder), ["country", "account", "model_no"]
    sums = cube(st)
    sold = landed(settlement_fact(st, "sku", "total").filter(F.col("sku").isNotNull()).groupBy("country", "account", "sku").agg(
        F.sum("total").alias("settled")), "settled-skus")
    models = resolve.resolve_settlement_skus(sold, st.product_codes).select("sku", "model_no")
    parts = [
        sold.join(models, "sku").select(*keys, "settled"),
        _fee_shares(sums).select(*keys, "fee_share"),
        ad_spend_by_model(ad_fact(st), st.product_codes).select(*keys, F.col("spend").alias("ad_spend")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    amount = {"settled": "decimal(28,4)", "fee_share": "double", "ad_spend": "decimal(38,6)"}
    out = rows.withColumn("model_no", clean_model_no(F.col("model_no"))).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in amount.items()])
    profit = F.col("settled").cast("double") + F.col("fee_share") - F.col("ad_spend").cast("double")
    return out.withColumn("profit", profit)


def _fee_shares(sums) -> DataFrame:
    """Each model's share of its account's fee pools other than advertising."""
    pools = sums.fee_pools().filter(F.col("pool") != "Ads")
    return allocate_fee_pools(sums.order_rollup(), pools).withColumnRenamed("share", "fee_share")
