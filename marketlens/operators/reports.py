"""Cross-report views: rankings, ratios and account-level side-by-side totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.amounts import ratio
from marketlens.functions.text import clean_model_no
from marketlens.session import join_null_safe


def order_report(df: DataFrame, keys) -> DataFrame:
    """A report's rows in key order (nulls first), as finished reports are read."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def top_per_group(df: DataFrame, group, value: str, top: int) -> DataFrame:
    """Rows ranked by ``value`` descending (ties by model_no, binary order) per group.

    The input is an aggregate (one row per group and model), so each window
    partition holds one group's models, not raw rows.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col("model_no").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)


def model_ad_cost_ratio(spend: DataFrame, summary: DataFrame) -> DataFrame:
    """Ad spend against settled sales per (country, account, cleaned model)."""
    sales = (summary.withColumn("model_no", clean_model_no(F.col("model_no")))
             .groupBy("country", "account", "model_no")
             .agg(F.sum("sales_amount").cast("decimal(28,4)").alias("sales_amount")))
    ads = spend.select("country", "account", "model_no", F.col("spend").alias("ad_spend"))
    both = join_null_safe(ads, sales, ["country", "account", "model_no"], "full_outer")
    ad_spend = F.coalesce("ad_spend", F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)")
    sales_amount = F.coalesce("sales_amount", F.lit(0)).cast("decimal(28,4)")
    return both.select("country", "account", "model_no", ad_spend.alias("ad_spend"),
                       sales_amount.alias("sales_amount"),
                       F.when(sales_amount != 0, ratio(ad_spend, sales_amount)).alias("cost_ratio"))


def account_pnl(fact: DataFrame, rollup: DataFrame, pools: DataFrame, after: DataFrame,
                spend: DataFrame) -> DataFrame:
    """Per (country, account): settled total, sales, pools, refunds, adjustments, ad spend."""
    keys = ["country", "account"]
    parts = [
        fact.groupBy(*keys).agg(F.sum("total").alias("settled_total")),
        rollup.groupBy(*keys).agg(F.sum("sales_amount").alias("sales_amount")),
        pools.groupBy(*keys).agg(F.sum("amount").alias("fee_pools")),
        after.groupBy(*keys).agg(F.sum("refund").alias("refund"),
                                 F.sum("adjustment").alias("adjustment")),
        spend.groupBy(*keys).agg(F.sum("spend").alias("ad_spend")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = join_null_safe(out, p, keys, "full_outer")
    money = "decimal(28,4)"
    return out.select(
        *keys,
        *[F.coalesce(c, F.lit(0)).cast(money).alias(c)
          for c in ("settled_total", "sales_amount", "fee_pools", "refund", "adjustment")],
        F.coalesce("ad_spend", F.lit(0)).cast("decimal(38,6)").alias("ad_spend"))


def spend_forecast(weekly: DataFrame, horizon: int = 4, history: int = 2, weeks: int = 52) -> DataFrame:
    """Next ``horizon`` weeks of spend per (country, model_no) by a linear trend.

    All series end with the newest week of the data. Weeks without spend
    since a series began count as 0, and week numbers start again at 1 after
    ``weeks``. Series of fewer than ``history`` weeks use their mean, and
    forecasts never go below 0. Spend without a report week can't be placed
    in time and is left out.
    """
    known = weekly.filter(F.col("week").isNotNull()).groupBy("country", "model_no", "week").agg(
        F.sum("spend").cast("double").alias("spend"))
    began = known.groupBy("country", "model_no").agg(F.min("week").alias("began"))
    newest = known.agg(F.max("week").alias("newest"))
    spans = began.join(newest, F.col("began") <= F.col("newest")).withColumn(
        "week", F.explode(F.sequence("began", "newest")))
    filled = join_null_safe(spans, known, ["country", "model_no", "week"], "left").withColumn(
        "spend", F.coalesce("spend", F.lit(0.0)))
    fit = filled.groupBy("country", "model_no", "newest").agg(
        F.regr_slope("spend", "week").alias("slope"), F.regr_intercept("spend", "week").alias("intercept"),
        F.avg("spend").alias("mean"), F.count(F.lit(1)).alias("weeks"))
    ahead = fit.withColumn("week", F.explode(F.sequence(F.col("newest") + 1, F.col("newest") + horizon)))
    trend = F.when(F.col("weeks") >= history, F.col("intercept") + F.col("slope") * F.col("week"))
    return ahead.select("country", "model_no", ((F.col("week") - 1) % weeks + 1).cast("int").alias("week"),
                        F.greatest(F.coalesce(trend, F.col("mean")), F.lit(0.0)).alias("forecast_spend"),
                        F.col("weeks").cast("bigint").alias("history_weeks"))
