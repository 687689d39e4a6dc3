"""Jobs that show what a change does to the figures before it goes live.

Each job takes a Spark session and the folder of a report store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import comparisons
from marketlens.operators.settlement import transaction_sums
from marketlens.plans import ads, settlements
from marketlens.plans.common import ad_fact, settlement_fact, store
from marketlens.schemas import SETTLEMENT_MEASURES
from marketlens.session import landed


def legacy_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure that changes when users move from the legacy reports to the corrected ones."""
    summary = comparisons.differing_figures(
        settlements.summary_rows(spark, folder), settlements.settlement_summary_literal(spark, folder), "settlement_summary")
    campaigns = comparisons.differing_figures(
        ads.campaign_ad_kpis(spark, folder), ads.campaign_ad_kpis_literal(spark, folder), "campaign_ad_kpis")
    return summary.unionByName(campaigns)


def catalogue_change_impact(spark: SparkSession, folder: str, after: DataFrame | None = None) -> DataFrame:
    """How sales and ad spend move between models with the corrected catalogue ``after``.

    Without one, it is the present catalogue in reverse: the last row of a
    repeated SKU or ASIN then decides, which shows what its conflicts are worth.
    """
    st = store(spark, folder)
    fact = settlement_fact(st, "type", "sku", "description", *SETTLEMENT_MEASURES)
    sums = landed(transaction_sums(fact, st.txn_rules), "transaction-sums")
    after = comparisons.reversed_catalogue(st.product_codes) if after is None else after
    return comparisons.catalogue_change_impact(landed(ad_fact(st), "ad-rows"), sums, st.product_codes, after)
