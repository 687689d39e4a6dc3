"""Advertising jobs: campaign cleaning and tokens, resolution, KPIs, spend.

Each job takes a Spark session and the folder of a report store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import ads as ops
from marketlens.operators import campaigns, catalogue, resolve
from marketlens.plans.common import ad_fact, store
from marketlens.session import landed


def clean_campaign_names(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.cleaned_names(ad_fact(store(spark, folder)))


def campaign_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_tokens(ad_fact(store(spark, folder)))


def split_campaign_measures(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.schemas import SPLIT_MEASURES
    tokens = campaigns.campaign_tokens(ad_fact(store(spark, folder)), keep=SPLIT_MEASURES)
    shares = campaigns.split_measures(tokens)
    return shares.select("file_name", "line_no", "token_no", "token", *SPLIT_MEASURES)


def _tokens(st):
    return campaigns.campaign_tokens(ad_fact(st))


def like_patterns(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return resolve.like_patterns(_tokens(st), st.product_codes)


def resolve_campaign_tokens(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return resolve.resolve_tokens(_tokens(st), st.product_codes)


def catalogue_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.catalogue_by_sku(store(spark, folder).product_codes)


def catalogue_by_asin(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.catalogue_by_asin(store(spark, folder).product_codes)


def distinct_models(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.distinct_models(store(spark, folder).product_codes)


def clean_model_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.clean_model_numbers(store(spark, folder).product_codes)


def catalogue_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.catalogue_key_conflicts(store(spark, folder).product_codes)


def sku_family_components(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.sku_family_components(store(spark, folder).product_codes)


def product_ad_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Kind A: ten sums and three ratios by country, account, model and ASIN."""
    st = store(spark, folder)
    return ops.product_ad_kpis(ad_fact(st, ["A"]), st.product_codes)


def display_ad_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Kind D: six sums and three ratios by country, account, model and ASIN."""
    st = store(spark, folder)
    return ops.display_ad_kpis(ad_fact(st, ["D"]), st.product_codes)


def campaign_ad_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Kind V campaigns split across their products, by country, account, model."""
    st = store(spark, folder)
    return ops.campaign_ad_kpis(ad_fact(st, ["V"]), st.product_codes, kind="V")


def headline_ad_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Kind H campaigns split across their products, by country, account, model."""
    st = store(spark, folder)
    return ops.campaign_ad_kpis(ad_fact(st, ["H"]), st.product_codes, kind="H")


def campaign_ad_kpis_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Kind V campaign KPIs with the legacy 1/n**n split, for reconciliation."""
    st = store(spark, folder)
    return ops.campaign_ad_kpis(ad_fact(st, ["V"]), st.product_codes, kind="V", literal=True)


def ad_spend_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Spend of all kinds by account, country and cleaned model number."""
    st = store(spark, folder)
    return ops.ad_spend_by_model(ad_fact(st), st.product_codes)


def weekly_ad_spend_by_model(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return ops.weekly_ad_spend_by_model(ad_fact(st), st.product_codes)


def unresolved_campaign_tokens(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return ops.unresolved_campaign_tokens(ad_fact(st), st.product_codes)


def unmatched_ad_skus(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return ops.unmatched_ad_skus(ad_fact(st, ["A", "D"]), st.product_codes)


def resolution_audit(spark: SparkSession, folder: str) -> DataFrame:
    st = store(spark, folder)
    return ops.resolution_audit(ad_fact(st), st.product_codes)


def top_models_by_spend(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` models by ad spend per country and account ('' excluded)."""
    from marketlens.operators.reports import top_per_group
    spend = ad_spend_by_model(spark, folder).filter(F.col("model_no") != "")
    return top_per_group(spend, ["country", "account"], "spend", top) \
        .select("country", "account", "rank", "model_no", "spend")


def campaign_model_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learned model proposals for campaign tokens the rule tiers leave unresolved."""
    from marketlens.operators import classifier
    st = store(spark, folder)
    resolved = resolve.resolve_tokens(_tokens(st), st.product_codes)
    return classifier.classify_unresolved(resolved)


def campaign_classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How far proposals for unresolved tokens can be trusted, by country and acceptance bar."""
    from marketlens.operators import classifier
    st = store(spark, folder)
    tokens = campaigns.campaign_tokens(ad_fact(st), keep=("country",)).select("country", "token").distinct()
    tokens = landed(tokens, "country-tokens")
    resolved = landed(resolve.resolve_tokens(tokens, st.product_codes), "resolved-tokens")
    return classifier.classifier_quality(resolved, tokens)
