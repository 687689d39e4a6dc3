"""Advertising KPIs and spend roll-ups.

Every report is one hash aggregate: partial sums on the map side, one
exchange on the report's keys, final sums. Ratios are computed on the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.amounts import ratio
from marketlens.functions.text import clean_model_no
from marketlens.operators.campaigns import campaign_tokens, split_measures
from marketlens.operators.catalogue import catalogue_by_sku
from marketlens.operators.resolve import attach_models, resolve_tokens
from marketlens.schemas import CAMPAIGN_SUMS, DISPLAY_AD_SUMS, PRODUCT_AD_SUMS, SPLIT_MEASURES
from marketlens.session import landed


def nonzero_spend(df: DataFrame, column: str = "spend") -> DataFrame:
    """Drop rows whose spend is exactly 0; null and negative spend stay."""
    return df.filter(~F.col(column).eqNullSafe(0))


def with_ratios(df: DataFrame) -> DataFrame:
    """cr = units/clicks, ctr = clicks/impressions, cpc = spend/clicks."""
    return df.select("*",
                     ratio(F.col("units"), F.col("clicks")).alias("cr"),
                     ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                     ratio(F.col("spend"), F.col("clicks")).alias("cpc"))


def exact_sku_models(ad_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add model_no from the first catalogue row with exactly the row's sku."""
    lookup = (catalogue_by_sku(catalogue).filter(F.col("sku").isNotNull())
              .select("sku", "model_no"))
    return ad_rows.join(lookup, "sku", "left")


def product_ad_kpis(ad_fact: DataFrame, catalogue: DataFrame, kind: str = "A",
                    sums=PRODUCT_AD_SUMS) -> DataFrame:
    """Sums and ratios by (country, account, model_no, asin) for one SKU-keyed kind."""
    rows = ad_fact.filter(F.col("kind") == kind)
    rows = nonzero_spend(exact_sku_models(rows, catalogue))
    rows = rows.filter(F.col("model_no").isNotNull() & F.col("asin").isNotNull())
    keys = ["country", "account", "model_no", "asin"]
    agg = rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return with_ratios(agg)


def display_ad_kpis(ad_fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    return product_ad_kpis(ad_fact, catalogue, kind="D", sums=DISPLAY_AD_SUMS)


def token_totals(ad_rows: DataFrame, keys, measures, literal: bool = False,
                 drop_zero_spend: bool = False) -> DataFrame:
    """Split token rows summed by (keys, token), with ``token_rows`` counted.

    This is the one pass over the ad fact: tokens are exploded and split per
    row, then pre-aggregated (map-side partial sums) before the shuffle. The
    result is small, so token resolution and every later regroup by model
    read it instead of the fact. Shares are exact decimals, so summing
    per token first changes no total.
    """
    tokens = campaign_tokens(ad_rows, keep=tuple(keys) + tuple(measures))
    shares = split_measures(tokens, measures=measures, literal=literal)
    if drop_zero_spend:
        shares = nonzero_spend(shares)
    totals = shares.groupBy(*keys, "token").agg(
        F.count(F.lit(1)).alias("token_rows"), *[F.sum(m).alias(m) for m in measures])
    return landed(totals, "token-totals")


def resolved_totals(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Token totals with each token's tier and model_no attached."""
    return attach_models(totals, resolve_tokens(totals, catalogue))


def _sum_shares(c: str):
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)").alias(c)


def campaign_ad_kpis(ad_fact: DataFrame, catalogue: DataFrame, kind: str = "V",
                     literal: bool = False) -> DataFrame:
    """Campaign KPIs by (country, account, model_no) over split token rows."""
    totals = token_totals(ad_fact.filter(F.col("kind") == kind), ("country", "account"),
                          SPLIT_MEASURES, literal=literal, drop_zero_spend=True)
    rows = resolved_totals(totals, catalogue)
    agg = rows.groupBy("country", "account", "model_no").agg(*[_sum_shares(c) for c in CAMPAIGN_SUMS])
    return with_ratios(agg)


def spend_totals(ad_fact: DataFrame, catalogue: DataFrame, keys) -> DataFrame:
    """Spend per (keys, token) with tier and cleaned model_no."""
    rows = resolved_totals(token_totals(ad_fact, keys, ("spend",)), catalogue)
    return rows.withColumn("model_no", clean_model_no(F.col("model_no")))


def ad_spend_by_model(ad_fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Spend over all kinds by (account, country, cleaned model_no), '' included.

    Resolution must give every token row exactly one model. The job fails if
    a row was lost, repeated or left without one.
    """
    totals = token_totals(ad_fact, ("account", "country"), ("spend",))
    resolved = landed(resolved_totals(totals, catalogue).withColumn(
        "model_no", clean_model_no(F.col("model_no"))), "resolved-spend")
    check_resolution(totals, resolved)
    return resolved.groupBy("account", "country", "model_no").agg(_sum_shares("spend"))


def check_resolution(totals: DataFrame, resolved: DataFrame) -> None:
    """Raise unless ``resolved`` has the token rows of ``totals``, each with a model."""
    expected = totals.agg(F.sum("token_rows")).first()[0] or 0
    found, missing = resolved.agg(F.sum("token_rows"), F.count_if(F.col("model_no").isNull())).first()
    if (found or 0) != expected or missing:
        raise ValueError(f"token resolution gave {found or 0} rows for {expected}, {missing} of them without a model")


def weekly_ad_spend_by_model(ad_fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Spend by (week, country, cleaned model_no), accounts added up."""
    from marketlens.functions.names import week
    rows = spend_totals(ad_fact.withColumn("week", week(F.col("file_name"))), catalogue,
                        ("week", "country"))
    return rows.groupBy("week", "country", "model_no").agg(_sum_shares("spend"))


def unresolved_campaign_tokens(ad_fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Tokens of tier 'none' by (country, account, kind, token) with their spend."""
    rows = spend_totals(ad_fact, catalogue, ("country", "account", "kind"))
    return rows.filter(F.col("tier") == "none").select(
        "country", "account", "kind", "token", "token_rows",
        F.coalesce("spend", F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)").alias("spend"))


def unmatched_ad_skus(ad_fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """A/D rows whose sku is null or absent from the catalogue, with their spend."""
    known = catalogue.filter(F.col("sku").isNotNull()).select("sku").distinct()
    rows = ad_fact.filter(F.col("kind").isin("A", "D")).join(known, "sku", "left_anti")
    return (rows.groupBy("country", "account", "kind", "sku")
            .agg(F.count(F.lit(1)).alias("ad_rows"),
                 F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(28,4)")).alias("spend")))


def resolution_audit(ad_fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row: token rows before and after resolution, null and '' models.

    Counted on the per-token totals: attaching models must neither drop nor
    repeat a token, so the summed row counts before and after must agree.
    """
    totals = token_totals(ad_fact, ("country", "account"), ())
    resolved = resolved_totals(totals, catalogue)
    tagged = (totals.select(F.lit(1).alias("side_in"), "token_rows",
                            F.lit(None).cast("string").alias("model_no"))
              .unionByName(resolved.select(F.lit(0).alias("side_in"), "token_rows", "model_no")))
    out = F.col("side_in") == 0
    n = F.col("token_rows")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = tagged.agg(total(~out).alias("rows_in"), total(out).alias("rows_out"),
                        total(out & F.col("model_no").isNull()).alias("null_models"),
                        total(out & (F.col("model_no") == "")).alias("empty_models"))
    return counts.withColumn("complete", (F.col("rows_in") == F.col("rows_out"))
                             & (F.col("null_models") == 0))
