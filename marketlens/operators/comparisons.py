"""What changes between two versions of the same figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import clean_model_no
from marketlens.operators import ads
from marketlens.operators.settlement import SettlementCube
from marketlens.schemas import SUMMARY_KEYS
from marketlens.session import join_null_safe

KEYS = list(SUMMARY_KEYS)


def differing_figures(current: DataFrame, legacy: DataFrame, report: str, least: float = 0.00005) -> DataFrame:
    """Every figure of two reports, keyed by country, account and model, that differs by more than ``least``.

    Only measures of both reports are compared. A figure that one report lacks
    and the other has differs too.
    """
    measures = [c for c in current.columns if c in legacy.columns and c not in KEYS]

    def figures(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEYS, *[F.col(c).cast("double") for c in measures]).unpivot(KEYS, measures, "measure", name)

    both = join_null_safe(figures(current, "current_value"), figures(legacy, "legacy_value"), [*KEYS, "measure"], "full_outer")
    one_null = F.col("current_value").isNull() != F.col("legacy_value").isNull()
    apart = F.abs(F.col("current_value") - F.col("legacy_value")) > least
    return both.filter(one_null | apart).select(F.lit(report).alias("report"), *KEYS, "measure", "current_value", "legacy_value")


def reversed_catalogue(catalogue: DataFrame) -> DataFrame:
    """The same rows in reverse, so that the last row of a repeated key wins."""
    return catalogue.withColumn("ord", -F.col("ord"))


def catalogue_change_impact(ad_rows: DataFrame, sums: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Spend and sales of every model that two catalogues see differently.

    ``ad_rows`` is the ad fact; ``sums`` are the settlements' ``transaction_sums``,
    which don't depend on the catalogue, so the lines are read once for both.
    """
    def summed(rows: DataFrame, value: Column, name: str) -> DataFrame:
        return (rows.groupBy("country", "account", clean_model_no(F.col("model_no")).alias("model_no"))
                .agg(F.sum(value).alias(name)))

    out = None
    for name, catalogue in (("before", before), ("after", after)):
        spend = summed(ads.ad_spend_by_model(ad_rows, catalogue), F.col("spend"), f"spend_{name}")
        orders = SettlementCube.from_sums(sums, catalogue).order_rollup()
        both = join_null_safe(spend, summed(orders, F.col("sales_amount"), f"sales_{name}"), KEYS, "full_outer")
        out = both if out is None else join_null_safe(out, both, KEYS, "full_outer")
    amounts = {f"{kind}_{name}": F.coalesce(f"{kind}_{name}", F.lit(0)).cast(dtype)
               for kind, dtype in (("spend", "decimal(38,6)"), ("sales", "decimal(28,4)")) for name in ("before", "after")}
    rows = out.select(*KEYS, *[value.alias(name) for name, value in amounts.items()])
    return rows.filter((F.col("spend_before") != F.col("spend_after")) | (F.col("sales_before") != F.col("sales_after")))
