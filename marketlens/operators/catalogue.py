"""Product catalogue operators: first-row dedupe, models, conflicts, families.

"First" is the row with the lowest ``ord``. Dedupe is a hash aggregate of
``min(struct(ord, ...))`` rather than a ranking window: it needs no sort, and
map-side partial aggregation keeps one hot SKU from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import clean_model_no
from marketlens.operators.components import connected_components

CATALOGUE_COLUMNS = ("ord", "sku", "asin", "model_no")


def first_row_by(catalogue: DataFrame, key: str) -> DataFrame:
    """One catalogue row per distinct ``key`` (null is its own group): lowest ord."""
    others = [c for c in CATALOGUE_COLUMNS if c != key]
    first = F.min(F.struct(*others)).alias("first")
    return (catalogue.groupBy(key).agg(first)
            .select(*[F.col(key) if c == key else F.col(f"first.{c}").alias(c)
                      for c in CATALOGUE_COLUMNS]))


def catalogue_by_sku(catalogue: DataFrame) -> DataFrame:
    return first_row_by(catalogue, "sku")


def catalogue_by_asin(catalogue: DataFrame) -> DataFrame:
    return first_row_by(catalogue, "asin")


def distinct_models(catalogue: DataFrame) -> DataFrame:
    """Model numbers reachable through the SKU-deduplicated catalogue."""
    return catalogue_by_sku(catalogue).select("model_no").distinct()


def clean_model_numbers(catalogue: DataFrame) -> DataFrame:
    """Each distinct non-null model number with TABs and '-New' removed."""
    return (catalogue.filter(F.col("model_no").isNotNull()).select("model_no").distinct()
            .withColumn("cleaned", clean_model_no(F.col("model_no"))))


def _distinct_count_with_null(c: str):
    return (F.count_distinct(F.col(c))
            + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint")


def catalogue_key_conflicts(catalogue: DataFrame) -> DataFrame:
    """SKUs mapping to more than one model or ASIN (null counts as a value)."""
    per_sku = catalogue.groupBy("sku").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_count_with_null("model_no").alias("models"),
        _distinct_count_with_null("asin").alias("asins"),
        F.min_by("model_no", "ord").alias("first_model_no"))
    return per_sku.filter((F.col("models") > 1) | (F.col("asins") > 1))


def sku_family_components(catalogue: DataFrame) -> DataFrame:
    """Connected components of catalogue rows linked by equal sku, asin or model_no.

    Each row is linked to the first row of each of its key values, which
    connects the same rows as linking all pairs would.
    """
    keys = [F.concat(F.lit(f"{c}:"), F.col(c)) for c in ("sku", "asin", "model_no")]
    rows = catalogue.select("ord", F.explode(F.array(F.concat(F.lit("ord:"), "ord"), *keys)).alias("key"))
    rows = rows.filter(F.col("key").isNotNull())
    links = rows.join(rows.groupBy("key").agg(F.min("ord").alias("first")), "key")
    families = connected_components(links, "ord", "first").withColumnsRenamed(
        {"node": "ord", "component": "family_id"})
    sizes = families.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_rows"))
    return families.join(sizes, "family_id").select("ord", "family_id", "family_rows")
