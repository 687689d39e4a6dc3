"""Campaign tokens and the even split of a row's measures among them.

A row's cleaned name is split on '+' and exploded, one row per token. Shares
are computed from the token count taken before the explode, so the split is
a narrow, per-row transformation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import clean_campaign_name, split_tokens
from marketlens.schemas import SPLIT_MEASURES

SHARE = "decimal(38,6)"
# Above this token count n, n**n exceeds every measure by more than 1e6, so a
# legacy share truncates to exactly 0.
_EXACT_POWER_MAX = 20


def cleaned_names(ad_fact: DataFrame) -> DataFrame:
    """Each distinct non-null sku text with its cleaned form."""
    return (ad_fact.filter(F.col("sku").isNotNull()).select(F.col("sku").alias("raw")).distinct()
            .withColumn("cleaned", clean_campaign_name(F.col("raw"))))


def campaign_tokens(ad_fact: DataFrame, keep=()) -> DataFrame:
    """One row per ad row and product token of its cleaned sku.

    Null or empty sku gives the single token ''. ``keep`` names extra ad fact
    columns to carry along.
    """
    cleaned = F.when(F.col("sku").isNull(), F.lit("")).otherwise(clean_campaign_name(F.col("sku")))
    with_tokens = ad_fact.withColumn("_tokens", split_tokens(cleaned))
    return with_tokens.select(
        "file_name", "line_no", *keep,
        F.posexplode("_tokens").alias("_pos", "token"),
        F.size("_tokens").cast("int").alias("n_tokens"),
    ).select("file_name", "line_no", *keep,
             (F.col("_pos") + 1).cast("int").alias("token_no"), "n_tokens", "token")


def _micro_units(x: Column) -> Column:
    """x in millionths as an exact decimal integer."""
    return (x.cast("decimal(24,4)") * F.lit(1000000)).cast("decimal(38,0)")


def truncated_share(x: Column, divisor: Column) -> Column:
    """x / divisor truncated toward zero to 6 decimals, computed exactly.

    The quotient is taken in integer millionths with an exact remainder, so no
    intermediate rounding can cross a 6-decimal boundary.
    """
    micro = _micro_units(x)
    d = divisor.cast("decimal(38,0)")
    whole = micro - micro % d
    return (whole / (d * F.lit(1000000))).cast(SHARE)


def _power_self(n: Column) -> Column:
    """n ** n as an exact decimal(38,0), for 1 <= n <= 20."""
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(1).cast("decimal(38,0)"),
                       lambda acc, _: (acc * n).cast("decimal(38,0)"))


def even_share(x: Column, n: Column, token_no: Column) -> Column:
    """Share of token ``token_no`` of n: x/n truncated, remainder to the first."""
    share = truncated_share(x, n)
    first = (x.cast(SHARE) - share * (n - 1)).cast(SHARE)
    return F.when(x.isNull(), F.lit(None).cast(SHARE)) \
        .when(token_no == 1, first).otherwise(share)


def legacy_share(x: Column, n: Column) -> Column:
    """Legacy split: every token gets x / n**n, truncated, nothing redistributed."""
    small = truncated_share(x, _power_self(F.least(n, F.lit(_EXACT_POWER_MAX))))
    return F.when(x.isNull(), F.lit(None).cast(SHARE)) \
        .when(n > _EXACT_POWER_MAX, F.lit(0).cast(SHARE)).otherwise(small)


def split_measures(tokens: DataFrame, measures=SPLIT_MEASURES, literal: bool = False) -> DataFrame:
    """Replace each measure by the token's share of it (decimal(38,6))."""
    n, k = F.col("n_tokens"), F.col("token_no")
    out = []
    for c in tokens.columns:
        if c in measures:
            share = legacy_share(F.col(c), n) if literal else even_share(F.col(c), n, k)
            out.append(share.alias(c))
        else:
            out.append(F.col(c))
    return tokens.select(*out)
