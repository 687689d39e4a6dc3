"""Resolving product tokens and settlement SKUs to model numbers.

Tokens resolve in three tiers: exact SKU of the SKU-deduplicated catalogue,
the token itself when it is a model number, then a case-insensitive LIKE
search of the whole catalogue taking the lowest-ord match.

The LIKE tier is a theta join, which Spark can only plan as a nested loop
over patterns x catalogue. Instead it runs as equi-joins:

* ``A%5%`` (a first letter, then a digit run) and ``%ab%`` (up to three
  characters anywhere) name a key that each matching SKU has too. The lowest
  ord per key is the answer, so no SKU is tested.
* Any other pattern probes a character gram index with its rarest literal
  gram. Only SKUs containing that gram are tested.
* Patterns made only of wildcards match by SKU length, through per-length
  tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import char_grams
from marketlens.functions.text import like_matches, like_pattern
from marketlens.operators.catalogue import (catalogue_by_asin, catalogue_by_sku,
                                            distinct_models)
from marketlens.session import landed

GRAM = 3
LETTER_DIGITS = r"^[^%_]%[0-9]+%\z"
SHORT_TEXT = rf"^%[^%_]{{1,{GRAM}}}%\z"


def _probe_grams(patterns: DataFrame) -> DataFrame:
    """Candidate probe grams of each pattern: 3-grams of its literal runs, or
    its longest run when every run is shorter than three characters."""
    runs = F.filter(F.split(F.lower(F.col("pattern")), "[%_]"), lambda r: F.length(r) > 0)
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r)
                          .otherwise(acc))
    tri = F.flatten(F.transform(runs, lambda r: char_grams(r, GRAM)))
    gram_list = F.when(F.size(tri) > 0, tri).otherwise(
        F.when(F.length(longest) > 0, F.array(longest)).otherwise(F.array().cast("array<string>")))
    return (patterns.select("pattern", F.explode(gram_list).alias("gram"))
            .withColumn("k", F.length("gram")).distinct())


def _by_key(patterns: DataFrame, rows: DataFrame) -> DataFrame:
    """Lowest-ord match of patterns like ``A%5%`` and ``%ab%``, whose key is all but the last '%'."""
    keyed = landed(patterns.select("pattern", F.regexp_replace(F.lower("pattern"), r"%\z", "").alias("key")))
    # Few at any size of the catalogue: no more than the longest pattern has digits.
    lengths = [r.n for r in keyed.filter(~F.col("key").startswith("%"))
               .select((F.length("key") - 2).alias("n")).distinct().collect()]
    sku = F.col("sku_l")
    digits = [F.transform(F.filter(char_grams(F.substr(sku, F.lit(2)), n), lambda g: g.rlike(r"^[0-9]+\z")),
                          lambda g: F.concat(F.left(sku, F.lit(1)), F.lit("%"), g)) for n in sorted(lengths)]
    texts = [F.transform(char_grams(sku, k), lambda g: F.concat(F.lit("%"), g)) for k in range(1, GRAM + 1)]
    first = (rows.select("ord", "model_no", F.explode(F.array_distinct(F.concat(*digits, *texts))).alias("key"))
             .join(keyed.select("key").distinct(), "key", "left_semi")
             .groupBy("key").agg(F.min_by("model_no", "ord").alias("model_no")))
    return keyed.join(first, "key").select("pattern", "model_no")


def like_lookup(patterns: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each distinct ``pattern``: model_no of the lowest-ord catalogue row
    (all rows, repeats included, model_no not null) whose sku matches it."""
    rows = (catalogue.filter(F.col("sku").isNotNull() & F.col("model_no").isNotNull())
            .select("ord", "sku", "model_no", F.lower("sku").alias("sku_l")))
    patterns = patterns.select("pattern").distinct()
    has_key = F.lower("pattern").rlike(f"{LETTER_DIGITS}|{SHORT_TEXT}")
    by_key = _by_key(patterns.filter(has_key), rows)

    probes = _probe_grams(patterns.filter(~has_key))
    index = rows.select("ord", "sku", "model_no", F.explode(F.array_distinct(F.concat(
        *[char_grams(F.col("sku_l"), k) for k in range(1, GRAM + 1)]))).alias("gram")) \
        .withColumn("k", F.length("gram"))
    freq = (index.join(probes.select("k", "gram").distinct(), ["k", "gram"], "left_semi")
            .groupBy("k", "gram").agg(F.count(F.lit(1)).alias("freq")))
    chosen = (probes.join(freq, ["k", "gram"], "left")
              .groupBy("pattern")
              .agg(F.min_by(F.struct("k", "gram"), F.coalesce("freq", F.lit(0))).alias("probe"))
              .select("pattern", "probe.k", "probe.gram"))
    by_gram = (index.join(chosen, ["k", "gram"])
               .filter(like_matches(F.col("sku"), F.col("pattern")))
               .groupBy("pattern").agg(F.min_by("model_no", "ord").alias("model_no")))

    # Patterns without a literal character match on SKU length only: with no
    # '%' the length must equal the number of '_', otherwise be at least it.
    # Both are equi-joins: the "at least" table lists each row under every
    # length up to its own.
    bare = F.regexp_replace("pattern", "[%_]", "") == ""
    wild = (patterns.filter(bare)
            .select("pattern",
                    F.length(F.regexp_replace("pattern", "%", "")).alias("blanks"),
                    F.col("pattern").contains("%").alias("open")))
    first = F.struct("ord", "model_no")
    exact_len = (rows.groupBy(F.length("sku").alias("blanks"))
                 .agg(F.min(first).alias("first")).withColumn("open", F.lit(False)))
    min_len = (rows.select(F.explode(F.sequence(F.lit(0), F.length("sku"))).alias("blanks"), first.alias("f"))
               .groupBy("blanks").agg(F.min("f").alias("first")).withColumn("open", F.lit(True)))
    by_wild = (wild.join(exact_len.unionByName(min_len), ["blanks", "open"])
               .select("pattern", F.col("first.model_no").alias("model_no")))
    return by_key.unionByName(by_gram).unionByName(by_wild)


def resolve_tokens(tokens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve each distinct ``token``: (token, tier, model_no).

    tier is 'sku', 'model', 'like' or 'none'; model_no is '' for 'none'.
    A catalogue row whose model_no is null counts as no match.
    """
    distinct = tokens.select("token").distinct()
    by_sku = (catalogue_by_sku(catalogue).filter(F.col("model_no").isNotNull())
              .select(F.col("sku").alias("token"), F.col("model_no").alias("sku_model")))
    models = (distinct_models(catalogue).filter(F.col("model_no").isNotNull())
              .select(F.col("model_no").alias("token"), F.lit(True).alias("is_model")))
    tiered = landed(distinct.join(by_sku, "token", "left").join(models, "token", "left"))
    missed = (tiered.filter(F.col("sku_model").isNull() & F.col("is_model").isNull())
              .select("token", like_pattern(F.col("token")).alias("pattern")))
    liked = like_lookup(missed.filter(F.col("pattern").isNotNull()), catalogue)
    by_like = (missed.join(liked, "pattern")
               .select("token", F.col("model_no").alias("like_model")))
    out = tiered.join(by_like, "token", "left")
    tier = (F.when(F.col("sku_model").isNotNull(), "sku")
            .when(F.col("is_model").isNotNull(), "model")
            .when(F.col("like_model").isNotNull(), "like").otherwise("none"))
    model = F.coalesce("sku_model", F.when(F.col("is_model").isNotNull(), F.col("token")),
                       "like_model", F.lit(""))
    return out.select("token", tier.alias("tier"), model.alias("model_no"))


def like_patterns(tokens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Search pattern of each distinct token that tiers 1 and 2 do not resolve."""
    distinct = tokens.select("token").distinct()
    by_sku = (catalogue_by_sku(catalogue).filter(F.col("model_no").isNotNull())
              .select(F.col("sku").alias("token")))
    models = (distinct_models(catalogue).filter(F.col("model_no").isNotNull())
              .select(F.col("model_no").alias("token")))
    return (distinct.join(by_sku, "token", "left_anti").join(models, "token", "left_anti")
            .select("token", like_pattern(F.col("token")).alias("pattern")))


def attach_models(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add tier and model_no to rows carrying a ``token`` column."""
    lookup = landed(resolved)
    return rows.join(lookup, "token", "left")


def resolve_settlement_skus(skus: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each distinct non-null ``sku`` -> model by SKU, else by ASIN, else itself."""
    distinct = skus.filter(F.col("sku").isNotNull()).select("sku").distinct()
    by_sku = (catalogue_by_sku(catalogue).filter(F.col("model_no").isNotNull())
              .select("sku", F.col("model_no").alias("m_sku")))
    by_asin = (catalogue_by_asin(catalogue).filter(F.col("model_no").isNotNull())
               .select(F.col("asin").alias("sku"), F.col("model_no").alias("m_asin")))
    out = distinct.join(by_sku, "sku", "left").join(by_asin, "sku", "left")
    source = (F.when(F.col("m_sku").isNotNull(), "sku")
              .when(F.col("m_asin").isNotNull(), "asin").otherwise("self"))
    return out.select("sku", source.alias("source"),
                      F.coalesce("m_sku", "m_asin", "sku").alias("model_no"))
