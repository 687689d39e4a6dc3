"""A learned fallback for campaign tokens the rule-based tiers leave unresolved.

Tokens that the tiers do resolve are the training set. Each run of 3 to 6
characters of a token, with marks for its start and end, votes for the models
of the known tokens that hold it, in proportion to their number; longer runs
weigh more. The model with most votes is proposed, and its share of all votes
that the token's runs could cast is the confidence, so callers can set their
own acceptance bar. Tokens resolved by the rules are never overridden.

Training is counting, so leaving one known token out is exact: its own counts
are taken off again. ``held_out_proposals`` does this for every known token in
one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import char_grams

GRAM_LENGTHS = (3, 4, 5, 6)
# A run found in more models than this tells them apart too little to vote.
MOST_MODELS = 100


def known_tokens(resolved: DataFrame) -> DataFrame:
    """The tokens that a rule resolves, with their model."""
    return resolved.filter(F.col("tier") != "none").select("token", "model_no")


def token_grams(tokens: DataFrame) -> DataFrame:
    """One row for each distinct run of a token, with its weight and that of all runs."""
    marked = F.concat(F.lit("^"), F.upper(F.col("token")), F.lit("$"))
    grams = F.array_distinct(F.concat(*[char_grams(marked, k) for k in GRAM_LENGTHS]))
    weight = lambda g: F.pow(F.char_length(g), F.lit(3))
    total = F.aggregate(grams, F.lit(0.0), lambda a, g: a + weight(g))
    return (tokens.withColumns({"all_weight": total, "gram": grams})
            .withColumn("gram", F.explode("gram")).withColumn("weight", weight(F.col("gram"))))


def fit(known: DataFrame) -> DataFrame:
    """Per run and model: how many known tokens hold it (``n``), in all models (``n_all``), and in how many (``models``)."""
    counts = token_grams(known).groupBy("gram", "model_no").agg(F.count("*").alias("n"))
    totals = counts.groupBy("gram").agg(F.sum("n").alias("n_all"), F.count("*").alias("models"))
    return counts.join(totals.filter(F.col("models") <= MOST_MODELS + 1), "gram")


def _propose(tokens: DataFrame, model: DataFrame, own: bool) -> DataFrame:
    """The best model of each token; with ``own``, tokens are known ones and don't vote for themselves."""
    votes = token_grams(tokens).join(model.withColumnRenamed("model_no", "voted"), "gram")
    if own:
        # A token's own count goes off its model's and the total; a run that no other token of its
        # model holds then has one model less.
        mine = F.col("voted").eqNullSafe(F.col("model_no")).cast("int")
        sole = F.max(mine * (F.col("n") == 1).cast("int")).over(Window.partitionBy("token", "gram"))
        votes = votes.withColumns({"n": F.col("n") - mine, "n_all": F.col("n_all") - 1, "models": F.col("models") - sole})
    share = F.col("weight") * F.col("n") / F.col("n_all") / F.col("all_weight")
    scores = (votes.filter((F.col("models") <= MOST_MODELS) & (F.col("n") > 0))
              .groupBy("token", "voted").agg(F.round(F.sum(share), 9).alias("probability")))
    best = scores.groupBy("token").agg(F.min(F.struct((-F.col("probability")).alias("less"), "voted")).alias("best"))
    return best.select("token", F.col("best.voted").alias("predicted_model_no"), (-F.col("best.less")).alias("probability"))


def predict(model: DataFrame, tokens: DataFrame) -> DataFrame:
    """Proposed model_no and its probability for each token; null and 0 where nothing speaks for any model."""
    found = _propose(tokens.select("token"), model, own=False)
    return tokens.select("token").join(found, "token", "left").fillna(0.0, ["probability"])


def held_out_proposals(known: DataFrame) -> DataFrame:
    """For every known token the proposal of a classifier that was trained without it, if it makes one."""
    return _propose(known, fit(known), own=True)


def holdout_accuracy(resolved: DataFrame) -> float:
    """Share of the known tokens whose model a classifier trained without them proposes."""
    known = known_tokens(resolved)
    both = known.join(held_out_proposals(known), "token", "left")
    right = F.coalesce(F.col("predicted_model_no") == F.col("model_no"), F.lit(False))
    return both.agg(F.avg(right.cast("double"))).first()[0] or 0.0


def classify_unresolved(resolved: DataFrame) -> DataFrame:
    """Proposals for every non-empty token of tier 'none'."""
    todo = resolved.filter((F.col("tier") == "none") & (F.col("token") != "")).select("token")
    return predict(fit(known_tokens(resolved)), todo)


def classifier_quality(resolved: DataFrame, country_tokens: DataFrame) -> DataFrame:
    """Held-out coverage and accuracy by country, for acceptance bars from 0.0 to 0.9.

    ``country_tokens`` has the distinct (country, token) of the ad rows.
    ``top_model_share`` is what always naming the country's commonest model gets right.
    """
    known = known_tokens(resolved)
    tokens = (country_tokens.join(known, "token").join(held_out_proposals(known), "token", "left"))
    common = tokens.groupBy("country", "model_no").count().groupBy("country").agg(
        (F.max("count") / F.sum("count")).alias("top_model_share"))
    bars = F.explode(F.sequence(F.lit(0), F.lit(9))).alias("tenths")
    proposed = F.col("predicted_model_no").isNotNull() & (F.col("probability") >= F.col("tenths") / 10)
    rows = (tokens.select("*", bars).groupBy("country", "tenths").agg(
        F.count("*").alias("tokens"), F.count_if(proposed).alias("proposed"),
        F.count_if(proposed & (F.col("predicted_model_no") == F.col("model_no"))).alias("correct")))
    return rows.join(common, rows["country"].eqNullSafe(common["country"])).select(
        rows["country"], (F.col("tenths") / 10).cast("decimal(2,1)").alias("bar"), "tokens", "proposed", "correct",
        (F.col("proposed") / F.col("tokens")).alias("coverage"),
        F.try_divide("correct", "proposed").alias("accuracy"), "top_model_share")
