"""The token classifier beats guessing the most common model on held-out tokens."""

import os

from pyspark.sql import functions as F

from marketlens.operators import campaigns, classifier, resolve
from marketlens.plans.common import ad_fact, store


def test_holdout_accuracy_beats_majority_guess(spark, data_dir):
    st = store(spark, os.path.join(data_dir, "sf0.01"))
    resolved = resolve.resolve_tokens(campaigns.campaign_tokens(ad_fact(st)), st.product_codes)
    usable = resolved.filter((F.col("tier") != "none") & (F.col("token") != "")).persist()
    top = usable.groupBy("model_no").count().orderBy(F.desc("count")).first()["count"]
    majority = top / usable.count()
    assert classifier.holdout_accuracy(usable) > majority


def test_proposals_cover_unresolved_tokens(spark, data_dir):
    st = store(spark, os.path.join(data_dir, "sf0.01"))
    resolved = resolve.resolve_tokens(campaigns.campaign_tokens(ad_fact(st)), st.product_codes)
    proposals = classifier.classify_unresolved(resolved)
    todo = resolved.filter((F.col("tier") == "none") & (F.col("token") != "")).count()
    assert proposals.count() == todo
    assert proposals.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_held_out_proposals_equal_real_retraining(spark):
    # Made-up tokens: families of models, a model with one token only, and one token like no other.
    known = [("SW302-BLK", "SW302"), ("SW302-RED", "SW302"), ("SW302", "SW302"), ("SW303-BLK", "SW303"), ("SW303", "SW303"),
             ("BED101", "BED"), ("BED101-NEW", "BED"), ("BED102", "BED102"), ("ZQ", "ZQ9"), ("", "SW302")]
    table = spark.createDataFrame(known, "token string, model_no string")
    fast = {r["token"]: (r["predicted_model_no"], r["probability"]) for r in classifier.held_out_proposals(table).collect()}
    for token, _ in known:
        rest = table.filter(F.col("token") != token)
        (row,) = classifier.predict(classifier.fit(rest), table.filter(F.col("token") == token)).collect()
        assert fast.get(token, (None, 0.0)) == (row["predicted_model_no"], row["probability"]), token
    assert fast["SW302-RED"][0] == "SW302" and "ZQ" not in fast

    resolved = table.withColumn("tier", F.lit("sku"))
    places = spark.createDataFrame([(c, t) for t, _ in known for c in ("US", None) if c or t < "C"], "country string, token string")
    rows = classifier.classifier_quality(resolved, places).orderBy("country", "bar").collect()
    assert len(rows) == 20
    truth = dict(known)
    for row in rows:
        mine = [t for t in truth if row["country"] or t < "C"]
        made = [t for t in mine if t in fast and fast[t][1] >= float(row["bar"])]
        right = sum(fast[t][0] == truth[t] for t in made)
        assert (row["tokens"], row["proposed"], row["correct"]) == (len(mine), len(made), right)
        assert row["accuracy"] == (right / len(made) if made else None)
