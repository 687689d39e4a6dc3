"""Language models and toxicity scores on made-up texts; exact parts against plain versions."""

import random
import time

import numpy as np
import pytest

from marketlens.llm import language, toxicity
from marketlens.llm.toxicity import evidence, maximal_segments


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(("xx", "yy")[i % 2], sentence(rng, (["ba", "lo", "mi"], ["kra", "öst", "ung"])[i % 2], 30)) for i in range(200)]
    return language.train(spark.createDataFrame([*rows, (None, "ba"), ("xx", None)], "lang string, text string"))


def test_probabilities_of_a_known_context_sum_to_one(model):
    inner = model.grams[4] >> np.uint64(16)
    context = inner[len(inner) // 2]
    letters = [model.grams[1]] + [np.arange(1 << 16, dtype=np.uint64)]
    grams = (context << np.uint64(16)) | letters[1]
    chance = np.exp(-model.cross_entropy(grams, np.arange(len(grams) + 1)))
    assert chance.sum(axis=0) == pytest.approx(1, abs=0.01)


def test_languages_of_unseen_and_odd_texts(spark, model):
    rng = random.Random(2)
    rows = [(1, sentence(rng, ["ba", "lo", "mi"], 20)), (2, sentence(rng, ["kra", "öst", "ung"], 20)),
            (3, None), (4, "12 ?!"), (5, ""), (6, "これは" * 50), (7, sentence(rng, ["ba", "lo"], 60_000))]
    docs = spark.createDataFrame(rows, "score int, text string")
    found = {r["score"]: r for r in language.identify(docs, model, names=("lang", "p", "h", "ok")).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3, 4, 5, 7)] == ["xx", "yy", "und", "und", "und", "xx"]
    assert [found[i]["ok"] for i in range(1, 8)] == [True, True, False, False, False, False, True]
    assert all(0 <= r["p"] <= 1 for r in found.values())


def test_no_labelled_text_means_no_language(spark):
    empty = language.train(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, "abc")], "doc_id int, text string")
    assert [r["lang_pred"] for r in language.identify(docs, empty).collect()] == ["und"]


def test_a_rare_language_stays_beside_one_with_many_characters(spark):
    chars = np.random.default_rng(3).integers(0x4E00, 0x9FA0, (110, 10_000))
    rows = [("zz", "".join(map(chr, line))) for line in chars] * 2 + [("yy", "kra öst ungkra östung")]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.langs == ["yy", "zz"] and len(model.grams[4]) > 1_000_000


def test_texts_of_a_rare_language_are_accepted(spark):
    rng = random.Random(5)
    rare = [a + b for a in ("kr", "st", "pf", "gl", "w", "z") for b in ("a", "ö", "u", "ei", "ung", "ach")]
    rows = [("xx", sentence(rng, ["ba", "lo", "mi"], 30)) for _ in range(300)] + [("yy", sentence(rng, rare, 40))]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    docs = spark.createDataFrame([(sentence(rng, rare, 150),) for _ in range(20)] + [("これは" * 50,)], "text string")
    found = language.identify(docs, model, keep=["text"]).collect()
    assert [(r["lang_pred"], r["accepted"]) for r in found[:20]] == [("yy", True)] * 20
    assert not found[20]["accepted"]


def segments_by_recursion(scores, shift=0):
    """Take the best segment (the shortest of equals), then search on both sides."""
    best = max(((sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], best[3]
    return [*segments_by_recursion(scores[:a], shift), (a + shift, b + shift, best[0]),
            *segments_by_recursion(scores[b:], shift + b)]


@pytest.mark.parametrize("seed", range(60))
def test_maximal_segments_match_the_definition(seed):
    scores = np.random.default_rng(seed).integers(-9, 9, 14) + np.random.default_rng(seed + 99).random(14) / 100
    found = maximal_segments(scores)
    expected = segments_by_recursion(scores.tolist())
    assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in expected]
    assert [s for *_, s in found] == pytest.approx([s for *_, s in expected])


def test_long_texts_with_scattered_words_take_linear_time():
    start = time.process_time()
    found = maximal_segments(np.tile([1.0, -1.5], 200_000))
    assert len(found) == 200_000 and found[-1] == (399_998, 399_999, 1.0)
    assert len(maximal_segments(np.tile([1.0, -0.5], 200_000))) == 1
    assert time.process_time() - start < 10  # hours if every segment were compared with all earlier ones


def test_every_segment_counts_as_evidence():
    found = [evidence([(i, i + 1, 6.0) for i in range(n)], 1000, 2.0) for n in (50, 51, 80)]
    assert found == sorted(set(found))


def test_toxic_texts_are_told_apart(spark):
    """``grobl`` and its forms stand for insults in these made-up texts."""
    rng = random.Random(4)
    rows = []
    for i in range(800):
        text = sentence(rng, ["ba", "lo", "mi", "tu"], 40).split()
        if i % 5 == 0:
            text[rng.randrange(40)] = "grobl" + rng.choice("abcdefgh")
            text[rng.randrange(40)] = "grobl" + rng.choice("abcdefgh")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(data.filter("doc_id < 600"))
    found = {r["doc_id"]: r for r in toxicity.score(data.filter("doc_id >= 600"), model, keep=["doc_id"]).collect()}
    assert {i for i, r in found.items() if r["score"] >= 0.5} == set(range(600, 800, 5))
    assert all(rows[i][1].split()[p["start"]].startswith("grobl") for i, r in found.items() for p in r["passages"])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "groblz " * 50_000)], "doc_id int, text string")
    assert [r["score"] >= 0.5 for r in toxicity.score(odd, model).orderBy("doc_id").collect()] == [False, False, True]


def test_labels_of_one_kind_give_the_rate(spark):
    data = spark.createDataFrame([("a", 0), ("b", 0)], "text string, toxic int")
    assert toxicity.score(data, toxicity.train(data)).first()["score"] < 0.01


def test_stems_that_long_clean_texts_hold_by_chance(spark):
    """Made-up texts: every tenth is short and has a stem three times, long clean ones have it once."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        toxic = i % 10 == 0
        words = sentence(rng, ["ba", "lo", "mi", "ku"], 100 if toxic else 900).split()
        for _ in range(3 if toxic else i % 2):
            words[rng.randrange(len(words))] = "grumpf" + rng.choice(["", "en", "t"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(docs.filter("doc_id < 400"))
    found = toxicity.score(docs.filter("doc_id >= 400").drop("toxic"), model).collect()
    assert {r["doc_id"] for r in found if r["score"] >= 0.5} == set(range(400, 600, 10))
