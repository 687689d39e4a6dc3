"""Jaccard join, decontamination and exact copies against brute-force versions."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from marketlens.llm.common import WORD_PATTERN
from marketlens.llm.decontamination import shared_windows
from marketlens.llm.exact_duplicates import copy_groups, mark_copies
from marketlens.llm.near_duplicates import JaccardSettings, jaccard_join, least_matches

DOCS = "doc_id bigint, text string, key string, id string"  # the last two only clash in name


def words(text):
    return re.findall(WORD_PATTERN, (text or "").lower())


def corpus():
    """Made-up word salad with copies, near copies, short, blank and missing texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(60)]
    for i in range(40):
        near = texts[i % 12].split()
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [None, "", "", "?!", "?!", "...", "one two", "One, two!", "one three", texts[0].upper(), texts[0]]
    rng.shuffle(texts)
    return [(i, t, "k", "x") for i, t in enumerate(texts)]


def test_jaccard_join_finds_every_link(spark):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) > 4 else {tuple(w) or (text or "",)}
    links, root = {i: 0 for i in sets}, {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    small_blocks = JaccardSettings(block_rows=4)
    for settings in (None, small_blocks):
        found = {r["id"]: r for r in jaccard_join(spark.createDataFrame(rows, DOCS), settings=settings).collect()}
        assert {i: r["n_links"] for i, r in found.items()} == links
        assert {i: r["class_id"] for i, r in found.items()} == root
        assert {i for i, r in found.items() if r["keep"]} == set(root.values())


def test_jaccard_join_of_rows_without_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (None, None)], "doc_id bigint, text string")
    found = jaccard_join(docs).collect()
    assert sorted((r["id"] or 0, r["class_id"] or 0, r["n_links"], r["keep"]) for r in found) == [
        (0, 0, 0, True), (0, 4, 2, False), (0, 4, 2, False), (4, 4, 2, True)]
    assert jaccard_join(docs.limit(0)).count() == 0


def test_links_of_long_texts_count_once(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(12)]
    rows = [(2 * i + more, text + " more" * more) for i, text in enumerate(texts) for more in (0, 1)]
    found = jaccard_join(spark.createDataFrame(rows, "doc_id int, text string"), settings=JaccardSettings(block_bytes=1000))
    assert {r["id"]: r["n_links"] for r in found.collect()} == dict.fromkeys(range(24), 1)


def test_one_of_several_null_texts_is_kept(spark):
    docs = spark.createDataFrame([(1, None), (2, None), (3, ""), (4, "some text")], "doc_id int, text string")
    assert [r["doc_id"] for r in keep_one_of_similar(spark, docs, "").orderBy("doc_id").collect()] == [1, 4]


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, "some text", "a")] * 3 + [(2, "other words", None)] * 2 + [(None, "no id", "b")] * 2 + [(4, "some text", "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _text_copies string")
    kept = keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["no id", "other words", "some text"]
    assert keep_one_of_similar(spark, docs.limit(0), "").count() == 0


def test_pruning_keeps_likely_pairs():
    settings = JaccardSettings()
    assert least_matches(settings, 25) < 0.8 * 25 - 5
    assert least_matches(settings, 125) > 0.5 * 125


def brute_force_windows(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1) if size else ():
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = {}
    for i, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if tuple(w[a:a + size]) in windows:
                    hit.update(range(a, a + size))
                    found |= windows[tuple(w[a:a + size])]
        out[i] = (len(w), len(hit), sorted(found))
    return out


def test_shared_windows_match_brute_force(spark):
    docs = corpus()
    rng = random.Random(3)
    long = [t for _, t, *_ in docs if t and len(t.split()) > 40]
    items = [(n, " ".join(t.split()[5:5 + size])) for n, (t, size) in enumerate(zip(long, [9, 10, 11, 25, 3, 1] * 3))]
    items += [(90, None), (91, "!?"), (92, items[3][1]), (10, "one, TWO")]
    rng.shuffle(items)
    found = shared_windows(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == brute_force_windows(docs, items)


def test_shared_windows_without_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert sorted((r["id"], r["n_words"], r["n_hit"]) for r in shared_windows(docs, none).collect()) == [
        (1, 2, 0), (2, 0, 0)]


def test_shared_windows_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None), (2, None), (1, "c")], "doc_id int, text string")
    found = shared_windows(docs, spark.createDataFrame([(7, "a b")], "item_id int, text string"))
    assert sorted((r["id"], r["n_words"], r["n_hit"]) for r in found.collect()) == [
        (1, 1, 0), (1, 3, 2), (1, 3, 2), (2, 0, 0), (2, 0, 0)]


def expected_copies(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_copies_are_exact_even_if_digests_collide(spark, tmp_path):
    rows = [*corpus(), (900, "É", "", ""), (901, "é", "", "")]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "docs"))
    by_length = {"digest": lambda text: F.char_length(text).cast("string")}
    for settings in ({}, by_length, by_length | {"large_group": 2}):
        found = mark_copies(spark, str(tmp_path / "docs"), **settings).collect()
        assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected_copies(rows)


def test_copies_are_caught_in_later_files(spark, tmp_path):
    docs, state = str(tmp_path / "docs"), str(tmp_path / "state")
    for n, rows in enumerate([[(1, "a"), (2, "b")], [(3, "A"), (0, "b")]]):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.mode("append").parquet(docs)
        groups = copy_groups(spark, docs, folder=state)
        assert sorted((r["keep_id"], r["group_size"]) for r in groups.collect()) == [
            [(1, 1), (2, 1)], [(2, 2), (3, 2)]][n]
