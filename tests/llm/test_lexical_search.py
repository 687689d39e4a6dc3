"""Search results against a plain version that scores every document."""

import math
import re

import numpy as np
import pytest

from marketlens.llm import lexical_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, top):
    split = [(i, terms(t)) for i, t in docs]
    count, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    found = []
    for item, text in queries:
        scores = []
        for doc_id, own in split:
            score = 0
            for term in terms(text):
                df = sum(term in t for _, t in split)
                tf, m = own.count(term), 100 - 75 + 75 * len(own) * count // total
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def corpus(seed):
    rng = np.random.default_rng(seed)
    words = ["The", "the", "É", "é", "x1", "naïve", "co-op", "日本", *(f"w{i}" for i in range(60))]
    draw = lambda n: " ".join(rng.choice(words, n, p=np.arange(len(words), 0, -1) / (len(words) * (len(words) + 1) / 2)))
    docs = [(int(i), draw(int(rng.integers(1, 60)))) for i in rng.permutation(300)]
    docs += [(i, docs[0][1]) for i in range(400, 420)]  # ties beyond the last rank
    docs += [(500, None), (501, ""), (502, "?!"), (503, draw(5000)), (7, "the x1 w3"), (None, "the w5")]
    return docs, [(i, draw(int(rng.integers(1, 12)))) for i in range(15)] + [(20, None), (21, "unseen"), (3, "w5 w5 the")]


@pytest.mark.parametrize("seed,shard_bytes,top,block", [(1, 1 << 25, 10, 5000), (2, 1, 10, 7), (3, 3000, 1, 5000)])
def test_results_equal_the_plain_version(spark, seed, shard_bytes, top, block):
    docs, queries = corpus(seed)
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, term int").repartition(3)
    index = S.build_index(table, shard_bytes=shard_bytes).cache()
    found = S.search(index, spark.createDataFrame(queries, "item_id int, text string"), top=top, block_queries=block)
    assert sorted([tuple(r) for r in found.collect()], key=str) == plain_search(docs, queries, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert S.search(S.build_index(docs.limit(0)), queries).count() == 0
    assert S.search(S.build_index(docs), queries.limit(0)).count() == 0


def test_job_names_its_columns(spark, tmp_path):
    spark.createDataFrame([(4, "red fox"), (5, "red hen")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, "Fox!")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    (row,) = S.benchmark_matches(spark, str(tmp_path)).collect()
    assert (row["item_id"], row["rank"], row["doc_id"]) == (9, 1, 4) and row["score"] > 0
