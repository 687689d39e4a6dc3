"""Aligned tokens against a plain version that compares every pair of tokens."""

import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import token_alignment as T
from marketlens.llm.tokenizing import byte_signs

TEXTS = ["", None, " ", "  two  spaces ", "line\n\n  next\tword \n", "don't we'll 'tis", "naïve café, ½ ﬁ", "a\xa0 b　 c",
         "日本語のテキスト です 日本", "<|endoftext|>end <s> x", "same text here", "same text here", "internationalisation " * 40,
         "a ▁ b", "▁", "🙂🙂 🙂 é", "aaaa" * 300, "the end of the line, the end", "\x00\x1c \x85 end"]


def tokens(text, first, second):
    """Both tokenizers' (id, start, end), or nothing if they don't spell the text."""
    signs = {chr(s): b for b, s in byte_signs().items()}
    a = [(i, bytes(signs[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    out = []
    for side in (a, b):
        if b"".join(s for _, s in side) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(s) for _, s in side]).tolist()
        out.append([(i, e - len(s), e) for (i, s), e in zip(side, ends, strict=True)])
    return out


def plain_version(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, T.FIRST))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, T.SECOND))
    docs, counts = [], {}
    for text in texts:
        a, b = tokens(text, first, second) if text else ([], [])
        groups = []
        for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
            last = groups[-1][2] if groups else 0
            groups.append(([i for i, s, e in a if last <= s and e <= cut], [i for i, s, e in b if last <= s and e <= cut], cut))
        links = [(x, y) for ga, gb, _ in groups for x in ga for y in gb]
        for pair in set(links):
            counts[pair] = counts.get(pair, 0) + 1
        docs.append((a, b, groups, links))
    rows = []
    for a, b, groups, links in docs:
        best = sum(counts[p] == max(n for q, n in counts.items() if q[0] == p[0]) for p in links)
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y, _ in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        rows.append((len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), digest))
    return rows


@pytest.mark.parametrize("loaded", [1 << 20, 0])
def test_alignment_equals_the_plain_version(spark, tmp_path, loaded):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pair int")
    found = T.align(docs.repartition(4), loaded_pairs=loaded).orderBy("id").collect()
    assert [tuple(r)[1:] for r in found] == plain_version(TEXTS)
    assert any(r["n_best"] < r["n_links"] for r in found)
    assert re.fullmatch("[0-9a-f]{64}", found[-1]["groups_sha256"])
    assert T.align(docs.limit(0), loaded_pairs=loaded).count() == 0


def test_hash_numbers_every_pair_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 50_000))
    parts, sizes = [], []
    for bucket in range(7):
        level_sizes, bits = T.hash_levels(keys[keys % 7 == bucket])
        sizes.append(level_sizes)
        parts.append(bits)
    numbers = T.PairHash(sizes, np.packbits(np.concatenate(parts), bitorder="little").tobytes())
    assert len(numbers) == len(keys) and sum(map(sum, sizes)) < 6 * len(keys)
    assert sorted(numbers(keys).tolist()) == list(range(len(keys)))


def test_job_keeps_one_row_per_document(spark, tmp_path):
    spark.createDataFrame([(5, "one two"), (6, None), (7, "one two")], "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in T.token_links(spark, str(tmp_path)).collect()}
    assert rows[6]["groups_sha256"] == "" and rows[6]["n_links"] == 0
    assert rows[5]["count_sum"] == 2 * rows[5]["n_links"] > 0 and rows[5][1:] == rows[7][1:]
