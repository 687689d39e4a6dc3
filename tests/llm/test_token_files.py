"""Token files give back exactly what a tokenizer makes of every text."""

import os
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from marketlens.llm import token_files as T
from marketlens.llm import tokenizing
from marketlens.llm.tokenizing import pieces

TEXTS = ["", None, " ", "  two  spaces ", "line\n\n  next\tword \n", "don't we'll 'tis", "naïve café, ½ ﬁ", "a\xa0 b　 c",
         "日本語のテキスト です", "<|endoftext|>end<|endoftext|> x", "same text", "same text", "x" * 5000, "word " * 70000,
         "\x00\x1c \x85 end", "🙂🙂 🙂 é"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY))


def stored_rows(spark, docs, folder, **options):
    T.write_token_files(docs, folder, **options)
    return T.read_token_files(spark, folder).collect()


@pytest.mark.parametrize("bits", [1, 8])
def test_files_hold_the_ids_of_every_text(spark, tokenizer, tmp_path, bits):
    rows = [(i * 3 - 9, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, "b", "x"), (0, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5)
    found = stored_rows(spark, docs, str(tmp_path / "t"), settings=T.PlaneSettings(bits, 1000, 5000))
    wanted = {}
    for doc_id, text, _ in rows:
        wanted.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [T.END_ID])
    start, found = 0, sorted(found, key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    for row in found:
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        wanted[row["doc_id"]].remove(ids)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    assert not any(wanted.values())


def test_spans_read_only_their_blocks(tmp_path):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 10_000, dtype=np.uint32)
    store, path = fs.LocalFileSystem(), str(tmp_path / "one")
    for bits in (1, 8):
        file = T.PlaneFile(store.open_output_stream(path), bits, 999)
        for a in range(0, 10_000, 2500):
            file.add(a, ids[a:a + 2500])
        file.close()
        reader = T.PlaneReader(store.open_input_file(path))
        for first, count in ((0, 0), (0, 1), (998, 2), (9_999, 1), (1234, 7000), (0, 10_000)):
            assert (reader.ids(first, count) == ids[first:first + count]).all()
        assert reader.documents()[1].tolist() == [2500] * 4


def test_pieces_join_to_the_text():
    for text in TEXTS:
        assert "".join(pieces(text or "")) == (text or "")


def test_a_full_table_forgets_and_stays_right(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_PIECES", 50)
    monkeypatch.setattr(tokenizing, "_MOST_TEXT", 900)
    code = lambda texts: (np.array([ord(c) for t in texts for c in t], dtype=np.int64), np.array([len(t) for t in texts], dtype=np.int64))
    table, rng = tokenizing.PieceTable(lambda texts: {"codes": code(texts)}), np.random.default_rng(5)
    for size in (2, 2, 2, 2, 40, 2, 2, 2):
        texts = [" ".join(chr(97 + c) * size for c in rng.integers(0, 26 * size, 40)) for _ in range(3)]
        numbers, rows = table.read(texts)
        assert table.values("codes", numbers).tolist() == [ord(c) for t in texts for c in t] and rows[-1] == len(numbers)


def test_job_over_a_corpus_folder(spark, tokenizer, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS[::-1])]
    for name, part in (("some", rows), ("none", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(part, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
        found, start = T.document_tokens(spark, folder).orderBy("doc_id").collect(), 0
        assert len(found) == len(part)
        for row, (doc_id, text) in zip(found, part, strict=True):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
            assert tuple(row) == (doc_id, start, len(ids), crc)
            start += len(ids)


def test_pieces_are_encoded_together(tokenizer, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY), "rb") as file:
        content = file.read()
    words = [f" w{i}é{'#' * (i % 3)}" for i in range(2500)] + ["  two", " a\n b", " don't", " 日本語", " ½"]
    singles, single = [], tokenizing.ByteLevelEncoder._single
    monkeypatch.setattr(tokenizing.ByteLevelEncoder, "_single", lambda self, texts: singles.extend(texts) or single(self, texts))
    for special_text in (False, True):
        work = tokenizing.ByteLevelEncoder(content, special_text)
        tokenizer.encode_special_tokens = special_text
        # A special token's name in a text (made up for the test), first words and ends with white space stand alone.
        for texts, alone in ((words, []), (["first", *words, " end\n", ""], ["first", " end\n", ""]), ([" <|endoftext|>x", " b"], None)):
            singles.clear()
            ids, lengths = work(texts)
            wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
            assert [len(w) for w in wanted] == lengths.tolist() and sum(wanted, []) == ids.tolist()
            assert alone is None or singles == alone
    tokenizer.encode_special_tokens = False


def test_quick_cuts_equal_the_pattern():
    rng = np.random.default_rng(7)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab   .\n\x00\xa0é"), rng.integers(0, 9)))
        found = tokenizing._PIECE.findall(text)
        assert pieces(text) == (found if found[-1] else found[:-1])
