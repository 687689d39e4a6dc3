"""The numpy word reader against a regular expression."""

import re

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import common
from marketlens.llm.common import LOWER, UPPER, WORD_PATTERN, WordReader, grams, slices, utf8

TEXTS = ["A b, c", "", "x" + "é" * 5 + " q", None, "tail", "tail2 b", "?!", "Ünder_score 12ab " * 40, "z" * 300]


def expected(text):
    return re.findall(WORD_PATTERN, (text or "").translate(str.maketrans(UPPER, LOWER)))


@pytest.mark.parametrize("part", [3, 64, 1 << 18])
def test_words_match_the_pattern(monkeypatch, part):
    monkeypatch.setattr(common, "PART_BYTES", part)
    column = pa.array(["skipped", *TEXTS]).slice(1)
    words = WordReader((2,)).read(column)
    data, _ = utf8(column)
    found = [data[a:b].tobytes().decode().translate(str.maketrans(UPPER, LOWER))
             for a, b in zip(words.starts, words.ends, strict=True)]
    assert np.diff(words.rows).tolist() == [len(expected(t)) for t in TEXTS]
    assert found == [w for t in TEXTS for w in expected(t)]
    assert len(set(words.hashes.tolist())) == len(set(found))
    heads = {w.encode()[:2] for w in found if len(w.encode()) > 1}
    assert len(set(words.heads[0].tolist()) - {0}) == len(heads)


def test_grams_stay_inside_a_row():
    words = WordReader().read(pa.array(["a b c", "b c", "x"]))
    hashes, at = grams(words, 2)
    assert at.tolist() == [0, 1, 3]
    assert hashes[1] == hashes[2] != hashes[0]


def test_slices_bound_the_bytes_but_keep_long_rows():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, "b" * 10, None, "c" * 90, "d"]})
    assert [p.num_rows for p in slices(iter([batch]), "text", 25)] == [3, 1, 1]
