"""Encode long texts piece by piece, each distinct piece once.

Byte-level BPE vocabularies never merge across the end of a word that a space
follows, and neither do sentencepiece ones that keep the word mark in front.
Texts can therefore be cut there, and the ids of the pieces joined. Words recur
far more often than texts, so most pieces come from a table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain, compress, islice

import numpy as np

# White space other than the plain space: a run of it may hold several tokens.
_SPACES = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f" ?(?:[^ ]*+(?<=[ {_SPACES}]) )*+[^ ]*+")
_LOOSE = re.compile(f"[ {_SPACES}\\x00] |\\x00")
_JOINED = 1000  # pieces that are encoded as one text
_MOST_PIECES, _MOST_TEXT = 1 << 19, 1 << 24  # pieces and characters that a table keeps between parts


def vocabulary_path(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the path of {name}, or set TOKENIZER_DIR to the folder that holds it")
    return os.path.join(folder, name)


def pieces(text: str) -> list[str]:
    """Cut before every space that follows a character other than white space."""
    if not _LOOSE.search(text):  # every space is such a place
        found = text.replace(" ", "\0 ").split("\0")
        return found if found[0] else found[1:]
    found = _PIECE.findall(text)
    return found[:-1] if found[-1] == "" else found


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()) -> None:
        super().__init__(known)
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.fresh.append(key)
        return number


class PieceTable:
    """Arrays of values for text pieces, worked out once for each distinct piece.

    ``work`` takes a list of pieces and returns, for each named column, the
    values of all pieces in a row and the number of values of each piece. A full
    table forgets the pieces it met last; common ones come early. It is full with
    ``most`` pieces, or with much text.
    """

    def __init__(self, work: Callable[[list[str]], dict[str, tuple[np.ndarray, np.ndarray]]], most: int | None = None) -> None:
        self._work, self._most = work, most or _MOST_PIECES
        self._numbers, self._held, self.used = _Numbers(), 0, 0
        self._values: dict[str, np.ndarray] = {}
        self._starts: dict[str, np.ndarray] = {}
        self._sizes: dict[str, int] = {}

    def _forget(self) -> None:
        """Keep the older half, or nothing if few pieces hold much text."""
        self.used = self.used // 2 if self._held < _MOST_TEXT else 0
        self._numbers = _Numbers(islice(self._numbers.items(), self.used))
        self._held = sum(map(len, self._numbers))
        self._sizes = {name: int(starts[self.used]) for name, starts in self._starts.items()}

    def read(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every piece of ``texts``, and where each text's pieces begin."""
        if self.used > self._most or self._held > _MOST_TEXT:
            self._forget()
        numbers, counts = [], [0]
        for text in texts:
            found = pieces(text)
            numbers.append(np.fromiter(map(self._numbers.__getitem__, found), np.int64, len(found)))
            counts.append(len(found))
        fresh, self._numbers.fresh = self._numbers.fresh, []
        if fresh or not self._values:
            self._held += sum(map(len, fresh))
            self._add(fresh)
        return np.concatenate([np.zeros(0, dtype=np.int64), *numbers]), np.cumsum(counts)

    def _add(self, fresh: list[str]) -> None:
        for name, (values, lengths) in self._work(fresh).items():
            size = self._sizes.get(name, 0)
            self._values[name] = _room(self._values.get(name), size, values)
            ends = size + np.cumsum(lengths, dtype=np.int64)
            old = self._starts.get(name, np.zeros(1, dtype=np.int64))
            self._starts[name] = _room(old, self.used + 1, ends)
            self._sizes[name] = size + len(values)
        self.used += len(fresh)

    def lengths(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """How many values each piece has."""
        starts = self._starts[name]
        return starts[numbers + 1] - starts[numbers]

    def values(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """The values of the pieces, one piece after the other."""
        return self._values[name][ragged(self._starts[name][numbers], self.lengths(name, numbers))]


def _room(held: np.ndarray | None, size: int, more: np.ndarray) -> np.ndarray:
    """``held[:size]`` followed by ``more``, in an array that doubles as it grows."""
    if held is None or size + len(more) > len(held):
        grown = np.zeros(max(1024, 2 * (size + len(more))), dtype=more.dtype if held is None else held.dtype)
        if held is not None:
            grown[:size] = held[:size]
        held = grown
    held[size:size + len(more)] = more
    return held


class ByteLevelEncoder:
    """Encodes pieces with a byte-level BPE tokenizer of the tokenizers library.

    ``content`` is the tokenizer's JSON file. With ``special_text`` the strings
    of special tokens in a text are plain text. Pieces between two cuts are encoded
    many at a time, as one text, and the sizes of the tokens tell where each ends.
    """

    def __init__(self, content: bytes, special_text: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.encode_special_tokens = special_text
        parts = json.loads(content)
        splitter = parts.get("pre_tokenizer") or {}
        self._joins = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter["add_prefix_space"]
                       and not parts.get("normalizer") and parts["model"]["type"] == "BPE")
        self._added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab()
        self._sizes = np.zeros(max(names.values(), default=0) + 1, dtype=np.int64)  # a character of a name is a byte
        self._sizes[np.fromiter(names.values(), np.int64, len(names))] = np.fromiter(map(len, names), np.int64, len(names))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``texts`` one after the other, and how many each has."""
        inner = np.fromiter((self._joins and t[:1] == " " and not t[-1].isspace() for t in texts), bool, len(texts))
        joined = list(compress(texts, inner))
        found = [self._joined(joined[a:a + _JOINED]) for a in range(0, len(joined), _JOINED)]
        lengths = np.zeros(len(texts), dtype=np.int64)
        single, lengths[~inner] = self._single(list(compress(texts, ~inner)))
        if not found:
            return single, lengths
        lengths[inner] = np.concatenate([n for _, n in found])
        ids, of_inner = np.zeros(int(lengths.sum()), dtype=np.int64), np.repeat(inner, lengths)
        ids[of_inner], ids[~of_inner] = np.concatenate([i for i, _ in found]), single
        return ids, lengths

    def _single(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, int(lengths.sum())), lengths

    def _joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_single``, for pieces that begin with a space and don't end with white space."""
        text = "".join(texts)
        if not any(name in text for name in self._added):
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)
            token_ends = np.cumsum(self._sizes[ids])
            ends = np.cumsum(np.fromiter(map(len, map(str.encode, texts)), np.int64, len(texts)))
            last = np.searchsorted(token_ends, ends)
            if len(ids) and last[-1] == len(ids) - 1 and (token_ends[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        return self._single(texts)


@cache
def byte_signs() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}
