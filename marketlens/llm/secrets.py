"""Secrets in texts: known credential forms, and strings that tokenise badly.

A tokenizer's vocabulary covers what people write, so a random string needs
many tokens for its length. Long strings of letters and digits with few
characters per token are reported, unless they are digests or identifiers.
Strings without a digit are more often words, so they need still fewer.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, slices

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Digests by their lengths in hex, and UUIDs: long and random, but no secrets.
_KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")


@dataclass(frozen=True)
class SecretSettings:
    """A string is random if it has fewer ``chars_per_token`` than words and names do.

    ``letters_per_token`` is the limit for strings without a digit.
    """

    chars_per_token: float = 2.0
    letters_per_token: float = 1.6


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Spans of assignments, access keys and long hex strings, each kind left to right."""
    found, lower = [], text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def random_strings(text: str, encoding, known: list[tuple[int, int, str]],
                   settings: SecretSettings) -> list[tuple[int, int, str]]:
    """Spans of strings with few characters per token that no known form covers."""
    if not any(len(word) > 15 for word in text.split()):
        return []
    found = []
    for m in _STRING.finditer(text):
        value = m[0].strip("=-_/+")
        limit = settings.chars_per_token
        if not re.search(r"[0-9]", value):
            value, limit = re.sub(r"[^A-Za-z]", "", value), settings.letters_per_token
        if len(value) < 16 or not re.search(r"[A-Za-z]", value) or _KNOWN.fullmatch(value) or any(
                a < m.end() and m.start() < b for a, b, _ in known):
            continue
        if len(value) < limit * len(encoding().encode_ordinary(value)):
            found.append((*m.span(), "random"))
    return found


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def _scanner(vocabulary, settings: SecretSettings):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list = []

        def encoding():
            if not made:
                import tiktoken
                lines = (line.split() for line in vocabulary.value.splitlines() if line)
                made.append(tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
                    base64.b64decode(token): int(rank) for token, rank in lines}))
            return made[0]

        for part in slices(batches, "text"):
            base, every, counts = [], [], []
            for text in part.column("text").to_pylist():
                spans = known_forms(text or "")
                base.append(_joined(spans))
                counts.append([sum(s[2] == kind for s in spans) for kind in KINDS[:3]])
                more = random_strings(text or "", encoding, spans, settings)
                every.append(_joined(spans + more) if more else base[-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3)),
                 pa.array(base, pa.string()), pa.array(every, pa.string())],
                names=["id", "n_assign", "n_access", "n_hex", "known", "spans"])
    return scan


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                 settings: SecretSettings | None = None) -> DataFrame:
    """Scan every row's whole text; one row per row of ``docs``.

    Returns ``id``, counts of the known forms, ``known`` (their spans) and
    ``spans`` (all spans) as comma-joined ``kind:start:end`` in characters,
    end exclusive. Null counts as empty. Other columns are not read.

    ``vocabulary`` is the path of a tiktoken rank file; without it, the one
    in the folder that the environment variable TOKENIZER_DIR names is used.
    It is read once and sent to the executors; such files have a few MB.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scanner(shared, settings or SecretSettings()),
                           f"id {rows.schema['id'].dataType.simpleString()}, n_assign bigint, n_access bigint, "
                           "n_hex bigint, known string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex",
        F.sha2(F.coalesce("known", F.lit("")), 256).alias("base_sha256"), "spans")
