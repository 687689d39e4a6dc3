"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are words and word beginnings, so inflected forms of a toxic stem
count too. Each token's score is the log-odds of its rates among the words of
toxic and other texts, with a Dirichlet prior of the corpus rate, so that
what long texts hold by chance counts little. Tokens that do not stand in
significantly many toxic texts score a small negative drift. A linear-time scan finds all maximal
scoring segments of a text. Extreme-value statistics turn their scores into
the probability that clean text of that length shows them by chance, and a
logistic curve fitted on labelled texts turns that into the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import WordReader, Words, read_table, slices

HEADS = (4, 5, 6, 8, 10)  # bytes of a word's beginning that count as tokens
_COUNTS = ["token", "texts", "toxic", "uses", "toxic_uses"]


@dataclass(frozen=True)
class ToxicitySettings:
    """``prior`` is the weight of the corpus rate, in uses of the token; ``lean`` the
    deviations from it that make a token count, which must also have log-odds of ``least_odds``. ``drift`` is what an ordinary word loses:
    about the share of toxic words in toxic texts.
    ``labelled_rows`` is how many labels are learnt from at most, which bounds the
    model too, and ``calibration_rows`` how many of these texts fit the logistic curve."""

    prior: float = 2.0
    lean: float = 5.0
    least_odds: float = 1.5
    drift: float = 0.02
    labelled_rows: int = 200_000
    calibration_rows: int = 5_000


@dataclass
class ToxicityModel:
    """Sorted token hashes with scores, the tail parameters and the logistic curve."""

    tokens: np.ndarray
    scores: np.ndarray
    drift: float
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def score_words(self, words: Words) -> np.ndarray:
        """Each word's log-odds: those of its longest known beginning, or the drift."""
        scores = np.full(len(words.hashes), -self.drift)
        if len(self.tokens):
            for hashes in (*words.heads, words.hashes):
                at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
                known = self.tokens[at] == hashes
                scores[known] = self.scores[at[known]]
        return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time.

    Words between two positive ones only ever lower the sum, so the scan
    visits the positive words and reads the rest from a running total. Each
    segment knows the nearest earlier one that a later segment could join,
    so no segment is passed over twice.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, total before, total after, and the nearest earlier segment with a lower total before.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, float(total[i]), float(total[i + 1])
        lower = len(found) - 1
        while lower >= 0 and found[lower][2] >= low:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < high:
            joined = lower
            start, _, low, _, lower = found[joined]
            del found[joined:]
        found.append((start, end, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def evidence(segments: list[tuple[int, int, float]], length: int, decay: float) -> float:
    """Negative log probability that clean text of ``length`` words has such segments.

    For each r, the r best scores are judged together by their sum; the
    strongest verdict counts. Once the sum says nothing, it says nothing for
    any larger r, as every further score is lower than the mean so far.
    """
    best, total = 0.0, 0.0
    for r, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
        total += decay * score - log(max(length, 2))
        if total <= r:
            break
        best = max(best, total - (r - 1) * log(total) + lgamma(r + 1) + lgamma(r))
    return best


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and toxic texts, each token of a part stands, and how often.

    Token 0 counts all words.
    """
    reader = WordReader(HEADS)
    for part in slices(batches, "text"):
        words = reader.read(part.column("text"))
        row, toxic = words.row_of(), part.column("toxic").to_numpy().astype(np.int64)
        yield _counts([0], [part.num_rows], [toxic.sum()], [len(row)], [toxic[row].sum()])
        for hashes in (*words.heads, words.hashes):
            there = np.flatnonzero(hashes)
            there = there[np.argsort(hashes[there], kind="stable")]
            token, text = hashes[there], row[there]
            if not len(token):
                continue
            first = np.flatnonzero(np.diff(token, prepend=~token[:1]) != 0)
            uses, toxic_uses = np.diff(np.append(first, len(token))), np.add.reduceat(toxic[text], first)
            new = np.diff(text, prepend=-1) != 0
            new[first] = True
            yield _counts(token[first].view(np.int64), np.add.reduceat(new.astype(np.int64), first),
                          np.add.reduceat(toxic[text] * new, first), uses, toxic_uses)


def _counts(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_COUNTS)


def _tail_decay(clean_rates: np.ndarray, scores: np.ndarray, drift: float) -> float:
    """The decay of best segment scores in clean text: where E[exp(decay * score)] is 1."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (clean_rates * np.exp(np.minimum(middle * scores, 500))).sum() + np.exp(-middle * drift)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def train(labelled: DataFrame, settings: ToxicitySettings | None = None) -> ToxicityModel:
    """Fit the model on ``text`` and ``toxic`` (0 or 1); rows lacking either are skipped.

    A quarter of the texts, chosen by hash, is kept from the token counts and
    fits the logistic curve. Without both kinds of text every score is the
    corpus rate.
    """
    settings = settings or ToxicitySettings()
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna().withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(4)))
    counted = rows.filter("fold > 0")
    texts, toxic = counted.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == texts:
        rate = min(max((toxic or 0) / max(texts, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), settings.drift,
                             slope=0.0, offset=log(rate / (1 - rate)))
    rate = toxic / texts
    lean = (F.col("toxic") - rate * F.col("texts")) / F.sqrt(F.col("texts") * rate * (1 - rate))
    counts = (counted.select("text", "toxic").mapInArrow(_count, ", ".join(f"{c} bigint" for c in _COUNTS))
              .groupBy("token").agg(*[F.sum(c).alias(c) for c in _COUNTS[1:]]))
    found = counts.filter((F.col("token") == 0) | (lean >= settings.lean)).toArrow()
    token = found.column("token").to_numpy().view(np.uint64)
    order = np.argsort(token)
    uses, toxic_uses = (found.column(c).to_numpy().astype(float)[order] for c in _COUNTS[3:])
    words, toxic_words = (uses[0], toxic_uses[0]) if len(order) and token[order[0]] == 0 else (1.0, 0.5)
    share = min(max(toxic_words / max(words, 1), 1e-6), 1 - 1e-6)
    scores = (np.log((toxic_uses + settings.prior * share) / (uses - toxic_uses + settings.prior * (1 - share)))
              - log(share / (1 - share)))
    strong = (token[order] != 0) & (scores >= settings.least_odds)
    model = ToxicityModel(token[order][strong], scores[strong], settings.drift)
    clean_rates = (uses - toxic_uses + 0.5)[strong] / max(words * (1 - share), 1)
    model.decay = _tail_decay(clean_rates / (len(HEADS) + 1), model.scores, settings.drift)
    sample = rows.filter("fold = 0").orderBy(F.xxhash64("text", F.lit(1))).limit(settings.calibration_rows)
    seen = score(sample.repartition(16), model, keep=["toxic"]).select("toxic", "evidence").toArrow()
    _fit_curve(model, *(seen.column(i).to_numpy().astype(float) for i in range(2)))
    return model


def _fit_curve(model: ToxicityModel, toxic: np.ndarray, found: np.ndarray) -> None:
    """Logistic regression of the label on the evidence, by Newton's method with a weak prior."""
    x = np.stack([np.minimum(found, 30), np.ones(len(found))], axis=1)
    weights, prior, usual = np.array([0.5, -3.0]), np.diag([0.5, 0.05]), np.array([0.5, -3.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (toxic - p) - prior @ (weights - usual)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior, gradient)
        weights = weights + np.clip(step, -2, 2)
    model.slope, model.offset = max(float(weights[0]), 0.0), float(weights[1])


def _scorer(shared):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, reader = ToxicityModel(**shared.value), WordReader(HEADS)
        for part in slices(batches, "text"):
            words = reader.read(part.column("text"))
            scores, found, passages = model.score_words(words), np.zeros(part.num_rows), []
            hot = np.unique(np.searchsorted(words.rows, np.flatnonzero(scores > 0), side="right") - 1)
            for row in hot.tolist():
                a, b = words.rows[row], words.rows[row + 1]
                segments = maximal_segments(scores[a:b])
                found[row] = evidence(segments, int(b - a), model.decay)
                chance = [(s, e, v) for s, e, v in segments if evidence([(s, e, v)], int(b - a), model.decay) > 3]
                passages.append((row, [{"start": s, "end": e, "score": v} for s, e, v in chance]))
            lists: list = [[] for _ in range(part.num_rows)]
            for row, spans in passages:
                lists[row] = spans
            value = 1 / (1 + np.exp(-(model.slope * np.minimum(found, 30) + model.offset)))
            kept = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(value), pa.array(found),
                 pa.array(lists, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                     ("score", pa.float64())])))],
                names=[*kept, "score", "evidence", "passages"])
    return read


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """Score every row's whole text for toxicity.

    Returns the columns ``keep`` plus ``score`` (0 to 1), ``evidence`` and
    ``passages``: the significant toxic passages as word ranges (end
    exclusive) with their log-odds. Null and empty texts have no evidence and
    get the score of a text without any toxic word.
    """
    keep = keep if keep is not None else [c for c in docs.columns if c != text_col]
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    chosen = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.col(text_col).alias("text"))
    fields = ", ".join([f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
                       + ["score double, evidence double, passages array<struct<start:int,end:int,score:double>>"])
    return chosen.mapInArrow(_scorer(shared), fields).select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "score", "evidence", "passages")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never read."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths."""
    docs = read_table(spark, folder, "documents")
    labels = (read_table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(ToxicitySettings().labelled_rows))
    # At most labelled_rows pairs of numbers: a few MB.
    model = train(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "passages")
