"""Language identification with interpolated Kneser-Ney character models.

Every language gets a 4-gram character model. Training counts the 4-grams of
all labelled texts in Spark; lower orders follow from the distinct 4-grams, as
Kneser-Ney smoothing asks. The models of all languages share sorted arrays of
packed n-grams, with one column of log probabilities per language, so one
binary search scores a character in every language. The language with the
lowest cross-entropy per character wins. Texts whose cross-entropy lies far
outside what labelled texts of that language show are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, slices

ORDER = 4
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK = 1 << 18  # characters scored at once, so that one long text needs no more memory
_BITS = [np.uint64(16 * n) for n in range(ORDER + 1)]


@dataclass(frozen=True)
class LanguageSettings:
    """How texts are rejected; the model has every 4-gram of every labelled text.

    The spreads of a language count like those of its own texts and of
    ``pooled_texts`` texts of all languages together.
    """

    rejection_deviations: float = 8.0
    pooled_texts: int = 20


def packed_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's 4-gram as one 64-bit value, and where each text begins.

    Runs of anything but letters become one space, and every text starts
    after a space. Characters beyond 16 bits are folded into them.
    """
    texts = [_NO_LETTERS.sub(" ", text or "").lower().strip() for text in texts]
    texts = [f"   {text} " if any(map(str.isalpha, text)) else "" for text in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = ((chars ^ (chars >> 16) * 0x9E3) & 0xFFFF).astype(np.uint64)
    begins = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    grams = chars.copy()
    for n in range(1, ORDER):
        grams[n:] |= chars[:-n] << _BITS[n]
    scored = np.ones(len(chars), dtype=bool)  # the spaces before a text are only context
    filled = begins[:-1][np.diff(begins) > 0]
    for n in range(ORDER - 1):
        scored[filled + n] = False
    return grams[scored], np.concatenate([[0], np.cumsum(scored)])[begins]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """4-gram counts of each language, summed within a part."""
    for part in slices(batches, "text"):
        part = part.take(pa.compute.sort_indices(part.column("lang")))
        langs = part.column("lang").to_pylist()
        grams, begins = packed_grams(part.column("text").to_pylist())
        cuts = [i for i in range(len(langs)) if not i or langs[i] != langs[i - 1]] + [len(langs)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found, count = np.unique(grams[begins[a]:begins[b]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[a]] * len(found), pa.string()), pa.array(found.view(np.int64)),
                 pa.array(count.astype(np.int64))], names=["lang", "gram", "count"])


@dataclass
class LanguageModel:
    """Sorted n-gram arrays with log probabilities, and contexts with back-off weights."""

    langs: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: float
    limits: np.ndarray | None = None  # mean, spread between texts, spread per character

    def cross_entropy(self, grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Mean negative log probability per character: a row per text, a column per language."""
        sums, row_of = np.zeros((len(begins) - 1, len(self.langs))), np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        for a in range(0, len(grams), _BLOCK):
            rows = row_of[a:a + _BLOCK]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            sums[rows[first]] += np.add.reduceat(self._logs(grams[a:a + _BLOCK]), first, axis=0, dtype=np.float64)
        return -sums / np.maximum(np.diff(begins), 1)[:, None]

    def _logs(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each character in every language."""
        total = np.zeros((len(grams), len(self.langs)), dtype=np.float32)
        left, keys = np.arange(len(grams)), grams
        for n in range(ORDER, 0, -1):
            at, found = _find(self.grams[n], keys)
            total[left[found]] += self.logs[n][at[found]]
            left, keys = left[~found], keys[~found]
            at, known = _find(self.contexts[n], keys >> _BITS[1])
            total[left[known]] += self.weights[n][at[known]]
            keys = keys & ((np.uint64(1) << _BITS[n - 1]) - np.uint64(1))
        total[left] += self.unseen
        return total


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), dtype=bool)


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Interpolated Kneser-Ney models from each language's 4-grams and their counts."""
    langs, size = sorted(counts), 1 << 16
    grams: list = [np.zeros(0, dtype=np.uint64)] * (ORDER + 1)
    logs, contexts, weights = list(grams), list(grams), list(grams)
    levels = {lang: [counts[lang]] for lang in langs}
    for lang in langs:
        for n in range(ORDER - 1, 0, -1):  # how many distinct longer n-grams end in each
            longer = levels[lang][-1][0] & ((np.uint64(1) << _BITS[n]) - np.uint64(1))
            levels[lang].append(np.unique(longer, return_counts=True))
    chance: np.ndarray = np.full((1, len(langs)), 1 / size)
    for n in range(1, ORDER + 1):
        own = [levels[lang][ORDER - n] for lang in langs]
        grams[n] = np.unique(np.concatenate([g for g, _ in own]))
        heads = grams[n] >> _BITS[1]
        contexts[n] = np.unique(heads)
        context = np.searchsorted(contexts[n], heads)
        lower = (np.searchsorted(grams[n - 1], grams[n] & ((np.uint64(1) << _BITS[n - 1]) - np.uint64(1)))
                 if n > 1 else np.zeros(len(grams[n]), dtype=np.int64))
        chances, rest = np.zeros((len(grams[n]), len(langs))), np.ones((len(contexts[n]), len(langs)))
        for i, (mine, count) in enumerate(own):
            full = np.zeros(len(grams[n]))
            full[np.searchsorted(grams[n], mine)] = count
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            sums = np.bincount(context, full, len(contexts[n]))
            kinds = np.bincount(context, full > 0, len(contexts[n]))
            seen = sums > 0
            rest[seen, i] = discount * kinds[seen] / sums[seen]
            chances[:, i] = (np.maximum(full - discount, 0) / np.maximum(sums, 1)[context]
                             + rest[context, i] * chance[lower, i])
        chance = chances
        logs[n], weights[n] = np.log(chances).astype(np.float32), np.log(rest).astype(np.float32)
    return LanguageModel(langs, grams, logs, contexts, weights, -float(np.log(size)))


def train(labelled: DataFrame, settings: LanguageSettings | None = None) -> LanguageModel:
    """Fit the models on ``text`` and ``lang`` of ``labelled``; rows lacking either are skipped."""
    settings = settings or LanguageSettings()
    labelled = labelled.select("lang", "text").dropna()
    counts = (labelled.mapInArrow(_count, "lang string, gram bigint, count bigint")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count"))).toArrow()
    lang, gram, count = (counts.column(i).to_numpy() for i in range(3))
    gram, found = gram.view(np.uint64), {}
    for name in np.unique(lang.astype(str)):
        mine = np.flatnonzero(lang == name)
        mine = mine[np.argsort(gram[mine])]
        found[str(name)] = (gram[mine], count[mine])
    if not found:
        return LanguageModel([], [], [], [], [], 0.0)
    model = kneser_ney(found)
    # Texts not learnt from have new 4-grams, the more so the fewer times the known ones were seen.
    fresh = np.array([len(found[lang][0]) / found[lang][1].sum() for lang in model.langs])
    _calibrate(model, labelled, settings, fresh * np.log(1 << 16) / 2)
    return model


def _calibrate(model: LanguageModel, labelled: DataFrame, settings: LanguageSettings, extra: np.ndarray) -> None:
    """Learn how far labelled texts stray from their language's usual cross-entropy.

    ``extra`` is how much higher each language's cross-entropy can be on other texts.
    """
    scored = identify(labelled.withColumn("chars", F.char_length("text")), model, keep=["lang", "chars"])
    h, chars = F.col("cross_entropy"), F.col("chars").cast("double")
    sums = {"h": h, "hh": h * h, "r": F.sqrt(chars), "hr": h * F.sqrt(chars), "c": chars, "hc": h * chars, "hhc": h * h * chars}
    rows = scored.filter("lang = lang_pred").groupBy("lang").agg(
        F.count("*").alias("n"), F.percentile_approx(h, 0.5, 10_000).alias("m"),
        *[F.avg(x).alias(name) for name, x in sums.items()]).collect()
    model.limits = np.tile([float(np.log(1 << 16)), 1.0, 1.0], (len(model.langs), 1))
    if not rows:
        return
    n, m = np.array([r["n"] for r in rows]), np.array([r["m"] for r in rows])
    x = {name: np.array([r[name] for r in rows]) for name in sums}
    at = [model.langs.index(r["lang"]) for r in rows]
    model.limits[at, 0] = m + extra[at]
    between = x["hh"] - x["h"]**2
    each = x["hhc"] - 2 * m * x["hc"] + m**2 * x["c"] - (x["hr"] - m * x["r"])**2
    for i, (own, least) in enumerate(((between, 0.05), (each, 0.5)), 1):
        own = np.maximum(own, 0)
        pooled = (n * own + settings.pooled_texts * np.average(own, weights=n)) / (n + settings.pooled_texts)
        model.limits[at, i] = np.sqrt(pooled * (1 + 1 / n)) + least


def _predictor(shared, settings: LanguageSettings):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        names = np.array([*model.langs, UNKNOWN], dtype=object)
        for part in slices(batches, "text", 1 << 20):
            grams, begins = packed_grams(part.column("text").to_pylist())
            chars, rows = np.diff(begins), np.arange(part.num_rows)
            if not model.langs:
                best, bits = np.zeros(len(rows), dtype=int), np.full(len(rows), np.nan)
                score, accepted = np.zeros(len(rows)), np.zeros(len(rows), dtype=bool)
            else:
                entropy = model.cross_entropy(grams, begins)
                best = entropy.argmin(axis=1)
                bits = entropy[rows, best]
                # The posterior of the language, from as much evidence as 64 characters give.
                odds = np.exp(-(entropy - bits[:, None]) * np.minimum(chars, 64)[:, None])
                accepted = known = chars > 0
                if model.limits is not None:
                    mean, between, each = model.limits[best].T
                    spread = np.sqrt(between**2 + each**2 / np.maximum(chars, 1))
                    accepted = known & (bits <= mean + settings.rejection_deviations * spread)
                score, best = np.where(known, 1 / odds.sum(axis=1), 0), np.where(known, best, len(model.langs))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in part.schema.names if c != "text"),
                 pa.array(names[best].tolist(), pa.string()), pa.array(score),
                 pa.array(bits), pa.array(accepted)],
                names=[*(c for c in part.schema.names if c != "text"),
                       "lang_pred", "score", "cross_entropy", "accepted"])
    return predict


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             settings: LanguageSettings | None = None, keep: list[str] | None = None,
             names: tuple[str, ...] = ("lang_pred", "score", "cross_entropy", "accepted")) -> DataFrame:
    """Predict the language of each row of ``docs``, whatever its length.

    Returns the columns ``keep`` plus ``lang_pred``, ``score`` (posterior
    probability), ``cross_entropy`` (nats per character) and ``accepted``.
    Texts that are null or have no letter get ``und`` with score 0 and are not
    accepted; so does every text if the model has no language. ``names``
    renames the four new columns where ``keep`` has columns called like them.
    """
    keep = keep if keep is not None else [c for c in docs.columns if c != text_col]
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    chosen = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.col(text_col).alias("text"))
    fields = ", ".join([f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
                       + ["lang_pred string, score double, cross_entropy double, accepted boolean"])
    found = chosen.mapInArrow(_predictor(shared, settings or LanguageSettings()), fields)
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)],
                        *[F.col(c).alias(n) for c, n in zip(
                            ("lang_pred", "score", "cross_entropy", "accepted"), names, strict=True)])


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that never serves for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labelled two thirds."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")
