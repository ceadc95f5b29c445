"""Language identification by sparse multinomial logistic regression.

A text is described by the character n-grams it holds, weighted by TF-IDF.  The
document frequencies come from all training texts; the weights are fitted on a
bounded sample of them with the follow-the-regularised-leader method and an elastic
net, which leaves most weights at zero.  A temperature fitted on texts kept out of
that sample turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams of one to this many characters, hashed to so many features.
LONGEST, FEATURES = 3, 1 << 15
#: Characters described in one step.
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """How the model is fitted."""

    #: About so many texts per language are fitted on, chosen by a hash of the text.
    sample: int = 1_500
    passes: int = 4
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        found, values = _weighted(counts, self.idf)
        return _softmax(values @ self.weights[found] / self.temperature)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each feature occurs in a text; null if it holds no letter."""
    if not text:
        return None
    text = text.lower()
    counts = np.zeros(FEATURES, np.int64)
    letters = False
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start : start + PIECE_CHARS + LONGEST - 1]
        letters = letters or any(map(str.isalpha, piece))
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            grams = (grams[: len(codes) - n] + codes[n:] + np.uint32(n)) * np.uint32(2_654_435_761)
            own = grams[:PIECE_CHARS] >> np.uint32(32 - FEATURES.bit_length() + 1)
            counts += np.bincount(own, minlength=FEATURES)
    return counts if letters else None


def _weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features present and their TF-IDF weights, of unit length."""
    found = np.flatnonzero(counts)
    values = (1 + np.log(counts[found])) * idf[found]
    return found, values / max(np.linalg.norm(values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max())
    return scores / scores.sum()


def fit(documents: DataFrame, text: str = "text", language: str = "lang", settings: Settings = Settings()) -> Model:
    """Learns from all rows with a text and a language.

    Texts without a letter and rows without a language are passed over.  Copies of
    a text count once in the fitted sample.  Without any row to learn from, the
    model knows no language.
    """
    rows = documents.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    idf = _inverse_frequencies(rows)
    order = F.xxhash64("text")
    sizes = {
        r["lang"]: r["n"]
        for r in rows.select("lang", order.alias("h")).distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()
    }
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((), idf, np.zeros((FEATURES, 0)), 1.0)
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, settings.sample / n)).otherwise(share)
    chosen = rows.withColumn("h", order).where(F.pmod("h", F.lit(1_000_000)) < share * 1_000_000)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for t, lang, h in zip(*(batch.column(c) for c in ("text", "lang", "h"))):
                if (counts := ngram_counts(t.as_py())) is not None:
                    found, values = _weighted(counts, idf)
                    kept.append((h.as_py(), lang.as_py(), found.astype(np.int32), values.astype(np.float32)))
            columns = list(zip(*kept)) or [[], [], [], []]
            types = pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.float32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["h", "lang", "found", "values"]
            )

    sample = (
        chosen.dropDuplicates(["h", "lang"])
        .mapInArrow(described, "h long, lang string, found array<int>, values array<float>")
        .toArrow()
        .sort_by([("h", "ascending"), ("lang", "ascending")])
    )
    data = [
        (np.asarray(f.values), np.asarray(v.values), languages.index(lang.as_py()))
        for lang, f, v in zip(*(sample.column(c) for c in ("lang", "found", "values")))
    ]
    kept_out, learned = data[::5], [x for i, x in enumerate(data) if i % 5] or data
    weights = _fitted(learned, len(languages), settings)
    return Model(languages, idf, weights, _temperature(kept_out, weights))


def _inverse_frequencies(rows: DataFrame) -> np.ndarray:
    """The weight of each feature by the share of all texts that hold it."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for t in batch.column("text"):
                if (counts := ngram_counts(t.as_py())) is not None:
                    held += counts > 0
                    texts += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(held[found], texts))],
            names=["feature", "n"],
        )

    summed = rows.select("text").mapInArrow(frequencies, "feature long, n long")
    totals = {r["feature"]: r["n"] for r in summed.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    texts = totals.pop(-1, 0)
    held = np.zeros(FEATURES)
    held[list(totals)] = list(totals.values())
    return np.log((1 + texts) / (1 + held)) + 1


def _fitted(data: list, languages: int, settings: Settings) -> np.ndarray:
    """Weights by follow-the-regularised-leader, with a step size for each weight."""
    shape = (FEATURES, languages)
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(found: np.ndarray | slice) -> np.ndarray:
        rate = (settings.beta + np.sqrt(n[found])) / settings.alpha + settings.l2
        shrunk = np.sign(z[found]) * settings.l1 - z[found]
        return np.where(np.abs(z[found]) > settings.l1, shrunk / rate, 0.0)

    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in order.permutation(len(data)):
            found, values, language = data[i]
            w = weights(found)
            error = _softmax(values @ w)
            error[language] -= 1
            gradient = values[:, None] * error
            squared = n[found] + gradient**2
            z[found] += gradient - (np.sqrt(squared) - np.sqrt(n[found])) / settings.alpha * w
            n[found] = squared
    return weights(slice(None))


def _temperature(data: list, weights: np.ndarray) -> float:
    """The temperature under which the languages of ``data`` are likeliest."""
    if not data:
        return 1.0
    scores = np.array([v @ weights[f] for f, v, _ in data])
    languages = np.array([language for *_, language in data])

    def surprise(t: float) -> float:
        s = scores / t
        s = s - s.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(1)) - s[np.arange(len(s)), languages]))

    return float(min(np.geomspace(0.05, 20, 121), key=surprise))


def predict(text: Column | str, model: Model) -> Column:
    """The likeliest language and its probability, as a struct of ``lang`` and ``score``.

    A text that is null or has no letter gets the language ``und`` with score 0, and
    so does every text if the model knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for t in texts:
            counts = ngram_counts(t.as_py()) if model.languages else None
            likely = np.zeros(1) if counts is None else model.probabilities(counts)
            names.append(UNKNOWN if counts is None else model.languages[likely.argmax()])
            scores.append(float(likely.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predicted(text)
