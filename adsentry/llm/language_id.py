"""Language identification from character n-grams.

Texts become lower-case letters with single spaces between words; runs of one
to three of these characters are hashed into 65,536 features and weighted by
relative frequency times inverse document frequency. A multinomial logistic
regression is trained on them by follow-the-regularised-leader with an elastic
net, which leaves most weights at zero, and a temperature fitted on rows kept
from training turns its scores into probabilities.

Document frequencies cover all training rows. The weights are fitted on about
``ROWS_PER_LANGUAGE`` rows of each language, so what reaches the driver stays
small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.tables import unused_name
from adsentry.sources.tables import read_table

FEATURES = 1 << 16
ROWS_PER_LANGUAGE = 750
EPOCHS = 3
# Step size, smoothing and elastic-net penalties of the training.
ALPHA, BETA, L1, L2 = 0.5, 1e-3, 1e-4, 1e-4
# Documents with a lower probability of their best language are rejected.
MIN_SCORE = 0.4
UNKNOWN = "und"


def _letter(c: int) -> int:
    """The lower case of a character if it is a letter, else a space."""
    return ord(chr(c).lower()[0]) if chr(c).isalpha() else 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """:func:`_letter` of each character up to U+FFFF."""
    return np.array([_letter(c) for c in range(1 << 16)], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """The feature of every n-gram occurrence; empty if the text has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    far = codes >= 1 << 16
    rare = codes[far]
    codes = _letters()[codes & 0xFFFF]
    if len(rare):
        distinct, at = np.unique(rare, return_inverse=True)
        codes[far] = np.array([_letter(c) for c in distinct.tolist()], np.uint64)[at]
    space = codes == 32
    if space.all():
        return np.zeros(0, np.int64)
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    codes = codes[keep]
    out, value = [], np.zeros(len(codes), np.uint64)
    for n in range(min(3, len(codes))):
        value = (value[: len(codes) - n] + codes[n:]) * np.uint64(0x9E3779B97F4A7C15)
        out.append((value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48))
    return np.concatenate(out).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, and per feature their weights times the feature's idf."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        found = ngrams(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax((self.weights[found].mean(axis=0, dtype=np.float64) + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of this task's texts that hold each feature."""
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen = np.zeros(FEATURES, bool)
            seen[ngrams(text)] = True
            total += seen
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "n"])


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text and their relative frequencies."""
    for batch in batches:
        features, shares = [], []
        for text in batch.column("text").to_pylist():
            found, n = np.unique(ngrams(text), return_counts=True)
            features.append(found.astype(np.uint16).tobytes())
            shares.append((n / max(1, n.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("pick"), pa.array(features, pa.binary()), pa.array(shares, pa.binary())],
            ["lang", "pick", "features", "shares"],
        )


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Follow-the-regularised-leader over (features, values, class); the last row is the bias."""
    z = np.zeros((FEATURES + 1, classes))
    n = np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for features, values, label in examples:
            at = np.append(features, FEATURES)
            x = np.append(values, 0.1)[:, None]
            w = weights(at)
            error = softmax((w * x).sum(axis=0))
            error[label] -= 1
            gradient = x * error
            more = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss."""
    choices = np.geomspace(0.05, 20, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))]) if len(labels) else 1.0


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on rows with ``text`` and ``lang``; rows without either are left out.

    The weights are fitted on about ``ROWS_PER_LANGUAGE`` random rows of each
    language. A column ``doc_id``, if there is one, only tells copies of a text
    apart when those are drawn.
    """
    number = F.col("doc_id").cast("string") if "doc_id" in labelled.columns else F.lit(None)
    pick = F.pmod(F.xxhash64("text", number), F.lit(1_000_003)).alias("pick")
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), pick).where(
        "text is not null and lang is not null"
    )
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    frequency = np.zeros(FEATURES)
    counted = labelled.select("text").mapInArrow(_frequencies, "feature long, n long")
    for r in counted.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        frequency[r["feature"]] = r["n"]
    idf = np.log((1 + sum(rows.values())) / (1 + frequency)) + 0.1
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, ROWS_PER_LANGUAGE / rows[lang]))])
    picked = labelled.where(F.col("pick") < share[F.col("lang")] * 1_000_003)
    found = picked.mapInArrow(_examples, "lang string, pick long, features binary, shares binary").collect()
    found.sort(key=lambda r: (r["pick"], r["features"]))
    examples = []
    for r in found:
        features = np.frombuffer(r["features"], np.uint16).astype(np.int64)
        examples.append((features, np.frombuffer(r["shares"], np.float32) * idf[features], languages.index(r["lang"])))
    kept = examples[::5]
    weights = fit_weights([e for i, e in enumerate(examples) if i % 5 or len(examples) < 20], len(languages))
    bias = weights[-1] * 0.1
    scores = np.array([(weights[f] * v[:, None]).sum(axis=0) + bias for f, v, _ in kept]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([label for _, _, label in kept], np.int64))
    return LanguageModel(languages, (weights[:-1] * idf[:, None]).astype(np.float32), bias, temperature)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); only ``text`` is looked at.

    A text that is null or has no letter is ``und`` with score 0. Existing
    columns of these names are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    predicted = F.arrow_udf(predict, "lang string, score double")(F.col("text").cast("string"))
    names = [f"`{c}`" for c in documents.columns if c not in ("lang_pred", "score")]
    made = unused_name(documents, "predicted")
    rows = documents.select(*names, predicted.alias(made))
    return rows.select(*names, F.col(f"{made}.lang").alias("lang_pred"), F.col(f"{made}.score").alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_known_language(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``documents`` whose text is in one of the languages that their ``lang`` column teaches.

    Texts without letters go, and those whose best language is too unsure.
    Columns stay as they are.
    """
    judged = with_language(documents.select(F.struct("*").alias("row"), "text"), train(documents.where(~held_out())))
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model trained on those not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents.where(~held_out()))
    return with_language(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
