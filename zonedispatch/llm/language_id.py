"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of all its byte n-grams (2 to 4 bytes, hashed to
``BUCKETS``), taken from the lower-cased text with its spaces, so that word edges count. A linear
softmax turns the average into language probabilities. Both layers are trained together by
stochastic gradient descent in numpy on a sample of at most ``sample`` labelled texts, spread
evenly over the languages. A fifth of the sample is held back to calibrate the model: it sets the
softmax temperature and the probability below which a prediction is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from zonedispatch.llm.text import Texts, gram_hashes, pieces

BUCKETS = 1 << 13
GRAMS = (2, 3, 4)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax(features @ self.weights + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def _features(texts: Texts) -> np.ndarray:
    """The share of each n-gram bucket in each text."""
    n = len(texts.offsets) - 1
    counts = np.zeros(n * BUCKETS, np.float32)
    owner = np.repeat(np.arange(n) * BUCKETS, np.diff(texts.offsets))
    for length in GRAMS:
        own = owner[: max(0, len(owner) - length + 1)]
        inside = own == owner[length - 1 :]
        bucket = (gram_hashes(texts.data, length) >> np.uint64(51)).astype(np.int64)
        counts += np.bincount((own + bucket)[inside], minlength=len(counts))
    counts = counts.reshape(n, BUCKETS)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _lowered(batches):
    """Small runs of whole lower-cased texts, each with its rows."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))
        for start in range(0, batch.num_rows, 256):
            yield from pieces(batch.slice(start, 256))


def train(labelled: DataFrame, sample: int = 2000, reject: float = 0.002, seed: int = 1) -> LanguageModel:
    """Fit a model to rows with text and lang; rows that lack either are left out.

    About ``reject`` of correctly labelled texts fall below the rejection threshold. Without any
    labelled row the model knows no language.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count()
    share = F.lit(sample) / F.count("*").over(_everything()) / F.col("count")
    rates = sizes.select("lang", share.alias("rate")).orderBy(F.desc("rate"), "lang").limit(sample)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.join(F.broadcast(rates), "lang").where(draw < F.col("rate")).orderBy(draw, "doc_id").limit(sample)

    def features(batches):
        for piece, texts in _lowered(batches):
            packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in _features(texts).astype(np.float16)]
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "lang": piece.column("lang"), "x": packed})

    found = sorted(rows.select("doc_id", "lang", "text").mapInArrow(features, "doc_id long, lang string, x binary").collect())
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    languages = sorted({r.lang for r in found})
    x = np.zeros((len(found), BUCKETS), np.float32)
    for row, own in zip(found, x):
        own[:] = np.frombuffer(pa.decompress(row.x, 2 * BUCKETS, "zstd"), np.float16)
    return _fit(languages, x, np.array([languages.index(r.lang) for r in found]), reject, seed)


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def _fit(languages: list[str], x: np.ndarray, y: np.ndarray, reject: float, seed: int, size: int = 16) -> LanguageModel:
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, own = (order[: len(x) // 5], order[len(x) // 5 :]) if len(x) >= 50 else (order, order)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = np.zeros((size, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    epochs = 12
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        own = rng.permutation(own)
        for rows in np.array_split(own, -(-len(own) // 16)):
            average = x[rows] @ embeddings
            error = _softmax(average @ softmax + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            step = x[rows].T @ (error @ softmax.T)
            softmax -= rate * (average.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
            embeddings -= 100 * rate * step
    weights = embeddings @ softmax
    logits = x[held] @ weights + bias
    right = np.arange(len(held)), y[held]
    scale = min(np.geomspace(0.05, 2, 40), key=lambda s: -np.log(_softmax(s * logits)[right] + 1e-9).mean())
    chance = 1 / len(languages)
    threshold = min(np.quantile(_softmax(scale * logits)[right], reject), (1 + chance) / 2)
    return LanguageModel(languages, weights * np.float32(scale), bias * np.float32(scale), float(threshold))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (its probability) and accepted to rows with doc_id and text.

    A text that is null or has no letter is ``und`` with a score of 0, and is rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches):
        own = shared.value
        for piece, texts in _lowered(batches):
            letters = pc.fill_null(pc.match_substring_regex(piece.column("text"), r"\p{L}"), False)
            letters = letters.to_numpy(zero_copy_only=False) & bool(own.languages)
            best, score = np.full(len(letters), len(own.languages)), np.zeros(len(letters))
            if letters.any():
                chances = own.probabilities(_features(texts))[letters]
                best[letters], score[letters] = chances.argmax(axis=1), chances.max(axis=1).clip(0, 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                "lang_pred": pa.array(names[best], pa.string()),
                "score": score,
                "accepted": letters & (score >= own.threshold),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language a model trained on their own labels accepts."""
    accepted = identify(docs, train(docs)).where("accepted").select("doc_id")
    return docs.join(accepted.distinct(), "doc_id", "left_semi").select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is never used for training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
