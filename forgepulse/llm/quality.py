"""Text quality by random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. A word's meaning vector is that
vector plus those of the words beside it in the sample, so words used alike lie
close together. A document is the mean of its words' vectors; runs of
punctuation are words too, which makes lists, shouting and stray symbols
visible, and the length of the mean shows repetition. A network with one hidden
layer scores it, and a temperature fitted on texts kept out of training turns
scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.samples import labelled_sample
from forgepulse.llm.words import SPACES, byte_table, text_buffer, word_hashes

BITS = 15  # hashed words with a vector of their own: 32,768
DIM = 48
SLICE_TEXTS = 500  # hashed at once
GOOD = 0.7  # the least probability of a text that passes

LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=False)
SYMBOLS = byte_table(SPACES + bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


def _slots(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, begin = word_hashes(data, at, table)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), begin


def _means(vectors: np.ndarray, slots: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zero for a text without any."""
    out = np.zeros((len(begin) - 1, vectors.shape[1]))
    for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)):
        for k in range(a, b, 1 << 16):
            out[i] += vectors[slots[k : min(b, k + (1 << 16))]].sum(0)
    return out / np.maximum(np.diff(begin), 1)[:, None]


@dataclass
class QualityModel:
    """Word vectors, scaling, the network's weights and its temperature."""

    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def features(self, texts: pa.Array) -> np.ndarray:
        data, at = text_buffer(texts)
        words, w = _slots(data, at, LETTERS)
        symbols, s = _slots(data, at, SYMBOLS)
        again = np.append(words[1:] == words[:-1], False)
        repeated = np.array([again[a : max(a, b - 1)].sum() for a, b in zip(w[:-1], w[1:], strict=True)])
        x, y = _means(self.vectors, words, w), _means(self.vectors, symbols, s)
        n, m = np.diff(w), np.diff(s)
        more = [np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1), np.log1p(n), m / (n + m + 1), repeated / (n + 1)]
        return np.hstack([x, y, np.stack(more, 1)])

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.shift) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality of each text."""
        parts = [self.logits(self.features(part)) for part in _slices(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) / self.temperature, -30, 30)))


def _slices(texts: pa.Array) -> list[pa.Array]:
    """Few texts at a time, since hashed words take several times a text's memory."""
    return [texts.slice(k, SLICE_TEXTS) for k in range(0, len(texts), SLICE_TEXTS)]


def _word_vectors(texts: pa.Array, rng: np.random.Generator) -> np.ndarray:
    index = rng.choice([-1.0, 0.0, 1.0], (1 << BITS, DIM), p=[0.1, 0.8, 0.1])
    count, around = np.ones((1 << BITS, 1)), np.zeros((1 << BITS, DIM))
    for part in _slices(texts):
        words, begin = _slots(*text_buffer(part), LETTERS)
        within = np.ones(len(words), bool)
        within[begin[:-1][begin[:-1] < len(words)]] = False
        left, right = words[:-1][within[1:]], words[1:][within[1:]]
        count[:, 0] += np.bincount(words, minlength=1 << BITS)
        for d in range(DIM):
            around[:, d] += np.bincount(left, index[right, d], 1 << BITS) + np.bincount(right, index[left, d], 1 << BITS)
    return (index + around / count).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, hidden: int = 24, steps: int = 1500) -> list[np.ndarray]:
    """Network weights by Adam on the mean cross-entropy with weight decay."""
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for t in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        h = np.tanh(x[rows] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(h @ layers[2] + layers[3]))) - y[rows, None]) / len(rows)
        back = error @ layers[2].T * (1 - h**2)
        slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum(0)]
        for w, g, m, v in zip(layers, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return layers


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_label: int = 4000, characters: int = 40_000_000,
) -> QualityModel:
    """Learns from about ``per_label`` texts of each label (0 or 1) and at most
    about ``characters`` characters in all. If a label has no text, every
    document scores the share of good ones (one half if there are none)."""
    sample = labelled_sample(docs, labels, key, text, label, per_label, characters)
    rng = np.random.default_rng(0)
    y = np.array(sample["label"].to_pylist(), float)
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    model = QualityModel(_word_vectors(texts, rng), np.zeros(1), np.ones(1), [], 1.0)
    x = np.concatenate([model.features(part) for part in _slices(texts) or [texts]])
    if len(np.unique(y)) < 2:
        flat = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        model.layers = [np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.array([flat])]
        return model
    model.shift, model.scale = x.mean(0), x.std(0) + 1e-3
    apart = rng.random(len(y)) < 0.2
    model.layers = _train((x[~apart] - model.shift) / model.scale, y[~apart], rng)
    logits, sign = model.logits(x[apart]), 2 * y[apart] - 1
    # The sample may hold the labels in other shares than the corpus; the temperature only sets how sure scores are.
    choices = np.geomspace(0.3, 10, 60)
    model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).sum()))
    return model


def quality(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality. A null text is scored
    like an empty one."""
    shared = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(shared.value.predict(texts)), "double")(text)


def learned_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality labels to learn from: those whose hashed id is not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones among
    three quarters of them; the others are marked as held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_quality(docs, learned_labels(spark, sf_dir))
    scored = docs.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        quality(spark, model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
