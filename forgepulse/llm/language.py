"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte n-grams. The sample
texts of each language are clustered (lists, shouting and prose differ), and a
text gets the language of the most similar cluster centre by cosine. A text that
lies much farther from it than sample texts of its length do is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.samples import labelled_sample
from forgepulse.llm.words import byte_table, mix, text_buffer

LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
BITS = 12  # hashed n-grams: 4,096
UNKNOWN = "und"
FAR = 0.25  # a text is rejected below this part of the usual similarity
SLICE_BYTES = 4_000_000
RESULT = "lang string, score double, accepted boolean"


def ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For successive groups of texts, their counts of hashed n-grams (1 to 3
    letters, a gap between words counting as one) and numbers of letters."""
    data, at = text_buffer(texts)
    first = 0
    while first < len(at) - 1:
        last = min(first + 500, max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1))
        counts = np.zeros((last - first) << BITS)
        for begin in range(at[first], max(at[last], at[first] + 1), SLICE_BYTES):
            end = min(begin + SLICE_BYTES, at[last])
            v = LETTERS[data[begin:end]].astype(np.uint64)
            keep = (v > 0) | np.concatenate([[True], v[:-1] > 0])
            owner = (np.searchsorted(at, np.flatnonzero(keep) + begin, "right") - 1 - first) << BITS
            v = v[keep]
            code = v
            for n in range(3):
                code = v if n == 0 else (code[:-1] << np.uint64(9)) | v[n:]
                slot = (mix(code + np.uint64(n << 40)) >> np.uint64(64 - BITS)).astype(np.int64)
                counts += np.bincount(owner[: len(slot)] + slot, minlength=len(counts))
        letters = np.add.reduceat(np.append(LETTERS[data[at[first] : at[last]]] > 0, False), np.minimum(at[first:last] - at[first], at[last] - at[first]), dtype=np.int64)
        yield counts.reshape(-1, 1 << BITS).astype(np.float32), np.where(np.diff(at[first : last + 1]) > 0, letters, 0)
        first = last


@dataclass
class LanguageModel:
    """Cluster centres, the language of each, and how similar a text of a given
    length usually is to the nearest."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    lengths: np.ndarray
    usual: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """``lang``, ``score`` (cosine, 0 to 1) and ``accepted`` of each text."""
        best, score, size = [], [], []
        for counts, letters in ngram_counts(texts):
            near = self.vectors(counts) @ self.centres.T
            best.append(near.argmax(1))
            score.append(near.max(1))
            size.append(letters)
        best, score, size = (np.concatenate([[], *x]) for x in (best, score, size))
        accepted = score >= FAR * np.interp(np.log2(size + 1), self.lengths, self.usual)
        names = pa.array(self.languages, pa.string()).take(pa.array(best.astype(np.int64)))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(score, 0, 1).astype(float)), pa.array(accepted)], ["lang", "score", "accepted"])


def _clusters(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of unit length by k-means on cosine, without empty clusters."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(10):
        near = (x @ centres.T).argmax(1)
        centres = np.stack([x[near == j].sum(0) for j in np.unique(near)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = 600, characters: int = 20_000_000, clusters: int = 6,
) -> LanguageModel:
    """Learns from about ``per_language`` texts of each language and at most
    about ``characters`` characters in all. Without any labelled text every
    prediction is ``und``."""
    sample = labelled_sample(docs, docs, key, text, lang, per_language, characters)
    if not len(sample):
        return LanguageModel(np.ones(1 << BITS, np.float32), np.zeros((1, 1 << BITS), np.float32), [UNKNOWN], np.zeros(1), np.ones(1))
    counts, letters = (np.concatenate(x) for x in zip(*ngram_counts(sample["text"]), strict=True))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    model = LanguageModel(idf, np.zeros(0), [], np.zeros(0), np.zeros(0))
    x, labels = model.vectors(counts), np.array(sample["label"].to_pylist())
    rng = np.random.default_rng(0)
    each = {name: _clusters(x[labels == name], clusters, rng) for name in np.unique(labels)}
    model.centres = np.concatenate(list(each.values()))
    model.languages = [str(name) for name, c in each.items() for _ in c]
    near, bins = (x @ model.centres.T).max(1), np.log2(letters + 1).astype(int)
    model.lengths = np.unique(bins) + 0.5
    model.usual = np.array([np.median(near[bins == b]) for b in np.unique(bins)])
    return model


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``lang``, ``score`` and ``accepted`` of a text column. A null text or one
    without a letter is ``und`` with score 0, not accepted."""
    shared = spark.sparkContext.broadcast(model)
    predict = F.arrow_udf(lambda texts: shared.value.predict(texts), RESULT)
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of
    them; the others are marked as held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
