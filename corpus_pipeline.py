"""From raw documents to training sequences, one written table per step.

Documents of poor quality go first, then those in no known language, then all but
one of each group of near copies; what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import language, minhash, packing, quality
from forgepulse.sources.shared import fresh_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier passes; all, if there is no label to
    learn from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality is not null")
    if labels.isEmpty():
        return docs
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality(spark, model, F.col("text")) >= quality.GOOD)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are near enough to one of the languages."""
    model = language.fit_languages(docs)
    return docs.where(language.identify(spark, model, F.col("text"))["accepted"])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near copies", without_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
