"""A word index of repository descriptions, and search phrases answered from it.

The index is a table of one row per word and repository with all that ranking needs
to know of the repository. It is partitioned by a hash of the word, so a phrase reads
the few partitions its words are in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How fast repeats of a word count less, and how much long descriptions do.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
PARTS = 32


def words_of(text: Column) -> Column:
    """The runs of letters, marks and digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def write_index(texts: DataFrame, path: str) -> None:
    """Index ``texts`` (each ``name`` once, with a ``description``) in the new folder
    ``path``. Descriptions without words are left out."""
    named = texts.select("name", words_of(F.col("description")).alias("words")).where(F.size("words") > 0)
    found = named.select("name", F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = found.groupBy("word", "name", "length").agg(F.count(F.lit(1)).alias("n"))
    counted.withColumn("part", _part(F.col("word"))).write.partitionBy("part").parquet(f"{path}/words")
    named.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, phrases: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` best names for each phrase: ``phrase, rank, name, score``.

    A name scores for each distinct word of the phrase that its description has: more
    for rare words, repeated words and short descriptions. Equal scores go to the
    smallest name. Without an indexed description nothing is found.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))
    parts = [r.part for r in asked.select(_part(F.col("word")).alias("part")).distinct().collect()]
    index = spark.read.schema("word string, name string, length int, n bigint, part int").parquet(f"{path}/words")
    hits = index.where(F.col("part").isin(parts)).join(F.broadcast(asked), "word")  # the words of the phrases
    spread = hits.groupBy("phrase", "word").agg(F.count(F.lit(1)).alias("having"))
    totals = spark.read.parquet(f"{path}/totals")
    count, mean = (totals.select(c).scalar() for c in ("texts", "mean_length"))
    rarity = F.log(1 + (count - F.col("having") + 0.5) / (F.col("having") + 0.5))
    length = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    score = F.sum(rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + length))
    scored = hits.join(spread, ["phrase", "word"]).groupBy("phrase", "name").agg(F.round(score, 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.col("score").desc(), "name")
    return scored.select("phrase", F.row_number().over(best).alias("rank"), "name", "score").where(F.col("rank") <= k)
