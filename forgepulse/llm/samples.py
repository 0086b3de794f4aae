"""Bounded samples of labelled texts for fitting small classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.sources.shared import fresh_dir


def _part(key: str, part: float) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(part * 1e6)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int, characters: int
) -> pa.Table:
    """About ``per_label`` texts of each label, as a table ``text, label``, with
    about ``characters`` characters at most.

    ``labels`` holds ``key`` and ``label`` and may be ``docs`` itself. Rows with a
    null key, text or label are left out, and a hash of the key alone decides
    which rows are taken. The labels are sampled before their texts are fetched,
    so only the few keys picked are sent to the texts.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    keep = F.lit(False)
    for r in labels.groupBy("label").count().collect():
        keep = keep | ((F.col("label") == r.label) & _part("key", min(1.0, per_label / r["count"])))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
    path = fresh_dir(docs.sparkSession, "sample")
    texts.join(F.broadcast(labels.where(keep)), "key").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    size = sample.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > characters:
        sample = sample.where(F.rand(1) < characters / size)
    return sample.orderBy("key").select("text", "label").toArrow()
