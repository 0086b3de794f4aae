"""What filters remove, alone and after one another, in every order of applying them.

Documents are counted by the set of filters they fail. In an order of filters, such a
set is removed by the first filter in it, so a beginning of an order that ends with
this filter settles what happens, whatever follows. In the lexicographic list of all
orders, those with one beginning stand next to each other: they are an interval that
begins at the rank of the beginning's Lehmer code. So a set's count is added where an
interval begins and subtracted behind its end, and running sums over the list give
the removed documents of all orders at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Filters by letter, and what a document that fails one is like.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65 distinct words in 100",
    "C": "over 5 capital letters in 100 characters",
    "D": "a character that prose seldom has",
    "E": "a copy of a document with a smaller id",
}
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)


def removal_intervals(filters: int) -> np.ndarray:
    """Rows ``mask, step, start, end``: documents that fail the filters in ``mask`` are
    removed at ``step`` in the orders from rank ``start`` to before ``end``."""
    rows = []
    for mask in range(1, 1 << filters):
        failed = [f for f in range(filters) if mask >> f & 1]
        passed = [f for f in range(filters) if not mask >> f & 1]
        for step in range(len(passed) + 1):
            for before in permutations(passed, step):
                for f in failed:
                    start = [*before, f]
                    code = [sum(g < f and g not in start[:k] for g in range(filters)) for k, f in enumerate(start)]
                    rank = sum(c * factorial(filters - 1 - k) for k, c in enumerate(code))
                    rows.append((mask, step, rank, rank + factorial(filters - 1 - step)))
    return np.array(rows)


def _audit(letters: str):
    mask, step, start, end = removal_intervals(len(letters)).T
    orders = np.array(list(permutations(range(len(letters)))))
    names = ["".join(letters[f] for f in order) for order in orders]

    def audit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        count = np.zeros((3, 1 << len(letters)), np.int64)
        for k, measure in enumerate(("n", "good", "toxic")):
            np.add.at(count[k], rows["mask"].to_numpy(), rows[measure].to_numpy())
        change = np.zeros((3, len(letters), len(orders) + 1), np.int64)
        np.add.at(change, (slice(None), step, start), count[:, mask])
        np.add.at(change, (slice(None), step, end), -count[:, mask])
        removed, good, toxic = np.cumsum(change, 2)[:, :, :-1].transpose(0, 2, 1)

        masks = np.arange(count.shape[1])
        fails = np.array([count[0][masks >> f & 1 == 1].sum() for f in range(len(letters))])
        shapley = np.array([removed[orders == f].sum() for f in range(len(letters))])
        alone = count[0][1 << np.arange(len(letters))]
        columns = [
            count[0].sum() - np.cumsum(removed, 1), removed, fails[orders] - removed, alone[orders], good, toxic, shapley[orders],
        ]
        return pa.table({
            "part": pa.array([key[0].as_py()] * orders.size),
            "filter_order": np.repeat(names, len(letters)),
            "step": pa.array(np.tile(np.arange(1, len(letters) + 1), len(orders)), pa.int32()),
            **{name: c.reshape(-1) for name, c in zip(COUNTS, columns)},
        })

    return audit


def audit_orders(failed: DataFrame, letters: Sequence[str] = tuple(FILTERS)) -> DataFrame:
    """The effect of each filter in all orders of filters, from counts of documents.

    ``failed`` has rows of ``part``, ``mask`` (the sum of 2 to the power of each failed
    filter's place in ``letters``), ``n`` documents, and how many of them are ``good``
    and ``toxic``. For each part, order and step the result has what is ``kept`` after
    the step, ``removed`` in it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), the removed ones that are good or toxic,
    and ``shapley``, what its filter removes in all orders together.
    """
    return failed.groupBy("part").applyInArrow(_audit("".join(letters)), AUDIT)


def text_failures(text: Column) -> Column:
    """The mask of the first four filters that a text fails."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Through an array of one, so that the words are split once.
    size = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    fails = (
        size["all"] < 50,
        100 * size["distinct"] < 65 * size["all"],
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    )
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and failed filters, as ``audit_orders`` takes them.

    A null text or source is empty. Of documents with the same text all but the one with
    the smallest id fail the last filter; those without an id count as the last. A
    document is good or toxic if any label of its id says so.

    Copies have one digest and fail the same filters, so they are counted together
    before they are shuffled, and a text with very many copies is a few rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    ).join(marks, "doc_id", "left")
    no = F.lit(False)
    copies = marked.groupBy("digest", "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    original = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = F.explode(F.array(
        F.struct("mask", F.col("original").cast("bigint").alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
    ))
    rows = copies.withColumn("original", original).select("part", "good", "toxic", split.alias("s")).select("part", "good", "toxic", "s.*")
    counts = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    return rows.groupBy("part", "mask").agg(F.sum("n").alias("n"), *counts)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the filters act on the documents of each source, in every order."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_orders(count_failures(docs, labels))
