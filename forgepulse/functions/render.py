"""Render typed answers as English text, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sentence(*pieces: Column | str) -> Column:
    """Concatenate literal text (``str``) and column values (``Column``).

    Column values are rendered as text, numbers in plain decimal digits; a
    NULL value is written as ``none`` so the sentence itself is never NULL
    and never contains the word ``null``.
    """
    parts = []
    for p in pieces:
        if isinstance(p, str):
            parts.append(F.lit(p))
        else:
            parts.append(F.coalesce(p.cast("string"), F.lit("none")))
    return F.concat(*parts)


def render_answer(df: DataFrame, *pieces: Column | str, name: str = "answer") -> DataFrame:
    """Add a sentence column to every row of a result."""
    return df.withColumn(name, sentence(*pieces))


def render_histogram(df: DataFrame, key: str = "type", count: str = "n", none_label: str = "(none)") -> DataFrame:
    """One row with ``answer``: one ``'<key>: <count>'`` line per input row.

    Lines are ordered by key in code-point order with the NULL key last (as
    ``none_label``) and joined by single newlines, without a trailing one;
    an empty input gives the empty string. The input is a histogram, whose
    size is bounded by its number of groups.
    """
    line = F.concat(F.coalesce(F.col(key), F.lit(none_label)), F.lit(": "), F.col(count).cast("string"))
    item = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("k"), line.alias("line"))
    lines = F.array_sort(F.collect_list(item))
    return df.agg(F.array_join(F.transform(lines, lambda x: x.getField("line")), "\n").alias("answer"))
