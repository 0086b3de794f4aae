"""Counts, frequencies and flag filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.extremes import with_rank


def count_where(df: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    """Exactly one row: the number of rows passing ``predicate`` (0 if none)."""
    return df.where(predicate).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Grouped ``COUNT(key)``: the NULL group is present and counts 0."""
    return df.groupBy(key).agg(F.count(key).alias(name))


def histogram(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Grouped row count: the NULL group counts its rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def frequencies(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Row count per non-NULL key. The NULL filter reaches the scan."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_by_frequency(df: DataFrame, key: str, direction: str = "most", k: int = 1, name: str = "n") -> DataFrame:
    """The ``k`` most (or least) frequent non-NULL keys with their counts.

    Ties go to the smallest key. The grouped count uses map-side partial
    aggregation, so a hot key costs one row per task in the shuffle.
    """
    counts = frequencies(df, key, name)
    n = F.col(name).desc() if direction == "most" else F.col(name).asc()
    return counts.orderBy(n, F.col(key).asc()).limit(k)


def ranked_frequency(df: DataFrame, key: str, k: int, name: str = "n") -> DataFrame:
    """``top_by_frequency`` with a 1-based ``rank`` column."""
    top = top_by_frequency(df, key, "most", k, name)
    return with_rank(top, [F.col(name).desc(), F.col(key).asc()])


def filter_flag(df: DataFrame, flag: str, value: bool) -> DataFrame:
    """Rows whose boolean flag equals ``value``; NULL flags match neither."""
    return df.where(F.col(flag) == F.lit(value))
