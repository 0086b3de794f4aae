"""Most/least, first/last and top-k over one table.

Single answers are written as ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps a k-row heap of its own rows and
only those k rows per task reach the final merge, so there is no shuffle of
the table and no sort of it. Ties always go to the smallest key, so answers
do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _direction(metric: str, direction: str) -> Column:
    if direction == "most":
        return F.col(metric).desc()
    if direction == "least":
        return F.col(metric).asc()
    raise ValueError(f"direction must be 'most' or 'least', not {direction!r}")


def top_by_metric(df: DataFrame, key: str, metric: str, direction: str = "most", k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) metric; every row competes
    on its own. Rows with a NULL key or metric are ignored; ties go to the
    smallest key."""
    return (
        df.where(F.col(key).isNotNull() & F.col(metric).isNotNull())
        .select(key, metric)
        .orderBy(_direction(metric, direction), F.col(key).asc())
        .limit(k)
    )


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already-limited result 1..n in ``order``.

    Only for results of bounded size (a top-k): the window has no partition.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def top_keys_by_metric(df: DataFrame, key: str, metric: str, k: int = 10) -> DataFrame:
    """Top ``k`` keys by their largest metric over all their rows, ranked.

    The per-key maximum is a hash aggregate with map-side partial
    aggregation, so repeated snapshots of one key collapse before the shuffle.
    """
    best = (
        df.where(F.col(key).isNotNull() & F.col(metric).isNotNull())
        .groupBy(key)
        .agg(F.max(metric).alias(metric))
    )
    order = [F.col(metric).desc(), F.col(key).asc()]
    return with_rank(best.orderBy(*order).limit(k), order)


def rows_at_extreme(df: DataFrame, metric: str, direction: str = "most", cols: Sequence[str] = ()) -> DataFrame:
    """Every row whose metric equals the table's maximum (or minimum).

    The extreme is a one-row global aggregate fed back as a scalar subquery,
    so the plan is two scans and a filter, with no join.
    """
    agg = F.max(metric) if direction == "most" else F.min(metric)
    extreme = df.where(F.col(metric).isNotNull()).agg(agg)
    return df.where(F.col(metric) == extreme.scalar()).select(*(cols or df.columns))


def metric_max(df: DataFrame, metrics: Sequence[str], prefix: str = "max_") -> DataFrame:
    """One row with the largest non-NULL value of each metric."""
    return df.agg(*[F.max(m).alias(prefix + m) for m in metrics])


def metric_min(df: DataFrame, metrics: Sequence[str], prefix: str = "min_") -> DataFrame:
    """One row with the smallest non-NULL value of each metric."""
    return df.agg(*[F.min(m).alias(prefix + m) for m in metrics])


def first_by(df: DataFrame, order: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """The first row in ``order`` (at most one row)."""
    return df.orderBy(*order).limit(1).select(*(cols or df.columns))


def last_by(df: DataFrame, order: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """The last row in ``order``: ``order`` must already be descending."""
    return df.orderBy(*order).limit(1).select(*(cols or df.columns))


def extremes_in_one_pass(df: DataFrame, key: str, metrics: Sequence[str]) -> DataFrame:
    """Most and least row of every metric of a table in one scan.

    Returns one row with, per metric ``m``, the structs ``most_m`` and
    ``least_m`` holding ``(key, value)`` (see ``extreme_aggs``).
    """
    return df.agg(*extreme_aggs(key, metrics))


def extreme_aggs(key: str, metrics: Sequence[str]) -> list[Column]:
    """Aggregates for the most and least row of each metric.

    Each is a global ``min`` over a struct whose first field orders the rows
    (the value negated for "most", as a wide decimal so no value can
    overflow) and whose second field is the key, so ties go to the smallest
    key; rows with a NULL key or metric are left out. Global aggregates run
    as partial plus final aggregation with a one-row shuffle.
    """
    aggs = []
    for m in metrics:
        v = F.col(m)
        ok = F.col(key).isNotNull() & v.isNotNull()
        most = F.struct((-v.cast("decimal(20,0)")).alias("o"), F.col(key).alias("k"), v.alias("v"))
        least = F.struct(v.alias("o"), F.col(key).alias("k"), v.alias("v"))
        aggs.append(F.min(F.when(ok, most)).alias("most_" + m))
        aggs.append(F.min(F.when(ok, least)).alias("least_" + m))
    return aggs
