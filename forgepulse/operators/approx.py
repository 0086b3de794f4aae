"""Estimates with bounded error: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.parsing import utc_day
from forgepulse.operators.events import dedupe_events


def approx_distinct_per_day(stored: DataFrame, value: str = "username", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per UTC day.

    The sketch is merged map-side, so a day costs one small sketch per task in
    the shuffle however many rows it has. ``rsd=0.01`` keeps the estimate well
    inside a 5% relative error.
    """
    return (
        stored.withColumn("day", utc_day("created_at"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct(value, rsd).cast("double").alias("users_estimate"))
    )


def heavy_hitters(
    df: DataFrame, key: str, share: float = 0.01, floor: float = 0.005, name: str = "est_events"
) -> DataFrame:
    """Keys holding a large share of all rows with a non-NULL key.

    Every key with at least ``share`` of the rows is reported and none with
    less than ``floor``: the cut sits half-way between, so rounding in the
    threshold can never move a key across either bound.

    Counts come from a grouped count with map-side partial aggregation, so
    the shuffle carries one row per key and task; the total is the sum of
    those counts as a scalar subquery, which reuses the same shuffle, so the
    table is scanned once and nothing is collected to the driver. The counts
    are exact, which satisfies any error bound on them.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    cut = F.lit((share + floor) / 2.0) * total
    return counts.where(F.col("_n") >= cut).select(
        key, F.col("_n").cast("double").alias(name)
    )


def push_size_quantiles(
    stored: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of commits per distinct push event.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy=10000`` the rank error is at most N/10000. Pushes are
    de-duplicated by id first so that copies do not shift ranks.
    """
    pushes = stored.where(F.col("type") == "PushEvent")
    sizes = dedupe_events(pushes, ("id", "size")).where(F.col("size").isNotNull())
    ps = [p / 100.0 for p in percentiles]
    q = sizes.agg(F.percentile_approx("size", ps, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.col("q")).alias("_i", "size")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in percentiles]), F.col("_i") + 1).cast("int").alias("percentile"),
        F.col("size").cast("bigint").alias("size"),
    )
