"""The history of records that are published as snapshots: which values held when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.parsing import utc_hour_start


def value_history(snapshots: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per run of equal snapshots of a ``key``: ``valid_from``, ``valid_to``
    (when the next run begins, NULL for the last) and the ``values``.

    Snapshots have a ``msg_time``, ``msg_partition`` and ``msg_offset``; of those at
    one time only the last counts. NULL equals NULL, and values that return after a
    change begin a new run.

    Snapshots are compared within each hour first. What an hour adds to the whole is
    its first and last values and its first two changes, so a key with very many
    snapshots is spread over tasks by hour, and only one row an hour meets in one.
    """
    record = F.struct(*values)  # never NULL itself
    states = snapshots.groupBy(key, utc_hour_start("msg_time").alias("hour"), "msg_time").agg(
        F.max_by(record, F.struct("msg_partition", "msg_offset")).alias("record")
    )
    in_hour = Window.partitionBy(key, "hour").orderBy("msg_time")
    states = states.select("*", F.lag("record").over(in_hour).alias("previous"))
    opens = F.col("previous").isNull()
    changes = states.withColumn("opens", opens).where(opens | (F.col("record") != F.col("previous")))
    changes = changes.select(key, "hour", "msg_time", "record", "opens", F.lead("msg_time").over(in_hour).alias("next_in_hour"))

    hours = changes.groupBy(key, "hour").agg(
        F.min_by("record", "msg_time").alias("first"), F.max_by("record", "msg_time").alias("last"),
        F.min("msg_time").alias("first_at"), F.min(F.when(~F.col("opens"), F.col("msg_time"))).alias("second_at"),
    )
    by_hour = Window.partitionBy(key).orderBy("hour")
    before = F.lag("last").over(by_hour)
    hours = hours.withColumn("begins", before.isNull() | (F.col("first") != before))
    starts = F.when(F.col("begins"), F.col("first_at")).otherwise(F.col("second_at"))
    later = F.first(starts, ignorenulls=True).over(by_hour.rowsBetween(1, Window.unboundedFollowing))
    hours = hours.select(key, "hour", "begins", later.alias("next_later"))
    return changes.join(hours, [key, "hour"]).where(~F.col("opens") | F.col("begins")).select(
        key, F.col("msg_time").alias("valid_from"), F.coalesce("next_in_hour", "next_later").alias("valid_to"), "record.*"
    )
