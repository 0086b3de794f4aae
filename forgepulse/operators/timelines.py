"""Walking along the events of each key in order of time, an hour at a time.

A key such as a busy bot can own a large share of all events. So its events are
compared within each hour first, and what an hour hands on to the next ones is one
row. Only these rows, one per key and active hour, meet in one task per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.parsing import utc_hour_start


def busiest(events: DataFrame, key: str = "username", least: int = 10_000, most: int = 10_000) -> DataFrame:
    """The values of ``key`` with more than ``least`` rows, at most the ``most`` frequent.

    However many rows there are, this is a short list, and every value that it leaves
    out has at most ``least`` rows or one in ``most`` of all.
    """
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > least).orderBy(F.desc("n"), key).limit(most).select(key)


def _apart(before: Column, now: Column, gap_minutes: int) -> Column:
    return F.unix_micros(now) - F.unix_micros(before) > gap_minutes * 60_000_000


def activity_sessions(events: DataFrame, gap_minutes: int = 30, busy: DataFrame | None = None) -> DataFrame:
    """The sessions of each username: ``started_at``, ``ended_at``, ``events`` and how
    many distinct ``repos`` they touch.

    ``events`` has each event once, with ``username``, ``repo`` and ``created_at``;
    those without a name or time are ignored. An event belongs to the session of the
    one before it if it comes at most ``gap_minutes`` later. Sessions may last any time.

    ``busy`` lists the usernames with too many events for one task, as ``busiest`` finds
    them; it goes to every task. Only their events are walked along hour by hour, which
    moves them several times. Without a list that is done for all. The result is the same.
    """
    known = events.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
    if busy is None:
        return _sessions_by_hour(known, gap_minutes)
    names = F.broadcast(busy.select("username"))
    few, many = known.join(names, "username", "left_anti"), known.join(names, "username", "left_semi")
    return _sessions_by_user(few, gap_minutes).unionByName(_sessions_by_hour(many, gap_minutes))


def _sessions_by_user(known: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions where all events of a username meet in one task.

    The task sorts its events by time, then those of each session by repository. There the
    last row has the totals, so no table of all sessions and repositories is held.
    """
    by_time = Window.partitionBy("username").orderBy("created_at")
    previous = F.lag("created_at").over(by_time)
    begins = F.when(previous.isNull() | _apart(previous, F.col("created_at"), gap_minutes), F.col("created_at"))
    started = F.last("begins", ignorenulls=True).over(by_time)
    placed = known.select("username", "repo", "created_at", begins.alias("begins")).withColumn("started_at", started)

    by_repo = Window.partitionBy("username", "started_at").orderBy(F.col("repo").asc_nulls_first())
    # Events without a repository come first and share a rank of their own.
    unnamed = F.first("repo").over(by_repo).isNull().cast("bigint")
    return placed.select(
        "username", "started_at",
        F.max("created_at").over(by_repo).alias("ended_at"),
        F.count(F.lit(1)).over(by_repo).alias("events"),
        (F.dense_rank().over(by_repo) - unnamed).alias("repos"),
        F.lead("username").over(by_repo).isNull().alias("last"),
    ).where("last").drop("last")


def _sessions_by_hour(known: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions where only one row per username and active hour meet in one task."""
    hour = utc_hour_start("created_at").alias("hour")
    moments = known.groupBy("username", hour, "created_at", "repo").agg(F.count(F.lit(1)).alias("n"))

    in_hour = Window.partitionBy("username", "hour").orderBy("created_at")
    previous = F.lag("created_at").over(in_hour)
    marked = moments.withColumn("begins", F.when(_apart(previous, F.col("created_at"), gap_minutes), F.col("created_at")))
    # The session that an event of this hour began, NULL in those that may go on from an earlier hour.
    marked = marked.withColumn("begun", F.last("begins", ignorenulls=True).over(in_hour))

    hours = marked.groupBy("username", "hour").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.max("begins").alias("latest")
    )
    by_hour = Window.partitionBy("username").orderBy("hour")
    before = F.lag("last_at").over(by_hour)
    opens = F.when(before.isNull() | _apart(before, F.col("first_at"), gap_minutes), F.col("first_at"))
    hours = hours.withColumn("opens", opens)
    earlier = F.last(F.coalesce("latest", "opens"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("username", "hour", F.coalesce("opens", earlier).alias("carried"))

    started = F.coalesce("begun", "carried").alias("started_at")
    # Each event has its hour. An inner join would filter one side by it, and so read the events twice.
    return marked.join(hours, ["username", "hour"], "left").groupBy("username", started).agg(
        F.max("created_at").alias("ended_at"), F.sum("n").alias("events"), F.count_distinct("repo").alias("repos")
    )


def latest_before(events: DataFrame, snapshots: DataFrame, key: str, at: str = "created_at", name: str = "snapshot") -> DataFrame:
    """``events`` with the latest of the ``snapshots`` that are no newer than each event,
    as a struct column ``name`` of all snapshot columns but ``key`` and the position.

    Snapshots have the ``key``, a ``msg_time``, ``msg_partition`` and ``msg_offset``, which
    order them. The struct is NULL where there is no such snapshot, or where an event has
    no key or time.
    """
    values = [c for c in snapshots.columns if c not in (key, "msg_partition", "msg_offset")]
    record = F.struct(*values)
    known = snapshots.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), F.col("msg_time").alias("_at")).agg(
        F.max_by(record, F.struct("msg_partition", "msg_offset")).alias("_record")
    )
    placed = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    none = F.lit(None).cast(known.schema["_record"].dataType)
    line = placed.where(timed).withColumn("_record", none).unionByName(known.withColumn("_event", F.lit(None).cast(placed.schema["_event"].dataType)))
    line = line.withColumn("_hour", utc_hour_start("_at"))

    # At one time the snapshot comes first.
    in_hour = Window.partitionBy("_key", "_hour").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = line.select("*", F.last("_record", ignorenulls=True).over(in_hour).alias("_near")).where(F.col("_event").isNotNull())
    hours = known.groupBy("_key", utc_hour_start("_at").alias("_hour")).agg(F.max_by("_record", "_at").alias("_last"))
    asked = placed.where(timed).select("_key", utc_hour_start("_at").alias("_hour")).distinct()
    by_hour = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = asked.join(hours, ["_key", "_hour"], "full").select(
        "_key", "_hour", F.last("_last", ignorenulls=True).over(by_hour).alias("_carried")
    )
    found = found.join(carried, ["_key", "_hour"], "left").select("_event", F.coalesce("_near", "_carried").alias(name))
    rest = placed.where(~timed).select("_event", none.alias(name))
    return found.unionByName(rest).select("_event.*", name)
