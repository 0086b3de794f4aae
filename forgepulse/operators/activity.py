"""Activity aggregates over the stored events and users.

All of these are grouped aggregations that Spark runs as partial (map-side)
plus final hash aggregation. Distinct counts are planned by Spark as a
two-level aggregation keyed first by (group, value), which spreads a hot
group (one bot login acts in a tenth of all rows) across all reducers before
the per-group merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.parsing import utc_date, utc_day, utc_time
from forgepulse.operators.events import dedupe_events
from forgepulse.operators.extremes import with_rank


def _dated(stored: DataFrame) -> DataFrame:
    """Rows with an id and a valid time, with their UTC day."""
    return stored.where(F.col("id").isNotNull()).withColumn("day", utc_day("created_at")).where(
        F.col("day").isNotNull()
    )


def event_counts_by_day_type(stored: DataFrame) -> DataFrame:
    """Distinct event ids per UTC day and non-NULL type."""
    return (
        _dated(stored)
        .where(F.col("type").isNotNull())
        .groupBy("day", "type")
        .agg(F.count_distinct("id").alias("events"))
    )


def daily_active_users(stored: DataFrame) -> DataFrame:
    """Distinct non-NULL usernames per UTC day of their events.

    Copies of an event carry the same username, so counting distinct names
    over rows equals counting them over distinct events: no id shuffle.
    """
    return _dated(stored).groupBy("day").agg(F.count_distinct("username").alias("users"))


def top_active(stored: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most distinct events, ranked; ties to the
    smallest key."""
    counts = (
        stored.where(F.col("id").isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct("id").alias("events"))
    )
    order = [F.col("events").desc(), F.col(key).asc()]
    return with_rank(counts.orderBy(*order).limit(k), order)


def top_pushers(stored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most commits over distinct push events."""
    pushes = dedupe_events(
        stored.where((F.col("type") == "PushEvent") & F.col("username").isNotNull()),
        ("id", "username", "size"),
    ).where(F.col("size").isNotNull())
    commits = pushes.groupBy("username").agg(F.sum("size").alias("commits"))
    order = [F.col("commits").desc(), F.col("username").asc()]
    return with_rank(commits.orderBy(*order).limit(k), order)


def _summary_aggs() -> dict[str, Column]:
    push = F.col("type") == "PushEvent"
    return {
        "events": F.count(F.lit(1)),
        "pushes": F.count(F.when(push, F.lit(1))),
        "commits": F.sum(F.coalesce(F.when(push, F.col("size")), F.lit(0).cast("bigint"))),
        "first_at": F.min("created_at"),
        "last_at": F.max("created_at"),
    }


def user_activity_summary(stored: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Per username: events, distinct repos, pushes, commits, first/last time.

    ``busy`` lists the usernames with too many rows for one task, as ``busiest`` finds
    them; it goes to every task. The rows of all others are then shuffled once instead of
    three times. The result is the same.
    """
    columns = ("username", "events", "repos", "pushes", "commits", "first_at", "last_at")
    named = stored.where(F.col("username").isNotNull())
    many = named if busy is None else named.join(F.broadcast(busy.select("username")), "username", "left_semi")
    counts = [F.count_distinct("repo").alias("repos"), *[c.alias(name) for name, c in _summary_aggs().items()]]
    summary = dedupe_events(many).groupBy("username").agg(*counts).select(*columns)
    if busy is None:
        return summary

    few = named.join(F.broadcast(busy.select("username")), "username", "left_anti")
    by_repo = Window.partitionBy("username").orderBy("repo")
    # Events without a repository come first and share a rank of their own.
    unnamed = F.first("repo").over(by_repo).isNull().cast("bigint")
    running = dedupe_events(few, by=("username", "repo")).select(
        "username", (F.dense_rank().over(by_repo) - unnamed).alias("repos"),
        *[c.over(by_repo).alias(name) for name, c in _summary_aggs().items()],
        F.lead("username").over(by_repo).isNull().alias("last"),
    )
    return running.where("last").select(*columns).unionByName(summary)


def repo_activity_summary(stored: DataFrame) -> DataFrame:
    """Per repository: events, distinct actors, pushes, commits, new stars
    (watch events), forks, first/last time."""
    ev = dedupe_events(stored.where(F.col("repo").isNotNull()))
    aggs = {name: c.alias(name) for name, c in _summary_aggs().items()}
    return ev.groupBy("repo").agg(
        aggs["events"],
        F.count_distinct("username").alias("actors"),
        aggs["pushes"],
        aggs["commits"],
        F.count(F.when(F.col("type") == "WatchEvent", F.lit(1))).alias("stars_gained"),
        F.count(F.when(F.col("type") == "ForkEvent", F.lit(1))).alias("forks_made"),
        aggs["first_at"],
        aggs["last_at"],
    )


def owner_activity(stored: DataFrame) -> DataFrame:
    """Per repository owner (text before the first '/'): distinct events and
    distinct repositories."""
    owner = F.substring_index(F.col("repo"), "/", 1)
    return (
        stored.where(F.col("id").isNotNull() & F.col("repo").isNotNull())
        .select(owner.alias("owner"), "id", "repo")
        .groupBy("owner")
        .agg(F.count_distinct("id").alias("events"), F.count_distinct("repo").alias("repos"))
    )


def user_signups_by_month(stored_users: DataFrame) -> DataFrame:
    """Users per UTC month of their earliest valid ``created_at``.

    The earliest time per user is a minimum over timestamps, a hash
    aggregate with map-side combine; its month is taken from its UTC date,
    independent of the session time zone.
    """
    first = (
        stored_users.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.min(utc_time("created_at")).alias("first_at"))
        .where(F.col("first_at").isNotNull())
    )
    month = F.trunc(utc_date("first_at"), "month")
    return first.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("users"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per UTC event day: messages, late ones (published over an hour after
    ``created_at``) and the worst lateness in whole seconds, rounded down.

    ``events`` has ``msg_time`` and the typed ``created_at`` of each message.
    """
    micros = F.unix_micros("msg_time") - F.unix_micros("created_at")
    lateness = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        events.where(F.col("created_at").isNotNull())
        .select(utc_date("created_at").alias("day"), lateness.alias("lateness"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lateness") > 3600, F.lit(1))).alias("late"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


def _utc_week(day):
    """Monday of the UTC week of a date (``dayofweek`` is 1 for Sunday)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def repo_daily_stars(stored: DataFrame) -> DataFrame:
    """New stars (distinct watch events) per repository and UTC day."""
    return (
        _dated(stored)
        .where((F.col("type") == "WatchEvent") & F.col("repo").isNotNull())
        .groupBy("repo", "day")
        .agg(F.count_distinct("id").alias("stars"))
    )


def weekly_retention(stored: DataFrame) -> DataFrame:
    """Users by the UTC week of their first event (``cohort_week``) and how
    many of them are active ``week_offset`` weeks later.

    The user-week pairs are de-duplicated map-side first, so a user with many
    events (a bot) is one row per week before any shuffle or join.
    """
    user_weeks = (
        _dated(stored)
        .where(F.col("username").isNotNull())
        .select("username", _utc_week(F.col("day")).alias("week"))
        .distinct()
    )
    cohorts = user_weeks.groupBy("username").agg(F.min("week").alias("cohort_week"))
    offset = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    return (
        user_weeks.join(cohorts, "username")
        .groupBy("cohort_week", offset.alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def trending_repos(stored: DataFrame, days: int = 7) -> DataFrame:
    """Repositories by how many more new stars they got in the last ``days`` UTC days
    than in as many days before: ``rank, repo, stars, stars_before, gain``.

    The last day is that of the latest valid event of any type. Repositories without
    a new star in either period are left out; those equal in gain and stars share a
    rank. The rank comes from counts per gain and stars, so no task sorts all
    repositories.
    """
    dated = _dated(stored)
    last = dated.agg(F.max("day").alias("last"))
    # One row, so Spark joins it as a scalar.
    age = F.datediff(last.scalar(), F.col("day"))
    stars = (
        dated.where((F.col("type") == "WatchEvent") & F.col("repo").isNotNull())
        .where(age < 2 * days)
        .groupBy("repo")
        .agg(
            F.count_distinct(F.when(age < days, F.col("id"))).alias("stars"),
            F.count_distinct(F.when(age >= days, F.col("id"))).alias("stars_before"),
        )
        .withColumn("gain", F.col("stars") - F.col("stars_before"))
    )
    return shared_ranks(stars, "gain", "stars").select("rank", "repo", "stars", "stars_before", "gain")


def shared_ranks(rows: DataFrame, first: str, second: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a larger ``first``, or the same
    ``first`` and a larger ``second``.

    Rows are counted per pair of values, which are far fewer than rows; pairs are
    ordered within each ``first``, and only the distinct values of ``first`` in one task.
    """
    pairs = rows.groupBy(first, second).agg(F.count(F.lit(1)).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(first).orderBy(F.col(second).desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = pairs.groupBy(first).agg(F.sum("n").alias("n"))
    ahead = firsts.select(first, F.coalesce(F.sum("n").over(before.orderBy(F.col(first).desc())), F.lit(0)).alias("ahead"))
    ranks = pairs.select(first, second, F.coalesce(F.sum("n").over(within), F.lit(0)).alias("same")).join(ahead, first)
    return rows.join(ranks.select(first, second, (F.col("ahead") + F.col("same") + 1).alias("rank")), [first, second])


def user_overview(profiles: DataFrame, activity: DataFrame) -> DataFrame:
    """Current profiles (one row per ``username``) joined with the activity summary of
    ``user_activity_summary``: one row per username in either.

    Without a profile its columns are NULL; without activity its counts are 0 and its
    times NULL. Names compare exactly.
    """
    counts = {"events": "events", "repos": "repos_touched", "pushes": "pushes", "commits": "commits"}
    return profiles.join(activity, "username", "full").select(
        "username", "repositories", "followers", "following", "created_at", "last_seen",
        *[F.coalesce(F.col(c), F.lit(0)).alias(name) for c, name in counts.items()], "first_at", "last_at",
    )
