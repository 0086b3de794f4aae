"""Jobs over the stored tables that exercise one building block each.

Each takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.parsing import event_order_desc, stored_counter, utc_time
from forgepulse.operators import counting, events, extremes
from forgepulse.sources import schemas, tables


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored events table read with its declared schema into typed columns."""
    return tables.scan_table(spark, tables.table_path(root, "stored_events"), "events")


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Stored tables exposed as views ``users``, ``repos`` and ``events`` and
    queried with SQL: stored rows per table."""
    views = {
        "users": tables.stored_users(spark, root),
        "repos": tables.stored_repos(spark, root),
        "events": tables.stored_events(spark, root),
    }
    sql = (
        "SELECT 'users' AS name, count(*) AS n FROM users "
        "UNION ALL SELECT 'repos', count(*) FROM repos "
        "UNION ALL SELECT 'events', count(*) FROM events"
    )
    return tables.sql_views(spark, views, sql)


def filter_flag(spark: SparkSession, root: str) -> DataFrame:
    """Repository rows whose wiki flag is false, unchanged."""
    return counting.filter_flag(tables.stored_repos(spark, root), "has_wiki", False)


def rows_at_extreme(spark: SparkSession, root: str) -> DataFrame:
    """Every user row tied at the largest follower count."""
    users = tables.stored_users(spark, root).select("username", stored_counter("followers").alias("followers"))
    return extremes.rows_at_extreme(users, "followers", "most")


def metric_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest value of each user counter, in one row."""
    users = tables.stored_users(spark, root)
    typed = users.select(*[stored_counter(c).alias(c) for c in schemas.USER_COUNTERS])
    return extremes.metric_max(typed, schemas.USER_COUNTERS)


def metric_min(spark: SparkSession, root: str) -> DataFrame:
    """Smallest value of each repository counter, in one row."""
    repos = tables.stored_repos(spark, root)
    typed = repos.select(*[stored_counter(c).alias(c) for c in schemas.REPO_COUNTERS])
    return extremes.metric_min(typed, schemas.REPO_COUNTERS)


def count_where(spark: SparkSession, root: str) -> DataFrame:
    """Stored event rows that are pushes (type exactly 'PushEvent')."""
    return counting.count_where(tables.stored_events(spark, root), F.col("type") == "PushEvent")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored event rows per actor with SQL COUNT semantics (NULL actor counts 0)."""
    return counting.value_counts(tables.stored_events(spark, root), "username")


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Stored event rows per type; rows with no type form a counted group."""
    return counting.histogram(tables.stored_events(spark, root), "type")


def last_by(spark: SparkSession, root: str) -> DataFrame:
    """The stored event row that comes last in time, any type, as stored text."""
    stored = tables.stored_events(spark, root)
    keyed = stored.where(F.col("id").isNotNull()).withColumn("_t", utc_time("created_at")).where(
        F.col("_t").isNotNull()
    )
    return extremes.last_by(keyed, event_order_desc("id", "_t"), list(schemas.STORED_EVENTS.names))


def first_by(spark: SparkSession, root: str) -> DataFrame:
    """The user row created earliest: username and created_at."""
    users = tables.stored_users(spark, root).select("username", utc_time("created_at").alias("created_at"))
    c = users.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
    return extremes.first_by(c, [F.col("created_at").asc(), F.col("username").asc()])


def top_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The five repositories in the most stored event rows, ranked."""
    return counting.ranked_frequency(tables.stored_events(spark, root), "repo", 5).select("rank", "repo", "n")


def top_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories with the most stars (each name once, at its
    largest star count), ranked."""
    repos = tables.stored_repos(spark, root).select("name", stored_counter("stars").alias("stars"))
    return extremes.top_keys_by_metric(repos, "name", "stars", 10)


def to_count(spark: SparkSession, root: str) -> DataFrame:
    """Each stored follower count as text and as a 64-bit integer."""
    users = tables.stored_users(spark, root)
    return users.select(F.col("followers").alias("followers_text"), stored_counter("followers").alias("followers"))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per event id."""
    return events.dedupe_events(tables.stored_events(spark, root))

