"""Activity analytics over the stored events and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import activity, approx, components, influence, similar, timelines
from forgepulse.operators.events import dedupe_events
from forgepulse.sources import tables


def event_counts_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per UTC day and event type."""
    return activity.event_counts_by_day_type(tables.stored_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users per UTC day."""
    return activity.daily_active_users(tables.stored_events(spark, root))


def top_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most distinct events, ranked."""
    return activity.top_active(tables.stored_events(spark, root), "username", 10)


def top_active_repos(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories with the most distinct events, ranked."""
    return activity.top_active(tables.stored_events(spark, root), "repo", 10)


def top_pushers(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most commits pushed, ranked."""
    return activity.top_pushers(tables.stored_events(spark, root), 10)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, repositories, pushes, commits, first and last time."""
    return activity.user_activity_summary(tables.stored_events(spark, root))


def repo_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: events, actors, pushes, commits, stars, forks, period."""
    return activity.repo_activity_summary(tables.stored_events(spark, root))


def owner_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per repository owner: distinct events and active repositories."""
    return activity.owner_activity(tables.stored_events(spark, root))


def user_signups_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Users per UTC month of account creation."""
    return activity.user_signups_by_month(tables.stored_users(spark, root))


def approx_distinct_actors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per UTC day (HyperLogLog++)."""
    return approx.approx_distinct_per_day(tables.stored_events(spark, root))


def approx_top_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories holding a large share of stored event rows."""
    return approx.heavy_hitters(tables.stored_events(spark, root), "repo")


def approx_push_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of commits per push."""
    return approx.push_size_quantiles(tables.stored_events(spark, root))


def actor_repo_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of users linked through the repositories they act on."""
    return components.connected_components(tables.stored_events(spark, root), "username", "repo")


def repo_daily_stars(spark: SparkSession, root: str) -> DataFrame:
    """New stars per repository and UTC day."""
    return activity.repo_daily_stars(tables.stored_events(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of active users and their activity in later weeks."""
    return activity.weekly_retention(tables.stored_events(spark, root))


def trending_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories ranked by how many more new stars they got than a week before."""
    return activity.trending_repos(tables.stored_events(spark, root))


def influential_users(spark: SparkSession, root: str) -> DataFrame:
    """Users scored by who stars their repositories."""
    scores = influence.influence(influence.star_links(tables.stored_events(spark, root)))
    return scores.select(F.col("name").alias("username"), F.col("linked_by").alias("starred_by"), "score")


def similar_repos(spark: SparkSession, root: str) -> DataFrame:
    """For every repository the ten that the same users starred."""
    stars = tables.stored_events(spark, root).where("type = 'WatchEvent'")
    found = similar.similar_items(stars, "repo", "username")
    return found.select(F.col("item").alias("repo"), "rank", F.col("other").alias("similar_repo"), "shared", "similarity")


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """When, how long and on how many repositories users work at a stretch."""
    stored = tables.stored_events(spark, root)
    events = dedupe_events(stored, ("id", "username", "repo", "created_at"))
    return timelines.activity_sessions(events, busy=timelines.busiest(stored))
