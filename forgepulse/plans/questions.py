"""The chat service's questions, one job each.

Every job takes ``(spark, root)``: ``root`` is the folder that holds the
stored tables by name. Most/least questions treat every stored row (snapshot)
as a competitor on its own, ignore rows whose key or metric is NULL, and
break ties towards the smallest key, so an answer never depends on file order
or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.parsing import stored_counter
from forgepulse.functions.render import render_answer as _render
from forgepulse.functions.render import render_histogram as _histogram_text
from forgepulse.operators import counting, events, extremes
from forgepulse.sources import tables
from forgepulse.sources.feed import feed_events

# question name -> (stored counter, direction, metric named in sentences)
USER_QUESTIONS = {
    "user_most_repos": ("repositories", "most", "repositories"),
    "user_least_repos": ("repositories", "least", "repositories"),
    "user_most_followers": ("followers", "most", "followers"),
    "user_least_followers": ("followers", "least", "followers"),
    "user_most_following": ("following", "most", "following"),
    "user_least_following": ("following", "least", "following"),
}
REPO_QUESTIONS = {
    "repo_most_stars": ("stars", "most", "stars"),
    "repo_least_stars": ("stars", "least", "stars"),
    "repo_most_watchers": ("watchers", "most", "watchers"),
    "repo_least_watchers": ("watchers", "least", "watchers"),
    "repo_most_forks": ("forks", "most", "forks"),
    "repo_least_forks": ("forks", "least", "forks"),
}


def user_metric(users: DataFrame, metric: str, direction: str) -> DataFrame:
    """The stored user row with the most/least of a counter: (username, metric)."""
    typed = users.select("username", stored_counter(metric).alias(metric))
    return extremes.top_by_metric(typed, "username", metric, direction, 1)


def repo_metric(repos: DataFrame, metric: str, direction: str) -> DataFrame:
    """The stored repository row with the most/least of a counter: (name, metric)."""
    typed = repos.select("name", stored_counter(metric).alias(metric))
    return extremes.top_by_metric(typed, "name", metric, direction, 1)


def _user(spark: SparkSession, root: str, question: str) -> DataFrame:
    metric, direction, _ = USER_QUESTIONS[question]
    return user_metric(tables.stored_users(spark, root), metric, direction)


def _repo(spark: SparkSession, root: str, question: str) -> DataFrame:
    metric, direction, _ = REPO_QUESTIONS[question]
    return repo_metric(tables.stored_repos(spark, root), metric, direction)


def user_most_repos(spark: SparkSession, root: str) -> DataFrame:
    """User with the most repositories."""
    return _user(spark, root, "user_most_repos")


def user_least_repos(spark: SparkSession, root: str) -> DataFrame:
    """User with the fewest repositories."""
    return _user(spark, root, "user_least_repos")


def user_most_followers(spark: SparkSession, root: str) -> DataFrame:
    """User with the most followers."""
    return _user(spark, root, "user_most_followers")


def user_least_followers(spark: SparkSession, root: str) -> DataFrame:
    """User with the fewest followers."""
    return _user(spark, root, "user_least_followers")


def user_most_following(spark: SparkSession, root: str) -> DataFrame:
    """User following the most accounts."""
    return _user(spark, root, "user_most_following")


def user_least_following(spark: SparkSession, root: str) -> DataFrame:
    """User following the fewest accounts."""
    return _user(spark, root, "user_least_following")


def repo_most_stars(spark: SparkSession, root: str) -> DataFrame:
    """Repository with the most stars."""
    return _repo(spark, root, "repo_most_stars")


def repo_least_stars(spark: SparkSession, root: str) -> DataFrame:
    """Repository with the fewest stars."""
    return _repo(spark, root, "repo_least_stars")


def repo_most_watchers(spark: SparkSession, root: str) -> DataFrame:
    """Repository with the most watchers."""
    return _repo(spark, root, "repo_most_watchers")


def repo_least_watchers(spark: SparkSession, root: str) -> DataFrame:
    """Repository with the fewest watchers."""
    return _repo(spark, root, "repo_least_watchers")


def repo_most_forks(spark: SparkSession, root: str) -> DataFrame:
    """Repository with the most forks."""
    return _repo(spark, root, "repo_most_forks")


def repo_least_forks(spark: SparkSession, root: str) -> DataFrame:
    """Repository with the fewest forks."""
    return _repo(spark, root, "repo_least_forks")


def wiki_count(repos: DataFrame, has_wiki: bool) -> DataFrame:
    """Repository rows with (or without) a wiki; NULL flags count in neither."""
    return counting.count_where(repos, F.col("has_wiki") == F.lit(has_wiki))


def repos_with_wiki(spark: SparkSession, root: str) -> DataFrame:
    """Number of repository rows with a wiki."""
    return wiki_count(tables.stored_repos(spark, root), True)


def repos_without_wiki(spark: SparkSession, root: str) -> DataFrame:
    """Number of repository rows without a wiki."""
    return wiki_count(tables.stored_repos(spark, root), False)


def event_most_common(spark: SparkSession, root: str) -> DataFrame:
    """Most common non-NULL event type over stored rows, with its count."""
    return counting.top_by_frequency(tables.stored_events(spark, root), "type", "most", 1)


def event_least_common(spark: SparkSession, root: str) -> DataFrame:
    """Least common non-NULL event type over stored rows, with its count."""
    return counting.top_by_frequency(tables.stored_events(spark, root), "type", "least", 1)


def event_first(spark: SparkSession, root: str) -> DataFrame:
    """First typed event in time: id, type, created_at."""
    return events.first_event(tables.stored_events(spark, root))


def event_last(spark: SparkSession, root: str) -> DataFrame:
    """Last typed event in time: id, type, created_at."""
    return events.last_event(tables.stored_events(spark, root))


def latest_event_types(spark: SparkSession, root: str) -> DataFrame:
    """How the 100 latest distinct stored events divide among types."""
    typed = events.typed_events(tables.stored_events(spark, root))
    return events.latest_event_types(typed, 100)


def feed_latest_event_types(spark: SparkSession, root: str) -> DataFrame:
    """How the 100 latest events seen on saved feed pages divide among types."""
    return events.latest_event_types(feed_events(tables.feed_pages(spark, root)), 100)


def render_answer(spark: SparkSession, root: str) -> DataFrame:
    """The most-followed user answer with an English sentence beside it."""
    top = user_most_followers(spark, root)
    return _render(top, F.col("username"), " has the most followers of any user: ", F.col("followers"), " followers.")


def render_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The latest-event type histogram as one text block."""
    return _histogram_text(latest_event_types(spark, root))
