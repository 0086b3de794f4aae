"""Batch jobs over the topic message logs and the saved feed pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions import parsing as fn
from forgepulse.operators import activity, commits, history, parse, quality, search
from forgepulse.sources import tables
from forgepulse.sources.feed import page_health
from forgepulse.sources.shared import fresh_dir
from forgepulse.sources.feed import scan_event_pages as _scan_pages

TOPICS = ("users", "events", "repos")


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each event message payload decoded from bytes to text."""
    m = tables.messages(spark, root, "events")
    return m.select("msg_partition", "msg_offset", fn.decode_payload(F.col("value")).alias("text"))


def unwrap_number(spark: SparkSession, root: str) -> DataFrame:
    """The star counter of each repository message, as the text it carries."""
    m = tables.messages(spark, root, "repos")
    text = parse.payload_text(m)
    # Read twice: as text for the way a number is written, as a variant for its type.
    read = {k: parse.one_record(text, T.StructType([T.StructField("stargazers_count", t)])) for k, t in
            (("_raw", T.StringType()), ("_typed", T.VariantType()))}
    r = m.select("msg_partition", "msg_offset", *[c["stargazers_count"].alias(k) for k, c in read.items()])
    return r.select("msg_partition", "msg_offset", fn.unwrap_number("_typed", F.col("_raw")).alias("stars_text"))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """User messages parsed against a declared profile schema."""
    return parse.parse_records(tables.messages(spark, root, "users"), parse.USER_PROFILE)


def flatten_fields(spark: SparkSession, root: str) -> DataFrame:
    """Nested event fields lifted to top-level text columns."""
    return parse.flatten_fields(tables.messages(spark, root, "events"), parse.EVENT_FIELDS)


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Event messages to the six typed event columns."""
    return parse.normalize_events(tables.messages(spark, root, "events"))


def normalize_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repository messages to the six typed repository columns."""
    return parse.normalize_repos(tables.messages(spark, root, "repos"))


def normalize_users(spark: SparkSession, root: str) -> DataFrame:
    """User messages to the five typed user columns."""
    return parse.normalize_users(tables.messages(spark, root, "users"))


def _all_topics(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: tables.messages(spark, root, t) for t in TOPICS}


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, malformed, missing key, repeated."""
    return quality.validate_messages(_all_topics(spark, root))


def scan_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed events from saved feed pages, one per distinct id."""
    return _scan_pages(tables.feed_pages(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event day: messages, late messages and worst lateness."""
    m = tables.messages(spark, root, "events")
    ev = parse.normalize_events(m, keep=("msg_time",)).select("msg_time", "created_at")
    return activity.late_event_report(ev)


def feed_page_health(spark: SparkSession, root: str) -> DataFrame:
    """Per saved feed page: parsed or not, events held, events first seen."""
    return page_health(tables.feed_pages(spark, root))


def commit_table(spark: SparkSession, root: str) -> DataFrame:
    """The commits of all push events, credited to their authors."""
    return commits.commit_table(tables.messages(spark, root, "events"))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Which profile values each user had from when to when."""
    m = tables.messages(spark, root, "users")
    usable = m.where(quality.reject_reason(quality.strip_one_newline(parse.payload_text(m)), "users").isNull())
    users = parse.normalize_users(usable, keep=("msg_time", "msg_partition", "msg_offset"))
    return history.value_history(users, "username", ["repositories", "followers", "following", "created_at"])


def search_repos(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("Memory leak", "flaky tests", "smörgåsbord 漢字")
) -> DataFrame:
    """The repositories whose current descriptions match search phrases best."""
    m = tables.messages(spark, root, "repos")
    usable = m.where(quality.reject_reason(quality.strip_one_newline(parse.payload_text(m)), "repos").isNull())
    fields = {"name": "full_name", "description": "description"}
    position = ("msg_time", "msg_partition", "msg_offset")
    found = parse.flatten_fields(usable, fields, keep=position)
    latest = found.groupBy("name").agg(F.max_by(F.struct("description"), F.struct(*position)).alias("row")).select("name", "row.*")
    index = fresh_dir(spark, "description-index")
    search.write_index(latest, index)
    return search.search(spark, index, phrases)
