"""Stream jobs over a folder of message tables.

Each job takes ``(spark, root)``: the message tables in ``root``
(``event_messages.parquet`` and so on) are read as file topics. The job
writes its table and checkpoint into a new folder under the session's shared
checkpoint folder, drains the topic, and returns the resulting table as read
back through the sink's commit log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.parsing import decode_payload
from forgepulse.operators.activity import user_activity_summary
from forgepulse.operators.activity import user_overview as join_overview
from forgepulse.operators.events import dedupe_events
from forgepulse.operators.merge import merge_sources
from forgepulse.operators.parse import NORMALIZERS, payload_text
from forgepulse.operators.quality import reject_reason, strip_one_newline
from forgepulse.operators.timelines import busiest, latest_before
from forgepulse.plans.report import answer_report
from forgepulse.sources import schemas, tables
from forgepulse.sources.shared import fresh_dir
from forgepulse.sources.publish import publish_dumps as _publish_dumps
from forgepulse.sources.publish import start_archive
from forgepulse.sources.feed import first_feed_events
from forgepulse.sources.topics import FileTopic, Transport, table_topic
from forgepulse.sources.topics import topic_stream as _topic_stream
from forgepulse.sources.versions import write_version
from forgepulse.streaming import stateful
from forgepulse.streaming.ingest import append_sink as append_to_table
from forgepulse.streaming.ingest import (
    QUARANTINE,
    ingested_schema,
    read_sink,
    start_ingest,
    start_validated_ingest,
)
from forgepulse.streaming.stateful import read_changelog

MESSAGE_TABLES = {"users": "user_messages", "events": "event_messages", "repos": "repo_messages"}


def _topic(spark: SparkSession, root: str, topic: str) -> FileTopic:
    return table_topic(spark, root, MESSAGE_TABLES[topic])


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the events topic from the earliest offset, unchanged."""
    out, cp = fresh_dir(spark, "topic_stream"), fresh_dir(spark, "topic_stream_cp")
    append_to_table(_topic_stream(spark, _topic(spark, root, "events"), "events"), out, cp)
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    return read_sink(spark, out, schema)


def append_sink(spark: SparkSession, root: str) -> DataFrame:
    """Decoded event payloads appended to a line table under a checkpoint."""
    out, cp = fresh_dir(spark, "append_sink"), fresh_dir(spark, "append_sink_cp")
    s = _topic(spark, root, "events").read_stream(spark)
    rows = s.select("msg_partition", "msg_offset", decode_payload("value").alias("value"))
    append_to_table(rows, out, cp)
    schema = T.StructType(
        [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    )
    return read_sink(spark, out, schema)


def _ingest(spark: SparkSession, root: str, entity: str) -> DataFrame:
    table, cp = fresh_dir(spark, f"{entity}_table"), fresh_dir(spark, f"{entity}_cp")
    start_ingest(spark, _topic(spark, root, entity), entity, table, cp)
    return read_sink(spark, table, ingested_schema(entity))


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """The events table after the events topic is consumed."""
    return _ingest(spark, root, "events")


def ingest_repos(spark: SparkSession, root: str) -> DataFrame:
    """The repositories table after the repos topic is consumed."""
    return _ingest(spark, root, "repos")


def ingest_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table after the users topic is consumed."""
    return _ingest(spark, root, "users")


def archive_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the three topics appended to one archive per topic."""
    archive, cp = fresh_dir(spark, "archive"), fresh_dir(spark, "archive_cp")
    start_archive(spark, {t: _topic(spark, root, t) for t in MESSAGE_TABLES}, archive, cp)
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("topic", T.StringType())])
    return read_sink(spark, archive, schema).select("topic", "value")


def publish_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the three dumps (the message values) published to file topics
    under the shared folder, with the count per topic."""
    base = fresh_dir(spark, "published")
    dumps = {t: tables.messages(spark, root, t).select("value") for t in MESSAGE_TABLES}
    transports = {t: FileTopic(f"{base}/{t}", recursive=True) for t in MESSAGE_TABLES}
    return _publish_dumps(spark, dumps, transports)


def stream_dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event id from the topic written once."""
    table, cp = fresh_dir(spark, "dedupe"), fresh_dir(spark, "dedupe_cp")
    stateful.start_dedupe_events(spark, _topic(spark, root, "events"), table, cp)
    return stateful.deduped_events(spark, table)


def stream_hourly_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of events per UTC hour and type."""
    table, cp = fresh_dir(spark, "hourly"), fresh_dir(spark, "hourly_cp")
    stateful.start_hourly_type_counts(spark, _topic(spark, root, "events"), table, cp)
    return stateful.hourly_type_counts(spark, table)


def stream_repo_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of distinct events per repository."""
    table, cp = fresh_dir(spark, "repo_counts"), fresh_dir(spark, "repo_counts_cp")
    stateful.start_repo_activity_counts(spark, _topic(spark, root, "events"), table, cp)
    return stateful.repo_activity_counts(spark, table)


def upsert_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per login, merged from the users topic."""
    table, cp = fresh_dir(spark, "profiles"), fresh_dir(spark, "profiles_cp")
    stateful.start_upsert(spark, _topic(spark, root, "users"), "users", "users", "username", table, cp)
    return stateful.snapshot_current_rows(spark, table, "username", schemas.USERS, f"{table}_current")


def upsert_repo_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current statistics per repository, merged from the repos topic."""
    table, cp = fresh_dir(spark, "repo_stats"), fresh_dir(spark, "repo_stats_cp")
    stateful.start_upsert(spark, _topic(spark, root, "repos"), "repos", "repos", "name", table, cp)
    return stateful.snapshot_current_rows(spark, table, "name", schemas.REPOS, f"{table}_current")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Malformed and keyless messages of the three topics, set aside in a
    quarantine table with their reason while the accepted ones are ingested
    into the typed tables."""
    base = fresh_dir(spark, "validated")
    for topic in MESSAGE_TABLES:
        start_validated_ingest(
            spark, _topic(spark, root, topic), topic, topic,
            f"{base}/tables/{topic}", f"{base}/quarantine", f"{base}/checkpoints/{topic}",
        )
    q = read_changelog(spark, f"{base}/quarantine", QUARANTINE)
    return q.select("topic", "msg_partition", "msg_offset", "reason", "value")


def user_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every user's current profile beside a summary of their activity."""
    stored = tables.stored_events(spark, root)
    activity = user_activity_summary(stored, busiest(stored))
    return join_overview(upsert_user_profiles(spark, root), activity)


def merge_event_sources(spark: SparkSession, root: str) -> DataFrame:
    """Stored events, the events topic and the saved feed pages as one table."""
    sources = {
        "stored": dedupe_events(tables.stored_events(spark, root)),
        "topic": stream_dedupe_events(spark, root),
        "feed": first_feed_events(tables.feed_pages(spark, root)),
    }
    return merge_sources(spark, sources, "id", fresh_dir(spark, "merged_events"))


def answers_after_ingest(
    spark: SparkSession, topics: Mapping[str, Transport], root: str, fmt: str = "parquet"
) -> DataFrame:
    """Append what ``topics`` (by entity) brought since the last call to the tables
    in ``root``, then answer all chat questions from these tables.

    Tables, checkpoints and answers lie under ``root``; the answers of each call are
    written to a version of their own, so later batches do not change them.
    """
    for entity, topic in topics.items():
        start_ingest(spark, topic, entity, tables.table_path(root, f"stored_{entity}", fmt), f"{root}/checkpoints/{entity}", fmt=fmt)
    answers = answer_report(spark, root)
    version = write_version(spark, answers.coalesce(1), f"{root}/answers")
    return spark.read.schema(answers.schema).parquet(f"{root}/answers/v={version}")


def events_in_context(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the counters its actor and repository had at its time."""
    out = stream_dedupe_events(spark, root).select("id", "type", "username", "repo", "created_at")
    position = ("msg_time", "msg_partition", "msg_offset")
    for topic, key, name in (("users", "username", "user"), ("repos", "name", "repository")):
        m = tables.messages(spark, root, topic)
        usable = m.where(reject_reason(strip_one_newline(payload_text(m)), topic).isNull())
        values = schemas.USER_COUNTERS if topic == "users" else ("stars", "watchers", "forks")
        snapshots = NORMALIZERS[topic](usable, keep=position).select(key, *position, *values)
        if topic == "repos":
            snapshots = snapshots.withColumnRenamed("name", "repo")
        out = latest_before(out, snapshots, "username" if topic == "users" else "repo", name=name)
    user, repository = F.col("user"), F.col("repository")
    return out.select(
        "id", "type", "username", "repo", "created_at", *[user[c].alias(c) for c in schemas.USER_COUNTERS],
        user["msg_time"].alias("user_seen"), *[repository[c].alias(c) for c in ("stars", "watchers", "forks")],
        repository["msg_time"].alias("repo_seen"),
    )
