"""Stream jobs: restarts, exactly-once output, replays and running state.

Every message here is made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import parse
from forgepulse.sources.feed import scan_event_pages
from forgepulse.sources.publish import publish_dumps, start_archive, start_publish_increment
from forgepulse.sources.topics import FileTopic
from forgepulse.streaming import stateful
from forgepulse.streaming.ingest import ingested_schema, read_sink, start_ingest
from tests.builders import messages


def event(i: int, typ: str = "PushEvent", repo: str = "alder/kiln", at: str = "2026-03-01T10:00:00Z") -> str:
    return json.dumps({"id": str(i), "type": typ, "actor": {"login": f"user{i % 3}"},
                       "repo": {"name": repo}, "payload": {"size": {"$numberInt": str(i)}},
                       "created_at": at}) + "\n"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_resumes_without_gaps_or_repeats(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    table, cp = f"{base}/table", f"{base}/cp"
    first = [event(i) for i in range(5)] + ["{broken"]
    messages(spark, first).write.parquet(f"{base}/topic/d1")
    start_ingest(spark, topic, "events", table, cp, keep_position=True)
    start_ingest(spark, topic, "events", table, cp, keep_position=True)  # restart, nothing new
    second = [event(i) for i in range(5, 8)] + [event(1)]
    messages(spark, second, partition=1).write.parquet(f"{base}/topic/d2")
    # A leftover file outside the sink's commit log.
    messages(spark, second).write.parquet(f"{table}/leftover")
    start_ingest(spark, topic, "events", table, cp, keep_position=True)
    got = read_sink(spark, table, ingested_schema("events", True))
    keys = [(r.msg_partition, r.msg_offset) for r in got.collect()]
    assert len(keys) == len(set(keys)) == 10
    assert got.where(F.col("id").isNull()).count() == 1
    assert got.where(F.col("id") == "1").count() == 2


def test_dedupe_keeps_each_id_once_across_restarts(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    messages(spark, [event(1), event(2), event(1)]).write.parquet(f"{base}/topic/d1")
    stateful.start_dedupe_events(spark, topic, f"{base}/t", f"{base}/cp")
    messages(spark, [event(2), event(3), "null"], start=10).write.parquet(f"{base}/topic/d2")
    stateful.start_dedupe_events(spark, topic, f"{base}/t", f"{base}/cp")
    ids = sorted(r.id for r in stateful.deduped_events(spark, f"{base}/t").collect())
    assert ids == ["1", "2", "3"]


def test_dedupe_keeps_the_earliest_copy(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    # Made-up copies of id 7 that differ: the one published first decides,
    # whatever order they are read in, even when it arrives in a later batch.
    later = messages(spark, [event(7, typ="WatchEvent")], partition=3, start=50)
    first = messages(spark, [event(7, typ="ForkEvent"), event(8)], partition=1, start=5)
    later.unionByName(first).repartition(3).write.parquet(f"{base}/topic/d1")
    stateful.start_dedupe_events(spark, topic, f"{base}/t", f"{base}/cp")
    messages(spark, [event(7, typ="PushEvent")], start=0).write.parquet(f"{base}/topic/d2")
    stateful.start_dedupe_events(spark, topic, f"{base}/t", f"{base}/cp")
    got = {r.id: r.type for r in stateful.deduped_events(spark, f"{base}/t").collect()}
    assert got == {"7": "PushEvent", "8": "PushEvent"}
    written = spark.read.parquet(f"{base}/t")
    assert written.where("id = '8'").count() == 1


def test_hourly_counts_survive_restart_and_count_late_messages(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    messages(spark, [event(1, at="2026-03-01T10:15:00Z"), event(2, at="2026-03-01T11:00:00Z")]).write.parquet(
        f"{base}/topic/d1")
    stateful.start_hourly_type_counts(spark, topic, f"{base}/t", f"{base}/cp")
    # A late message for the 10:00 hour, published after the first run, plus a copy.
    messages(spark, [event(3, at="2026-03-01T10:59:59Z"), event(3, at="2026-03-01T10:59:59Z")],
             start=10).write.parquet(f"{base}/topic/d2")
    stateful.start_hourly_type_counts(spark, topic, f"{base}/t", f"{base}/cp")
    got = {(r.window_start.hour, r.type): r.n for r in stateful.hourly_type_counts(spark, f"{base}/t").collect()}
    assert got == {(10, "PushEvent"): 3, (11, "PushEvent"): 1}


def test_repo_counts_count_each_id_once(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    messages(spark, [event(1, repo="a/x"), event(2, repo="a/x"), event(1, repo="a/x")]).write.parquet(
        f"{base}/topic/d1")
    stateful.start_repo_activity_counts(spark, topic, f"{base}/t", f"{base}/cp")
    messages(spark, [event(2, repo="a/x"), event(3, repo="b/y")], start=10).write.parquet(f"{base}/topic/d2")
    stateful.start_repo_activity_counts(spark, topic, f"{base}/t", f"{base}/cp")
    got = {r.repo: r.events for r in stateful.repo_activity_counts(spark, f"{base}/t").collect()}
    assert got == {"a/x": 2, "b/y": 1}


def user(login: str, followers: int) -> str:
    return json.dumps({"login": login, "followers": {"$numberInt": str(followers)}}) + "\n"


def test_upsert_latest_wins_and_replay_changes_nothing(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    table, cp = f"{base}/t", f"{base}/cp"
    messages(spark, [user("alder", 1), user("birch", 5), user("alder", 2), '{"login":7}']).write.parquet(
        f"{base}/topic/d1")
    stateful.start_upsert(spark, topic, "users", "users", "username", table, cp)
    messages(spark, [user("birch", 6)], start=10).write.parquet(f"{base}/topic/d2")
    stateful.start_upsert(spark, topic, "users", "users", "username", table, cp)
    schema = ingested_schema("users")
    first = {r.username: r.followers for r in stateful.current_rows(spark, table, "username", schema).collect()}
    assert first == {"alder": 2, "birch": 6}
    # The same messages delivered twice to a fresh table merge to the same rows.
    twice = FileTopic(f"{base}/twice", recursive=True)
    for copy in ("a", "b"):
        for d in ("d1", "d2"):
            spark.read.parquet(f"{base}/topic/{d}").write.parquet(f"{base}/twice/{copy}-{d}")
    stateful.start_upsert(spark, twice, "users", "users", "username", f"{base}/t2", f"{base}/cp2")
    again = {r.username: r.followers for r in stateful.current_rows(spark, f"{base}/t2", "username", schema).collect()}
    assert again == first


def test_archive_and_publish_round_trip(spark):
    base = scratch()
    values = {"users": [user("alder", 1), "null"], "events": [event(1), event(1), "\n"]}
    topics = {}
    for name, vals in values.items():
        messages(spark, vals).write.parquet(f"{base}/in/{name}")
        topics[name] = FileTopic(f"{base}/in/{name}")
    start_archive(spark, topics, f"{base}/archive", f"{base}/cp")
    schema = "value string, topic string"
    got = sorted((r.topic, r.value) for r in read_sink(spark, f"{base}/archive", spark.createDataFrame(
        [], schema).schema).collect())
    assert got == sorted((t, v) for t, vals in values.items() for v in vals)

    dumps = {t: messages(spark, vals).select("value") for t, vals in values.items()}
    outs = {t: FileTopic(f"{base}/out/{t}", recursive=True) for t in values}
    counts = {r.topic: r.n for r in publish_dumps(spark, dumps, outs).collect()}
    assert counts == {"users": 2, "events": 3}
    sent = sorted(bytes(r.value).decode() for r in outs["events"].read(spark).collect())
    assert sent == sorted(values["events"])


def test_publish_increment_sends_only_new_files(spark):
    base = scratch()
    dumps = FileTopic(f"{base}/dumps", recursive=True)
    dest = FileTopic(f"{base}/topic", recursive=True)
    messages(spark, [event(1), event(2)]).select("value").write.parquet(f"{base}/dumps/first")
    start_publish_increment(spark, dumps, dest, f"{base}/cp")
    assert dest.read(spark).count() == 2
    start_publish_increment(spark, dumps, dest, f"{base}/cp")
    assert dest.read(spark).count() == 2
    messages(spark, [event(3)]).select("value").write.parquet(f"{base}/dumps/later")
    start_publish_increment(spark, dumps, dest, f"{base}/cp")
    assert dest.read(spark).count() == 3


def test_feed_pages_skip_errors_and_merge_overlaps(spark):
    # Made-up feed responses: two overlapping pages, a rate-limit object, HTML,
    # a truncated body and an empty array.
    page1 = json.dumps([{"id": "13", "type": "ForkEvent", "created_at": "2021-01-04T00:00:00Z"},
                        {"id": "12", "type": "PushEvent", "payload": {"size": 3},
                         "created_at": "2021-01-03T00:00:00Z"}])
    page2 = json.dumps([{"id": "12", "type": "PushEvent", "payload": {"size": 3},
                         "created_at": "2021-01-03T00:00:00Z"},
                        {"id": "11", "type": "PushEvent", "payload": {"size": "4"}}, 5, {"type": "X"}])
    bodies = [(1, 200, page1), (2, 200, page2), (3, 403, '{"message":"rate limited"}'),
              (4, 502, "<html>bad gateway</html>"), (5, 200, page1[:40]), (6, 200, "[]")]
    pages = spark.createDataFrame(
        [(i, None, s, b) for i, s, b in bodies], "page_id bigint, fetched_at timestamp, http_status int, body string")
    got = {r.id: (r.type, r.size) for r in scan_event_pages(pages).collect()}
    assert got == {"13": ("ForkEvent", None), "12": ("PushEvent", 3), "11": ("PushEvent", None)}


def test_normalizer_equals_ingested_table(spark, data_dir):
    base = scratch()
    root = f"{data_dir}/odd"
    topic = FileTopic(root, pattern="event_messages.parquet")
    start_ingest(spark, topic, "events", f"{base}/t", f"{base}/cp")
    streamed = read_sink(spark, f"{base}/t", ingested_schema("events"))
    batch = parse.normalize_events(topic.read(spark))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_validated_ingest_splits_each_batch(spark):
    from forgepulse.streaming.ingest import QUARANTINE, start_validated_ingest
    from forgepulse.streaming.stateful import read_changelog

    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    args = ("events", "events", f"{base}/t", f"{base}/q", f"{base}/cp")
    messages(spark, [event(1), "{bad", '{"id":5}', event(2)]).write.parquet(f"{base}/topic/d1")
    start_validated_ingest(spark, topic, *args)
    messages(spark, ["null\n", event(3)], start=10).write.parquet(f"{base}/topic/d2")
    start_validated_ingest(spark, topic, *args)
    q = sorted((r.msg_offset, r.reason, r.value) for r in read_changelog(spark, f"{base}/q", QUARANTINE).collect())
    assert q == [(1, "malformed", "{bad"), (2, "missing_key", '{"id":5}'), (10, "malformed", "null\n")]
    ids = sorted(r.id for r in spark.read.parquet(f"{base}/t").collect())
    assert ids == ["1", "2", "3"]


def test_repo_count_follows_the_earliest_copy(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    # Made-up copies of id 9 naming different repositories; the copy published
    # first arrives in the second batch and moves the count.
    messages(spark, [event(9, repo="a/x"), event(10, repo="a/x")], start=20).write.parquet(f"{base}/topic/d1")
    stateful.start_repo_activity_counts(spark, topic, f"{base}/t", f"{base}/cp")
    messages(spark, [event(9, repo="b/y")], start=0).write.parquet(f"{base}/topic/d2")
    stateful.start_repo_activity_counts(spark, topic, f"{base}/t", f"{base}/cp")
    got = {r.repo: r.events for r in stateful.repo_activity_counts(spark, f"{base}/t").collect()}
    assert got == {"a/x": 1, "b/y": 1}


def test_kafka_transport_needs_the_connector(spark):
    from forgepulse.sources.topics import KafkaTopic

    # A made-up broker address; no connection is attempted, because without
    # the spark-sql-kafka package the source lookup fails first.
    topic = KafkaTopic("broker.invalid:9092", "events", {"maxOffsetsPerTrigger": "1000"})
    with pytest.raises(Exception, match="(?i)kafka"):
        topic.read_stream(spark)


def test_changelog_compaction_and_uncommitted_batches(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    table, cp, snaps = f"{base}/t", f"{base}/cp", f"{base}/snapshots"
    messages(spark, [event(1, at="2026-03-01T10:15:00Z"), event(2, at="2026-03-01T11:00:00Z")]).write.parquet(
        f"{base}/topic/d1")
    stateful.start_hourly_type_counts(spark, topic, table, cp)
    assert stateful.compact_hourly_type_counts(spark, table, snaps) == 0
    messages(spark, [event(3, at="2026-03-01T10:30:00Z")], start=10).write.parquet(f"{base}/topic/d2")
    stateful.start_hourly_type_counts(spark, topic, table, cp)
    want = {(10, "PushEvent"): 2, (11, "PushEvent"): 1}
    for snapshots in (None, snaps):
        got = {(r.window_start.hour, r.type): r.n for r in stateful.hourly_type_counts(spark, table, snapshots).collect()}
        assert got == want
    # Rows of a batch that never committed (no _SUCCESS) are not read.
    spark.read.parquet(f"{table}/batch_id=0").write.parquet(f"{table}/batch_id=7")
    os.remove(f"{table}/batch_id=7/_SUCCESS")
    got = {(r.window_start.hour, r.type): r.n for r in stateful.hourly_type_counts(spark, table, snaps).collect()}
    assert got == want
    assert stateful.compact_hourly_type_counts(spark, table, snaps) == 1
    got = {(r.window_start.hour, r.type): r.n for r in stateful.hourly_type_counts(spark, table, snaps).collect()}
    assert got == want


def test_upsert_and_dedupe_snapshots_match_full_folds(spark):
    base = scratch()
    topic = FileTopic(f"{base}/topic", recursive=True)
    messages(spark, [user("alder", 1), user("birch", 5)]).write.parquet(f"{base}/topic/d1")
    stateful.start_upsert(spark, topic, "users", "users", "username", f"{base}/u", f"{base}/ucp")
    schema = ingested_schema("users")
    stateful.compact_upserts(spark, f"{base}/u", "username", schema, f"{base}/us")
    messages(spark, [user("alder", 3)], start=10).write.parquet(f"{base}/topic/d2")
    stateful.start_upsert(spark, topic, "users", "users", "username", f"{base}/u", f"{base}/ucp")
    full = sorted(tuple(r) for r in stateful.current_rows(spark, f"{base}/u", "username", schema).collect())
    snap = sorted(tuple(r) for r in stateful.current_rows(spark, f"{base}/u", "username", schema, f"{base}/us").collect())
    assert full == snap and [r[:3] for r in full] == [("alder", None, 3), ("birch", None, 5)]

    events = FileTopic(f"{base}/events", recursive=True)
    messages(spark, [event(1), event(2), event(1)]).write.parquet(f"{base}/events/d1")
    stateful.start_dedupe_events(spark, events, f"{base}/d", f"{base}/dcp")
    stateful.compact_deduped_events(spark, f"{base}/d", f"{base}/ds")
    messages(spark, [event(3), event(2)], start=10).write.parquet(f"{base}/events/d2")
    stateful.start_dedupe_events(spark, events, f"{base}/d", f"{base}/dcp")
    ids = sorted(r.id for r in stateful.deduped_events(spark, f"{base}/d", f"{base}/ds").collect())
    assert ids == ["1", "2", "3"]
