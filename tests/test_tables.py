"""Versioned tables and write-once folders."""

from __future__ import annotations

import os
import tempfile

from forgepulse.sources import schemas
from forgepulse.sources.shared import committed, write_once
from forgepulse.sources.versions import committed_versions, compact, read_current
from tests.builders import stored_events


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compaction_keeps_rows_and_hides_unfinished_versions(spark, data_dir):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    source = spark.read.schema(schemas.STORED_EVENTS).parquet(f"{data_dir}/odd/stored_events.parquet")
    assert compact(spark, source.repartition(7), table) == 0
    assert committed_versions(spark, table) == [0]
    assert len([f for f in os.listdir(f"{table}/v=0") if f.endswith(".parquet")]) == 1
    assert rows(read_current(spark, table, schemas.STORED_EVENTS)) == rows(source)

    # A rewrite that died before its commit leaves files but no marker.
    source.limit(3).write.parquet(f"{table}/v=1")
    os.remove(f"{table}/v=1/_SUCCESS")
    assert committed_versions(spark, table) == [0]
    assert rows(read_current(spark, table, schemas.STORED_EVENTS)) == rows(source)

    assert compact(spark, source, table) == 1
    assert committed_versions(spark, table) == [0, 1]
    assert rows(read_current(spark, table, schemas.STORED_EVENTS)) == rows(source)


def test_write_once_keeps_a_committed_folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batch_id=0"
    # Made-up rows.
    first = stored_events(spark, [("1", "PushEvent", "alder", "a/b", "1", "2026-03-01T00:00:00Z")])
    second = stored_events(spark, [("2", "PushEvent", "birch", "a/b", "1", "2026-03-01T00:00:00Z")])
    write_once(first, path)
    assert committed(spark, path)
    write_once(second, path)
    assert [r.id for r in spark.read.parquet(path).collect()] == ["1"]
