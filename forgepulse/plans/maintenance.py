"""Table maintenance: compaction of the stored events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import schemas, tables
from forgepulse.sources.versions import compact, read_current
from forgepulse.sources.shared import fresh_dir


def compact_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored events rewritten into fewer, larger files as a new version of
    a versioned table under the shared folder; returns that version's rows."""
    table = fresh_dir(spark, "events_compacted")
    source = spark.read.schema(schemas.STORED_EVENTS).parquet(tables.table_path(root, "stored_events"))
    compact(spark, source, table)
    return read_current(spark, table, schemas.STORED_EVENTS)
