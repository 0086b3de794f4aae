"""Stateful stream jobs: exactly-once de-duplication, running counts and
keyed upserts.

Running counts, upserts and de-duplication winners use a *changelog table*:
every micro-batch writes its own partial result into the partition
``batch_id=<n>`` of the table; a replayed batch whose partition already
committed writes nothing, and a failed attempt's uncommitted leftovers are
replaced. Readers take committed batch partitions only, so they never see
part of a batch. The current value per key is a fold over the changelog (a
sum for counts, the latest message for upserts, the earliest copy for
de-duplication). The folds are associative, so ``compact_changelog`` can fold
the committed batches into a snapshot version at any time, and readers given
that snapshot read it plus the newer batches only.

De-duplication by event id is a streaming aggregation keyed by id that keeps,
in Spark's state store (checkpointed with the query), the earliest copy by
(msg_time, msg_partition, msg_offset) together with the micro-batch time it
arrived in. Each batch writes the ids whose earliest copy arrived in that
batch: new ids, and, rarely, ids for which a copy earlier than the one
already written arrived late. Readers take the earliest written copy per id,
so the table holds one event per id, decided by its earliest copy however
late or often copies arrive. Being an aggregation, it combines copies
map-side before the stateful shuffle, so an event copied many times costs
one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.parsing import utc_hour_start
from forgepulse.operators.parse import NORMALIZERS, payload_text
from forgepulse.operators.quality import reject_reason, strip_one_newline
from forgepulse.sources.shared import hadoop_fs, write_once
from forgepulse.sources.topics import Transport
from forgepulse.sources.versions import committed_versions, read_current, write_version
from forgepulse.streaming.ingest import write_batch
from forgepulse.streaming.runtime import run_until_drained

POSITION = ("msg_time", "msg_partition", "msg_offset")


def committed_batch_dirs(spark: SparkSession, table: str, after: int = -1) -> list[str]:
    """Folders ``batch_id=<n>`` under ``table`` (at any partition depth) whose
    write committed (``_SUCCESS`` present), with ``n > after``.

    A batch being written, or left by a failed attempt, has no marker and is
    not read, so readers never see part of a batch.
    """
    fs, root = hadoop_fs(spark, table)
    if not fs.exists(root):
        return []
    found, todo = [], [root]
    while todo:
        for st in fs.listStatus(todo.pop()):
            name = st.getPath().getName()
            if not st.isDirectory() or name.startswith(("_", ".")) or "=" not in name:
                continue
            if name.startswith("batch_id="):
                if int(name.split("=", 1)[1]) > after and fs.exists(st.getPath().suffix("/_SUCCESS")):
                    found.append(st.getPath().toString())
            else:
                todo.append(st.getPath())
    return sorted(found)


def _batch_id(path: str) -> int:
    return int(path.rstrip("/").rsplit("batch_id=", 1)[1].split("/", 1)[0])


def read_changelog(spark: SparkSession, table: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """The committed partial results of batches after ``after``; partition
    columns (``batch_id`` and any above it) come from the folder names."""
    dirs = committed_batch_dirs(spark, table, after)
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*dirs)


def _without_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "batch_id"])


def _latest_snapshot(spark: SparkSession, snapshots: str | None, schema: T.StructType):
    if snapshots is None:
        return None, -1
    versions = committed_versions(spark, snapshots)
    if not versions:
        return None, -1
    return spark.read.schema(_without_batch(schema)).parquet(f"{snapshots}/v={versions[-1]}"), versions[-1]


def changelog_rows(spark: SparkSession, table: str, schema: T.StructType, snapshots: str | None = None) -> DataFrame:
    """Changelog rows to fold: the latest snapshot (if any) plus the committed
    batches after the last one it covers (found by listing, so older batch
    folders are not opened)."""
    base, upto = _latest_snapshot(spark, snapshots, schema)
    tail = read_changelog(spark, table, schema, upto).drop("batch_id")
    return tail if base is None else base.unionByName(tail)


def compact_changelog(
    spark: SparkSession, table: str, schema: T.StructType, merge, snapshots: str
) -> int:
    """Fold the committed batches of a changelog into a snapshot version.

    ``merge`` reduces changelog rows to one row per key in the same shape
    (a sum, or the winning copy). The new version ``v=<n>`` covers batches up
    to ``n`` and is built from the previous version plus the batches after
    it, so each batch is folded once. Readers that pass ``snapshots`` then
    read one snapshot and the batches after it. Nothing is deleted; removing
    folded batch folders is a retention decision left to the operator.
    Returns the last batch id covered (-1 when there is none).
    """
    base, upto = _latest_snapshot(spark, snapshots, schema)
    dirs = committed_batch_dirs(spark, table, upto)
    if not dirs:
        return upto
    last = max(_batch_id(d) for d in dirs)
    tail = spark.read.schema(schema).option("basePath", table).parquet(*dirs).drop("batch_id")
    rows = tail if base is None else base.unionByName(tail)
    write_once(merge(rows), f"{snapshots}/v={last}")
    return last


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if trigger is None:
        return run_until_drained(w)
    return w.trigger(**trigger).start()


# --- exactly-once de-duplication -------------------------------------------

EVENT_FIELDS = ("type", "username", "repo", "size", "created_at")


def earliest_copies(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Streaming aggregate per non-NULL id: ``_w``, the earliest copy's
    position, arrival batch time and ``fields``, and ``_last_batch``, the
    latest batch time that saw the id.

    ``current_timestamp()`` is the micro-batch time in a stream, fixed for a
    batch and kept in the offset log, so a replayed batch sees the same time.
    """
    return (
        rows.where(F.col("id").isNotNull())
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("id")
        .agg(
            F.min(F.struct(*[F.col(c) for c in (*POSITION, "_batch_time", *fields)])).alias("_w"),
            F.max("_batch_time").alias("_last_batch"),
        )
    )


def changed_now(updates: DataFrame, fields: Sequence[str]) -> DataFrame:
    """From an update-mode micro-batch of ``earliest_copies``: the ids whose
    earliest copy arrived in this batch, as ``id``, position and ``fields``."""
    w = F.col("_w")
    return updates.where(w.getField("_batch_time") == F.col("_last_batch")).select(
        "id", *[w.getField(c).alias(c) for c in (*POSITION, *fields)]
    )


def _winners_schema(fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("msg_time", T.TimestampType()),
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            *fields,
            T.StructField("batch_id", T.LongType()),
        ]
    )


def merge_winners(fields: Sequence[str]):
    """Shape-keeping fold of winners rows: the earliest copy per id."""

    def merge(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("id").agg(F.min(F.struct(*[F.col(c) for c in (*POSITION, *fields)])).alias("_w"))
        return best.select("id", *[F.col("_w").getField(c).alias(c) for c in (*POSITION, *fields)])

    return merge


def earliest_per_id(
    spark: SparkSession, table: str, fields: Sequence[T.StructField], snapshots: str | None = None
) -> DataFrame:
    """Fold a winners changelog: the earliest written copy of each id."""
    names = [f.name for f in fields]
    rows = changelog_rows(spark, table, _winners_schema(fields), snapshots)
    return merge_winners(names)(rows).select("id", *names)


def _start_update(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint)
    if trigger is None:
        return run_until_drained(w)
    return w.trigger(**trigger).start()


def _start_winners(spark: SparkSession, transport: Transport, fields: Sequence[str], table: str,
                   checkpoint: str, trigger: dict | None) -> StreamingQuery:
    rows = NORMALIZERS["events"](transport.read_stream(spark), keep=POSITION)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(changed_now(batch, fields), table, batch_id)

    return _start_update(earliest_copies(rows, fields), per_batch, checkpoint, trigger)


EVENT_SCHEMA_FIELDS = [
    T.StructField("type", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
]


def start_dedupe_events(
    spark: SparkSession, transport: Transport, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each event id from the topic to ``table`` (messages without an
    id are ignored); read it with ``deduped_events``."""
    return _start_winners(spark, transport, EVENT_FIELDS, table, checkpoint, trigger)


def deduped_events(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """The de-duplicated events: one row per id, its earliest copy."""
    return earliest_per_id(spark, table, EVENT_SCHEMA_FIELDS, snapshots)


def compact_deduped_events(spark: SparkSession, table: str, snapshots: str) -> int:
    """Fold the de-duplication changelog into a snapshot version."""
    schema = _winners_schema(EVENT_SCHEMA_FIELDS)
    return compact_changelog(spark, table, schema, merge_winners(EVENT_FIELDS), snapshots)


# --- running counts ----------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_hourly_type_counts(
    spark: SparkSession, transport: Transport, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per micro-batch, count messages per UTC hour of ``created_at`` and type.

    A late message lands in the partial count of the batch that reads it and
    so still counts in its own hour; nothing is evicted by a watermark.
    """
    rows = NORMALIZERS["events"](transport.read_stream(spark)).select("type", "created_at")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.where(F.col("type").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(utc_hour_start("created_at").alias("window_start"), "type")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        write_batch(counts, table, batch_id)

    return _start(rows, per_batch, checkpoint, trigger)


def merge_hourly(rows: DataFrame) -> DataFrame:
    """Shape-keeping fold of hourly counts: the sum per hour and type."""
    return rows.groupBy("window_start", "type").agg(F.sum("n").cast("bigint").alias("n"))


def hourly_type_counts(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """Current running counts: the changelog summed per hour and type."""
    return merge_hourly(changelog_rows(spark, table, HOURLY_SCHEMA, snapshots))


def compact_hourly_type_counts(spark: SparkSession, table: str, snapshots: str) -> int:
    """Fold the hourly-count changelog into a snapshot version."""
    return compact_changelog(spark, table, HOURLY_SCHEMA, merge_hourly, snapshots)


def start_repo_activity_counts(
    spark: SparkSession, transport: Transport, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Distinct event ids per repository, kept as a winners table of
    (id, repository of its earliest copy); read with ``repo_activity_counts``."""
    return _start_winners(spark, transport, ("repo",), table, checkpoint, trigger)


def repo_activity_counts(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """Current counts: each id once, for the repository of its earliest copy.

    Both steps are grouped aggregations with map-side combine."""
    ids = earliest_per_id(spark, table, [T.StructField("repo", T.StringType())], snapshots)
    return ids.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.count(F.lit(1)).alias("events"))


# --- keyed upserts -----------------------------------------------------------


def _winner(cols: Sequence[str]) -> Column:
    """Latest message first by time, then partition, then offset."""
    return F.max(F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in cols])).alias("_w")


def start_upsert(
    spark: SparkSession,
    transport: Transport,
    entity: str,
    topic: str,
    key: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge snapshots from a topic into a keyed table, latest message wins.

    Messages that are malformed or lack a text key are ignored. Each batch
    writes the winner per key among its own messages; the table's current
    row per key is the winner over all batches (see ``current_rows``).
    """
    s = transport.read_stream(spark)
    usable = s.where(reject_reason(strip_one_newline(payload_text(s)), topic).isNull())
    rows = NORMALIZERS[entity](usable, keep=POSITION)
    cols = [c for c in rows.columns if c not in POSITION and c != key]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy(key).agg(_winner(cols))
        write_batch(best.select(key, *[F.col("_w").getField(c).alias(c) for c in [*POSITION, *cols]]), table, batch_id)

    return _start(rows, per_batch, checkpoint, trigger)


def _upsert_log_schema(key: str, schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(key, T.StringType())]
        + [
            T.StructField("msg_time", T.TimestampType()),
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
        ]
        + [f for f in schema.fields if f.name != key]
        + [T.StructField("batch_id", T.LongType())]
    )


def merge_upserts(key: str, cols: Sequence[str]):
    """Shape-keeping fold of upsert rows: the latest message per key."""

    def merge(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(key).agg(_winner(cols))
        return best.select(key, *[F.col("_w").getField(c).alias(c) for c in (*POSITION, *cols)])

    return merge


def current_rows(
    spark: SparkSession, table: str, key: str, schema: T.StructType, snapshots: str | None = None
) -> DataFrame:
    """One row per key: the latest message's values and ``last_seen``."""
    cols = [f.name for f in schema.fields if f.name != key]
    rows = changelog_rows(spark, table, _upsert_log_schema(key, schema), snapshots)
    best = merge_upserts(key, cols)(rows)
    return best.select(key, *cols, F.col("msg_time").alias("last_seen"))


def compact_upserts(spark: SparkSession, table: str, key: str, schema: T.StructType, snapshots: str) -> int:
    """Fold an upsert changelog into a snapshot version (latest per key)."""
    cols = [f.name for f in schema.fields if f.name != key]
    return compact_changelog(spark, table, _upsert_log_schema(key, schema), merge_upserts(key, cols), snapshots)


def snapshot_current_rows(
    spark: SparkSession, table: str, key: str, schema: T.StructType, snapshot: str
) -> DataFrame:
    """Bring the versioned one-row-per-key table ``snapshot`` up to date with the
    upsert changelog and return its rows.

    The changelog is folded into the last fold kept in ``<snapshot>_folded``, so each
    call reads the batches since the last one, not the whole history. Readers of the
    snapshot switch from one complete version to the next, never seeing a partial
    one; the changelog keeps taking batches meanwhile.
    """
    folded = f"{snapshot}_folded"
    compact_upserts(spark, table, key, schema, folded)
    current = current_rows(spark, table, key, schema, folded)
    out_schema = current.schema
    write_version(spark, current, snapshot)
    return read_current(spark, snapshot, out_schema)
