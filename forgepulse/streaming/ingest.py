"""Continuous ingest: topic messages to typed, append-only tables.

One query per entity: the topic stream is parsed by the entity's normalizer
(one row per message, malformed messages as all-NULL rows) and appended by
Spark's file sink. The sink commits each micro-batch's files in its
``_spark_metadata`` log and the query records offsets in its checkpoint, so
a restart resumes where it stopped, every message lands exactly once, and
readers of the table folder never see uncommitted files.

Ingest has no shuffle: each source partition is parsed and written by the
task that reads it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from forgepulse.functions.parsing import decode_payload
from forgepulse.operators.parse import NORMALIZERS, payload_text
from forgepulse.operators.quality import reject_reason, strip_one_newline
from forgepulse.sources import schemas
from forgepulse.sources.shared import write_once
from forgepulse.sources.topics import Transport
from forgepulse.streaming.runtime import run_until_drained


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the partition ``batch_id=<n>``.

    A replayed batch whose partition already committed writes nothing; one
    table takes the output of one query (one checkpoint), as with any sink.
    """
    write_once(df, f"{table}/batch_id={batch_id}")


TABLE_SCHEMAS = {"events": schemas.EVENTS, "repos": schemas.REPOS, "users": schemas.USERS}
POSITION = ("msg_partition", "msg_offset")


def append_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a file table under a checkpoint, exactly once.

    The file sink commits each micro-batch's files in the table's
    ``_spark_metadata`` log, and readers of the folder see only committed
    files. With no ``trigger`` the stream drains what its source holds and
    stops (``availableNow``).
    """
    w = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    w = w.option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if trigger is None:
        return run_until_drained(w)
    return w.trigger(**trigger).start()


def ingest_stream(spark: SparkSession, transport: Transport, entity: str, keep_position: bool = False) -> DataFrame:
    """The typed rows of a topic as a streaming DataFrame."""
    keep = POSITION if keep_position else ()
    return NORMALIZERS[entity](transport.read_stream(spark), keep=keep)


def start_ingest(
    spark: SparkSession,
    transport: Transport,
    entity: str,
    table: str,
    checkpoint: str,
    keep_position: bool = False,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Ingest ``entity`` (``events``, ``repos`` or ``users``) into ``table``.

    With no ``trigger`` the query drains what the topic holds and stops
    (``availableNow``); pass e.g. ``{"processingTime": "1 minute"}`` to run
    continuously.
    """
    rows = ingest_stream(spark, transport, entity, keep_position)
    return append_sink(rows, table, checkpoint, fmt, trigger)


def read_sink(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a sink folder through its commit log; no folder yet means no rows."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def ingested_schema(entity: str, keep_position: bool = False) -> T.StructType:
    """Schema of an ingested table, optionally with message positions first."""
    fields = list(TABLE_SCHEMAS[entity].fields)
    if keep_position:
        fields = [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
        ] + fields
    return T.StructType(fields)


QUARANTINE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_validated_ingest(
    spark: SparkSession,
    transport: Transport,
    topic: str,
    entity: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Ingest only usable messages; set the rest aside with a reason.

    Each micro-batch is persisted once and split: malformed or keyless
    messages go to ``quarantine`` (partition ``topic=<topic>``) with their
    reason and decoded text, accepted ones are typed into ``table``. Both
    writes go to the partition ``batch_id=<n>`` of their table, and a
    replayed batch whose partitions committed writes nothing again.
    """
    stream = transport.read_stream(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("_reason", reject_reason(strip_one_newline(payload_text(batch)), topic)).persist()
        try:
            bad = marked.where(F.col("_reason").isNotNull()).select(
                "msg_partition", "msg_offset", F.col("_reason").alias("reason"),
                decode_payload("value").alias("value"),
            )
            write_batch(bad, f"{quarantine}/topic={topic}", batch_id)
            good = marked.where(F.col("_reason").isNull()).drop("_reason")
            write_batch(NORMALIZERS[entity](good), table, batch_id)
        finally:
            marked.unpersist()

    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if trigger is None:
        return run_until_drained(w)
    return w.trigger(**trigger).start()
