"""Topic transports: where messages are read from and published to.

A transport reads and writes messages with the columns of
``schemas.MESSAGE`` (``msg_offset, msg_partition, msg_time, value``).

- ``FileTopic``: messages kept as Parquet files in a folder. Streaming reads
  use Spark's file source, which records every file it has taken in the
  query's checkpoint, so a restart takes only new files.
- ``KafkaTopic``: a Kafka topic through Spark's Kafka connector. It needs
  the ``spark-sql-kafka`` package on the classpath; its options map straight
  onto the connector's.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources import schemas
from forgepulse.sources.shared import is_directory, write_once

#: Spark's file stream ignores files a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"
MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "msg_time", "value")


@dataclass(frozen=True)
class FileTopic:
    """A topic held as Parquet message files under ``folder``.

    ``pattern`` restricts the topic to file names matching a glob (several
    topics can share a folder); ``recursive`` also takes files in sub-folders
    (each delivery may land in its own sub-folder).
    """

    folder: str
    pattern: str | None = None
    recursive: bool = False
    max_files_per_trigger: int | None = None

    def _options(self) -> dict[str, str]:
        opts: dict[str, str] = {}
        if self.pattern:
            opts["pathGlobFilter"] = self.pattern
        if self.recursive:
            opts["recursiveFileLookup"] = "true"
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages of the topic as a batch."""
        return spark.read.schema(schemas.MESSAGE).options(**self._options()).parquet(self.folder)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream; files already taken are recorded in the
        query's checkpoint. Files count as new however old their dates are, so
        the query remembers every file: move consumed files away in time."""
        opts = self._options() | {"maxFileAge": ANY_AGE}
        if self.max_files_per_trigger:
            opts["maxFilesPerTrigger"] = str(self.max_files_per_trigger)
        return spark.readStream.schema(schemas.MESSAGE).options(**opts).parquet(self.folder)

    def publish(self, df: DataFrame, delivery: str) -> bool:
        """Write messages (at least ``value``) as the files of one delivery;
        returns whether it was new.

        Messages without a position get one: the time of publishing, the task as
        partition, and an offset that rises with the seconds since 1970 and the
        row, so later deliveries have later positions.

        Each delivery has its own sub-folder; a delivery that already
        committed is not written again, so a retried publish never duplicates
        messages. Readers of such a topic set ``recursive``.
        """
        row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        position = {
            "msg_offset": F.shiftleft(F.unix_seconds(F.current_timestamp()), 30) + row,
            "msg_partition": F.spark_partition_id(),
            "msg_time": F.current_timestamp(),
        }
        columns = [F.col(c) if c in df.columns else position[c].alias(c) for c in MESSAGE_COLUMNS]
        return write_once(df.select(*columns), f"{self.folder}/{delivery}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to the connector as given
    (e.g. ``maxOffsetsPerTrigger``, security settings)."""

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _reader(self, r):
        r = r.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        r = r.option("subscribe", self.topic).option("startingOffsets", "earliest")
        return r.options(**dict(self.options))

    @staticmethod
    def _messages(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("msg_time"),
            F.col("value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages of the topic from the earliest offset, as a batch."""
        return self._messages(self._reader(spark.read).load())

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream from the earliest offset."""
        return self._messages(self._reader(spark.readStream).load())

    def publish(self, df: DataFrame, delivery: str | None = None) -> bool:
        """Send each ``value`` as a keyless message (at least once)."""
        (
            df.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
            .options(**dict(self.options))
            .save()
        )
        return True


Transport = FileTopic | KafkaTopic


def topic_stream(spark: SparkSession, transport: Transport, topic: str) -> DataFrame:
    """Subscribe to a topic from its earliest offset; every message passes
    unchanged as ``topic, msg_partition, msg_offset, value``."""
    s = transport.read_stream(spark)
    return s.select(F.lit(topic).alias("topic"), "msg_partition", "msg_offset", "value")


def table_topic(spark: SparkSession, root: str, table: str) -> FileTopic:
    """The message table ``<root>/<table>.parquet`` seen as a file topic.

    A table stored as a folder of part files is read as that folder; a table
    stored as one file is picked out of ``root`` by its name, since a file
    stream reads folders.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return FileTopic(path)
    return FileTopic(root.rstrip("/"), pattern=f"{table}.parquet")
